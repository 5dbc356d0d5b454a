"""Tests for the grid and atlas jobs: output files and resuming after an interruption."""

import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mapfolio import A4_LANDSCAPE
from mapfolio.cli import PLANS, main
from mapfolio.jobs import atlas, national
from mapfolio.operators.cutting import cut_sheets
from mapfolio.operators.perimeters import LayerError
from mapfolio.sources import store
from mapfolio.sources.store import Table
from tests.support.geometry import write_wkb
from tests.support.inputs import block, make_layer_df, table
from tests.support.pdf import read_pdf

# Communes that produce 1, 2, 15 and 1 sheets, plus an invalid one with an open ring.
OUTLINES = {
    "d": [[block(0, 0, 3000, 2000)]],
    "c": [[block(0, 0, 8000, 2000)]],
    "b": [[block(0, 0, 25000, 12000)]],
    "a": [[block(0, 0, 10, 10)]],
    "x": [[block(0, 0, 1, 1)[:4]]],
}
REGIONS = {"a": "08", "b": "8", "c": "08 ", "x": "08"}


@pytest.fixture
def layer(spark):
    return make_layer_df(
        spark, OUTLINES, region_code=REGIONS, commune_name={"b": "L’Œuf (Ré)", "c": ""}
    )


def test_grid_command_writes_sorted_sheets_and_overwrites_on_rerun(
    spark, layer, tmp_path, target
):
    layer.write.parquet(source := str(tmp_path / "layer"))
    main(["grid", source, target])
    files = sorted(Path(target).glob("sheets/*.parquet"))
    gids = [gid for file in files for gid in pq.read_table(file)["gid"].to_pylist()]
    assert gids == list(range(1, 20))
    rejected_df = (
        Table(spark, f"{target}/set_aside").read().select("commune_code", "status")
    )
    assert rejected_df.collect() == [("x", "open_ring")]

    main(
        [
            "grid",
            source,
            target,
            "--where",
            "region_code = '8'",
            "--map-scale",
            "100000",
        ]
    )
    stored_df = spark.read.parquet(f"{target}/sheets").select(
        "gid", "perimeter_id", "num", "srid"
    )
    assert stored_df.collect() == [(1, "b", 1, 2154), (2, "b", 2, 2154)]


def test_atlas_command_accepts_wkb_and_bundles_by_id_length(spark, tmp_path, target):
    wkb_data = {
        "code": ["a1", "a2"],
        "geom": [write_wkb(OUTLINES[code]) for code in "cd"],
    }
    pq.write_table(pa.table(wkb_data), source := str(tmp_path / "layer.parquet"))
    column_args = ["--id-column", "code", "--name-column", "code", "--encoding", "wkb"]
    main(["atlas", source, target, *column_args, "--id-length", "1", "--theme=-all"])
    (bundle,) = Path(target, "output").iterdir()
    assert (bundle.name, len(read_pdf(bundle.read_bytes()))) == ("a-all.pdf", 3)


def test_plans_command_lists_every_plan_with_description(capsys):
    main(["plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS) > 70
    assert all(plan.__doc__ for plan in PLANS.values())


def test_national_grid_resumes_unfinished_regions(spark, layer, target, monkeypatch):
    def list_completed_files() -> set[Path]:
        return set(Path(target).glob("sheets/*/region=*/part=*/*.parquet"))

    @F.udf("string")
    def fail_after_other_regions(region: str | None) -> str | None:
        if region != "8":
            return region
        deadline = time.monotonic() + 60
        while len(list_completed_files()) < 3 and time.monotonic() < deadline:
            time.sleep(0.1)
        raise InterruptedError

    def cut_sheets_with_failure(*args):
        return cut_sheets(*args).withColumn(
            "region_code", fail_after_other_regions("region_code")
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(national, "cut_sheets", cut_sheets_with_failure)
        national.store_national_grid(layer, "commune_code", target)
    files_before = list_completed_files()
    stored_df = national.store_national_grid(layer, "commune_code", target)
    assert len(files_before) == 3 and files_before < list_completed_files()
    assert [file.parts[-3] for file in list_completed_files() - files_before] == [
        "region=code-8"
    ]
    numbered_rows = stored_df.orderBy("gid").select("gid", "perimeter_id").collect()
    assert numbered_rows == list(enumerate("a" + "b" * 15 + "ccd", 1))
    for region, gids in {"08": [1], "08 ": [17, 18], None: [19]}.items():
        region_df = national.read_region(spark, target, region)
        assert sorted(row.gid for row in region_df.collect()) == gids
    assert [
        row.status for row in national.read_rejected_rows(spark, target).collect()
    ] == ["open_ring"]
    small_scale_layout = A4_LANDSCAPE.at_scale(100_000)
    assert (
        national.store_national_grid(
            layer, "commune_code", target, small_scale_layout
        ).count()
        == 5
    )


def test_region_partition_count_scales_with_cutting_work(spark, small_groups, target):
    outlines = {f"large{n}": [[block(0, 0, 25000, 12000)]] for n in range(10)}
    outlines |= {f"small{n}": [[block(0, 0, 10, 10)]] for n in range(20)}
    layer_df = make_layer_df(
        spark, outlines, region_code={code: code[:5] for code in outlines}
    )
    stored_df = national.store_national_grid(layer_df, "commune_code", target)
    assert sorted(row.gid for row in stored_df.collect()) == list(
        range(1, 10 * 15 + 20 + 1)
    )
    partition_regions = [
        folder.parent.name for folder in Path(target).glob("sheets/*/region=*/part=*")
    ]
    assert (
        partition_regions.count("region=code-small") == 1
        and partition_regions.count("region=code-large") > 2
    )


def test_reruns_detect_layer_overwritten_in_place(spark, tmp_path):
    source = str(tmp_path / "layer.parquet")
    columns = ("commune_code", "commune_name")
    for outlines in ({"a": OUTLINES["a"], "d": OUTLINES["d"]}, {"a": OUTLINES["c"]}):
        layer_df = make_layer_df(
            spark, outlines, commune_name=dict(zip(outlines, outlines))
        )
        pq.write_table(layer_df.toArrow(), source)
        layer_df = spark.read.parquet(source)
        sheets_df = national.store_national_grid(
            layer_df, columns[0], str(tmp_path / "grid")
        )
        atlas.make_atlas(layer_df, *columns, str(tmp_path / "single"), theme="")
        atlas.make_group_atlas(layer_df, *columns, str(tmp_path / "grouped"), theme="")
    assert sorted(sheets_df.select("perimeter_id", "num").collect()) == [
        ("a", 1),
        ("a", 2),
    ]
    for kind in ("single", "grouped"):
        (bundle,) = (tmp_path / kind / "output").iterdir()
        assert (bundle.name, len(read_pdf(bundle.read_bytes()))) == ("a.pdf", 2)


def test_group_atlas_validates_members_once(spark, target):
    read_count = spark.sparkContext.accumulator(0)
    outlines = {code: OUTLINES[code] for code in "acx"}
    layer_df = make_layer_df(spark, outlines, grouping_code=dict(zip(outlines, "122")))

    @F.udf(layer_df.schema["geom"].dataType)
    def count_reads(geom):
        read_count.add(1)
        return geom

    args = (
        layer_df.withColumn("geom", count_reads("geom")),
        "commune_code",
        "grouping_code",
        target,
    )
    report_df = atlas.make_group_atlas(*args)
    # Three scans: compute the version, quarantine invalid rows, and materialise the members.
    assert report_df.count() == 3 and read_count.value == 3 * len(outlines)
    assert not any("/index/" in file for file in report_df.inputFiles())
    # A rerun reuses the stored stages, so it only scans to compute the version.
    assert atlas.make_group_atlas(*args).count() == 3 and read_count.value == 4 * len(
        outlines
    )


def test_group_atlas_accepts_edge_case_codes_and_rejects_duplicate_ids(spark, target):
    groups = {"a": "", "c": "g1", "d": "g2", "x": "g2", "none": "g3"}
    layer_df = make_layer_df(spark, OUTLINES | {"none": None}, grouping_code=groups)
    args = "commune_code", "grouping_code", target, 1
    report_df = atlas.make_group_atlas(layer_df, *args, theme="")
    columns = "file_name", "title", "bundle_path", "page_no", "page_count", "area_m2"
    assert sorted(report_df.select(*columns).collect()) == [
        ("_1.pdf", " (1/1)", "output/_.pdf", 1, 1, 100),
        ("g1_1.pdf", "g1 (1/2)", "output/g.pdf", 1, 3, 8e6),
        ("g1_2.pdf", "g1 (2/2)", "output/g.pdf", 2, 3, 8e6),
        ("g2_1.pdf", "g2 (1/1)", "output/g.pdf", 3, 3, 6e6),
    ]
    rejected_df = (
        Table(spark, f"{target}/set_aside").read().select("commune_code", "status")
    )
    assert sorted(rejected_df.collect()) == [
        ("none", "no_geometry"),
        ("x", "open_ring"),
    ]
    with pytest.raises(LayerError):
        atlas.make_group_atlas(layer_df.unionByName(layer_df), *args)


def test_atlas_resumes_from_last_completed_stage(layer, target, monkeypatch):
    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(atlas, "bind_sheets", interrupt)
        atlas.make_atlas(layer, "commune_code", "commune_name", target, theme="Map")
    for completed_stage in ("build_grid", "sheet_index", "unsound_rows"):
        monkeypatch.setattr(atlas, completed_stage, interrupt)
    report_df = atlas.make_atlas(
        layer, "commune_code", "commune_name", target, theme="Map"
    )

    titles = dict(report_df.select("perimeter_id", "titles").collect())
    assert titles["a"] == [None] and titles["c"] == [" (1/2)", " (2/2)"]
    assert titles["b"][:2] == ["L’Œuf (Ré) (1/15)", "L’Œuf (Ré) (10/15)"]
    files = sorted(Path(target, "output").iterdir())
    assert [file.name for file in files] == [
        "aMap.pdf",
        "bMap.pdf",
        "cMap.pdf",
        "dMap.pdf",
    ]
    for title, page in zip(titles["b"], read_pdf(files[1].read_bytes()), strict=True):
        assert f"<{title.encode('cp1252').hex()}> Tj" in page["content"].decode()


def test_perimeter_rendered_across_tasks_is_merged_into_one_bundle(
    layer, target, small_groups
):
    report_df = atlas.make_atlas(layer, "commune_code", "commune_name", target)
    assert sorted(row.page_count for row in report_df.collect()) == [1, 1, 2, 15]


def test_atlas_fails_fast_on_unknown_name_column(layer, tmp_path):
    with pytest.raises(AnalysisException):
        atlas.make_atlas(layer, "commune_code", "misspelt", str(tmp_path))
    assert not list(tmp_path.iterdir())
