"""Output writes are atomic and idempotent, tolerate interruptions, and never lose files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mapfolio.runtime import CHECKPOINT_SETTING, new_run_dir, get_shared_dir
from mapfolio.sources import store
from mapfolio.sources.files import Folder
from mapfolio.sources.store import PublishedDirectory, Table, scratch_table
from mapfolio.sources.tables import read_layer


def pairs(spark, *rows: tuple[str, int]):
    return spark.sql(f"VALUES {', '.join(map(str, rows))}").toDF("key", "value")


def read_sorted_rows(table: Table, before: int | None = None) -> list:
    return sorted(table.read_before(before).collect())


def test_failed_write_leaves_table_unchanged(spark, target):
    table = Table(spark, target)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    first_version = table.current()

    def write_then_fail(folder: str) -> None:
        pairs(spark, ("b", 2)).write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.publish(write_then_fail)
    assert read_sorted_rows(Table(spark, target)) == [("a", 1)]
    table.replace(table.read().withColumn("value", F.col("value") + 5))
    assert read_sorted_rows(Table(spark, target)) == [("a", 6)]
    assert (
        first_version in table.superseded() and len(list(Path(target).iterdir())) == 3
    )


def test_upserts_are_idempotent_and_periodically_compacted(spark, target, monkeypatch):
    monkeypatch.setattr(store, "UPDATES_BEFORE_REWRITE", 2)
    table = Table(spark, target, keys=["key"])
    table.update(pairs(spark, ("a", 1), ("a", 2), ("b", 3)), number=0)
    table.update(pairs(spark, ("a", 4), ("c", 5)), number=1)
    table.update(pairs(spark, ("a", 99)), number=1)
    table.update(pairs(spark, ("c", 6), ("c", 7)), number=2)
    assert read_sorted_rows(table) == [("a", 4), ("b", 3), ("c", 6), ("c", 7)]
    table.update(pairs(spark, ("b", 8)), number=3)
    assert len(table.revisions()) == 1
    assert read_sorted_rows(table) == [("a", 4), ("b", 8), ("c", 6), ("c", 7)]
    assert read_sorted_rows(table, before=2) == [("a", 4), ("b", 3), ("c", 5)]


def test_publish_keeps_previous_version_on_failure_and_rejects_unmanaged_files(
    spark, tmp_path
):
    def write_then_fail(folder: str) -> None:
        pairs(spark, ("b", 2)).write.parquet(folder)
        raise InterruptedError

    published_dir = PublishedDirectory(spark, str(tmp_path / "fixed"))
    published_dir.publish(pairs(spark, ("a", 1)).write.parquet)
    with pytest.raises(InterruptedError):
        published_dir.publish(write_then_fail)
    assert spark.read.parquet(published_dir.path).collect() == [("a", 1)]
    with pytest.raises(FileExistsError):
        PublishedDirectory(spark, str(tmp_path)).publish(write_then_fail)


def test_scratch_table_is_deleted_on_exit(spark):
    with scratch_table(pairs(spark, ("a", 1)), "passing") as scratch_df:
        assert scratch_df.collect() == [("a", 1)]
    assert not list(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*/passing-*"))


def test_interrupted_write_preserves_existing_file(tmp_path):
    folder = Folder(tmp_path.as_uri())
    with folder.create("a b/é.pdf") as out:
        out.write(b"whole")
    with pytest.raises(InterruptedError), folder.create("a b/é.pdf") as out:
        out.write(b"ha")
        raise InterruptedError
    assert {file.name: file.read_bytes() for file in tmp_path.glob("*/*")} == {
        "é.pdf": b"whole"
    }


def test_folder_supports_non_local_filesystem():
    # "mock" is PyArrow's in-memory file system.
    folder = Folder("mock:///maps")
    for path in ("a/1.pdf", "a/output/1.pdf"):
        with folder.create(path) as out:
            out.write(path.encode())
    assert (list(folder.names("a")), list(folder.names("missing"))) == (["1.pdf"], [])
    assert folder.read("/a/1.pdf") == b"a/1.pdf"


def test_folder_rejects_path_traversal(tmp_path):
    with pytest.raises(ValueError, match="leads out"):
        Folder(tmp_path.as_uri()).read("a/../../b")


def test_run_dirs_are_unique_and_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_run_dir(spark, "work")
    assert new_run_dir(spark, "work") != new_run_dir(spark, "work")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_read_layer_supports_catalog_tables(spark):
    pairs(spark, ("a", 1)).createOrReplaceTempView("listed_layer")
    assert read_layer(spark, "listed_layer").collect() == [("a", 1)]
