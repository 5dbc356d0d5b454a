"""Jobs that build a complete atlas from a layer: the grid, sheet index and PDF bundles."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.functions import naming
from mapfolio.functions.geometry import DEFAULT_SRID
from mapfolio.jobs.bundles import withdraw
from mapfolio.jobs.printing import Bundling, bind_sheets
from mapfolio.jobs.resuming import compute_run_version, stage
from mapfolio.layout import A4_LANDSCAPE, Layout
from mapfolio.operators.cutting import build_grid, with_gid
from mapfolio.operators.groups import dissolved_layer, merged_sheets
from mapfolio.operators.perimeters import (
    check_ids,
    select_perimeters,
    filter_valid_rows,
    unsound_rows,
    with_srid,
)
from mapfolio.operators.sheets import FRAME_COLUMNS, sheet_index, with_frames
from mapfolio.runtime import reliable_checkpoint, run_concurrently, small_batches
from mapfolio.sources.files import Destination, list_files, staged
from mapfolio.sources.store import Table, is_directory


def make_atlas(
    layer: DataFrame,
    id_column: str,
    name_column: str,
    target: str,
    where: Column | str | None = None,
    layout: Layout = A4_LANDSCAPE,
    theme: str = naming.DEFAULT_THEME,
    id_length: int | None = None,
    order: str = "name",
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Write one PDF per perimeter to ``<target>/output`` and return one row per bundle.

    The ``set_aside``, ``sheets``, ``index`` and ``bundles`` stages are stored as tables under
    ``target``. An interrupted run resumes after the last completed stage. If the layer or settings
    change, all stages are recomputed and stale bundles are moved to ``withdrawn``. Pages are grouped
    by the first ``id_length`` characters of their name, or by the full id if it is not set.
    """
    spark = layer.sparkSession
    perimeters_df = select_perimeters(layer, id_column, where)
    source_df = perimeters_df.select(
        "perimeter_id", F.col(name_column).alias("name"), "srid", "geom"
    )
    run = _Run.start(source_df, target, layout, theme, id_length, order, srid)
    _, grid_df = run_concurrently(
        spark,
        lambda: run.stage("set_aside", lambda: unsound_rows(perimeters_df, srid)),
        lambda: run.stage(
            "sheets", lambda: build_grid(perimeters_df, layout=layout, srid=srid)
        ),
    )
    _, bundles_df = run.bind(grid_df, source_df)
    name = naming.bundle_name(F.col("perimeter_id"), theme).alias("bundle_name")
    return bundles_df.select("perimeter_id", name, "page_count", "files", "titles")


def make_group_atlas(
    layer: DataFrame,
    id_column: str,
    group_column: str,
    target: str,
    id_length: int | None = None,
    layout: Layout = A4_LANDSCAPE,
    theme: str = naming.DEFAULT_THEME,
    order: str = "name",
    srid: int = DEFAULT_SRID,
) -> DataFrame:
    """Like :func:`make_atlas`, but group by ``group_column`` and return one row per bundled page.

    Each group uses its code as its title, and its dissolved geometry is stored in ``outlines``.
    """
    spark = layer.sparkSession
    perimeters_df = select_perimeters(layer, id_column)
    source_df = perimeters_df.select(
        "perimeter_id", F.col(group_column).alias("name"), "srid", "geom"
    )
    run = _Run.start(source_df, target, layout, theme, id_length, order, srid)
    members_df = filter_valid_rows(source_df.filter(F.isnotnull("name")), srid)
    if not (run.has("outlines") and run.has("sheets")):
        # Checkpoint because both stages scan the members repeatedly and validation reads every vertex.
        members_df = reliable_checkpoint(members_df)
    rekeyed_df = members_df.withColumn("perimeter_id", F.col("name"))
    _, outlines_df, grid_df = run_concurrently(
        spark,
        lambda: run.stage("set_aside", lambda: unsound_rows(perimeters_df, srid)),
        lambda: run.stage(
            "outlines", lambda: with_srid(dissolved_layer(members_df, "name"), srid)
        ),
        lambda: run.stage(
            "sheets", lambda: with_srid(_build_numbered_grid(rekeyed_df, layout), srid)
        ),
    )
    _, bundles_df = run.bind(
        grid_df, outlines_df.withColumn("perimeter_id", F.col("name"))
    )
    return _join_bundle_pages(grid_df, bundles_df, layout)


def _join_bundle_pages(
    grid_df: DataFrame, bundles_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return each sheet with its frame, joined to its title and page number from the bundle report."""
    relative_path = F.regexp_replace("bundle_path", "^/", "").alias("bundle_path")
    exploded_pages = F.posexplode(F.arrays_zip("files", "titles")).alias("pos", "page")
    pages_df = bundles_df.select(
        relative_path, "page_count", exploded_pages
    ).withColumns({"file_name": F.col("page.files"), "title": F.col("page.titles")})
    name = naming.page_name(F.col("perimeter_id"), F.col("num"))
    sheets_df = with_frames(grid_df, layout).withColumn("file_name", name)
    # Force a sort-merge join: Spark cannot estimate the number of pages and must not broadcast them.
    return sheets_df.join(pages_df.hint("merge"), "file_name").select(
        *("perimeter_id", "num", "file_name", "title", "bundle_path"),
        (F.col("pos") + 1).cast("long").alias("page_no"),
        *("page_count", "area_m2", *FRAME_COLUMNS),
    )


def _build_numbered_grid(members_df: DataFrame, layout: Layout) -> DataFrame:
    return with_gid(merged_sheets(members_df, layout))


class _Run(NamedTuple):
    """Context for one atlas run: its target directory, input version and settings."""

    spark: SparkSession
    target: str
    version: str
    layout: Layout
    theme: str
    id_length: int | None
    order: str
    srid: int

    @classmethod
    def start(cls, source_df: DataFrame, target: str, *settings: object) -> "_Run":
        _, version = run_concurrently(
            source_df.sparkSession,
            lambda: check_ids(source_df),
            lambda: compute_run_version(source_df, *settings),
        )
        return cls(source_df.sparkSession, target, version, *settings)

    def has(self, name: str) -> bool:
        """Return whether the stage has already completed for this layer and these settings."""
        table = Table(self.spark, f"{self.target}/{name}")
        return table.exists() and table.settings().get("version") == self.version

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        with small_batches(self.spark):
            return stage(self.spark, f"{self.target}/{name}", compute, self.version)

    def bind(
        self, grid_df: DataFrame, names_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run the ``index`` and ``bundles`` stages and return the sheet index and bundle report."""
        index_df = self.stage(
            "index",
            lambda: sheet_index(grid_df, names_df, "perimeter_id", "name", self.layout),
        )
        # Version the bundles by index revision: any later run that wrote an index may have
        # overwritten them, even if it was interrupted.
        index_revision = Table(self.spark, f"{self.target}/index").current()
        with small_batches(self.spark), staged(self.spark, self.target) as destination:
            write_bundles = partial(self._write, grid_df, index_df, destination)
            return index_df, stage(
                self.spark, f"{self.target}/bundles", write_bundles, index_revision
            )

    def _write(
        self, grid_df: DataFrame, index_df: DataFrame, place: Destination
    ) -> DataFrame:
        """Write the bundles and move stale ones from earlier runs to ``withdrawn``."""
        bundle_config = Bundling(self.theme, self.id_length, self.order)
        report_df = bind_sheets(
            grid_df, index_df, "name", place, self.layout, bundle_config
        )
        if not is_directory(self.spark, f"{self.target}/{naming.BUNDLE_FOLDER}"):
            return report_df
        report_df = reliable_checkpoint(report_df)
        folder_df = self.spark.range(1).select(
            F.lit(f"/{naming.BUNDLE_FOLDER}").alias("folder")
        )
        existing_df = list_files(folder_df, self.target).filter(
            naming.is_page_name(F.col("file_name"))
        )
        paths_df = existing_df.select(
            F.concat_ws("/", "folder", "file_name").alias("bundle_path")
        )
        stale_df = reliable_checkpoint(
            paths_df.join(report_df.hint("merge"), "bundle_path", "left_anti")
        )
        withdraw(stale_df, self.target, self.target)
        return report_df
