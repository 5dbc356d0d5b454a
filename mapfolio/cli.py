"""Command-line interface: ``python -m mapfolio grid | merge | atlas | run | plans``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mapfolio.functions import naming
from mapfolio.functions.geometry import DEFAULT_SRID
from mapfolio.jobs.atlas import make_atlas
from mapfolio.jobs.bundles import merge_folders
from mapfolio.jobs.grids import store_grid
from mapfolio.layout import A4_LANDSCAPE, LAYOUT_COLUMNS, Layout
from mapfolio.operators.perimeters import decode_layer
from mapfolio.plans import grids, layers, pages, sheets, sizing
from mapfolio.runtime import new_run_dir, session_builder
from mapfolio.sources.store import Table, overwrite_table
from mapfolio.sources.tables import read_layer

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (layers, sizing, grids, sheets, pages)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "plans":
        print(*(f"{name}: {plan.__doc__}" for name, plan in PLANS.items()), sep="\n")
        return
    result_df = options.job(session_builder().getOrCreate(), options)
    if options.result:
        result_df = overwrite_table(result_df, options.result)
    result_df.drop("geom").show(truncate=40)


def _layout_from_options(options: argparse.Namespace) -> Layout:
    return Layout(*(getattr(options, name) for name in LAYOUT_COLUMNS))


def _layer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    layer = read_layer(spark, options.layer)
    encoding = options.encoding
    return decode_layer(layer, "geom", encoding, options.srid) if encoding else layer


def _grid(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Split a layer into numbered sheets and write them to the target."""
    layer = _layer(spark, options)
    layout = _layout_from_options(options)
    return store_grid(
        layer, options.id_column, options.target, layout, options.where, options.srid
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the PDF pages of one folder into one file per perimeter, in its output subfolder."""
    folder_rows = [("", options.theme, options.id_length or naming.DEFAULT_ID_LENGTH)]
    folders_df = spark.createDataFrame(
        folder_rows, "folder string, theme string, id_length int"
    )
    records_dir = options.records or new_run_dir(spark, "merge")
    report_df = merge_folders(
        folders_df, options.folder, records_dir, options.order, options.part_files
    )
    skipped_table = Table(spark, f"{records_dir}/skipped")
    print(
        f"{skipped_table.read().count()} files were skipped; they are listed in {skipped_table.current()}"
    )
    return report_df


def _atlas(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build one PDF per perimeter from a layer; rerun to resume after an interruption."""
    atlas_kwargs = {
        name: getattr(options, name)
        for name in ("where", "theme", "id_length", "order")
    }
    layer = _layer(spark, options)
    columns = (options.id_column, options.name_column)
    return make_atlas(
        layer,
        *columns,
        options.target,
        layout=_layout_from_options(options),
        srid=options.srid,
        **atlas_kwargs,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in plan on a folder containing the standard tables."""
    plan = PLANS[options.plan]
    if options.target is None:
        return plan(spark, options.data_dir)
    if "target" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{options.plan} writes nothing itself; use --result to store its rows"
        )
    return plan(spark, options.data_dir, target=options.target)


def _build_parser() -> argparse.ArgumentParser:
    grid_args = argparse.ArgumentParser(add_help=False)
    grid_args.add_argument(
        "layer", help="a Parquet path, or the name of a catalog table"
    )
    grid_args.add_argument("target", help="the folder to write to")
    grid_args.add_argument("--id-column", default="commune_code")
    grid_args.add_argument("--where", help="a SQL condition that picks the rows to cut")
    grid_args.add_argument(
        "--encoding", choices=("wkb", "geojson"), help="if geom is still encoded"
    )
    grid_args.add_argument("--srid", type=int, default=DEFAULT_SRID)
    for name in LAYOUT_COLUMNS:
        default = getattr(A4_LANDSCAPE, name)
        grid_args.add_argument(
            f"--{name.replace('_', '-')}", type=float, default=default
        )

    bundle_args = argparse.ArgumentParser(add_help=False)
    bundle_args.add_argument(
        "--theme", default=naming.DEFAULT_THEME, help="follows the id in names"
    )
    bundle_args.add_argument(
        "--id-length", type=int, help="the length of the id in page names"
    )
    bundle_args.add_argument("--order", choices=("name", "number"), default="name")

    parser = argparse.ArgumentParser(prog="mapfolio")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument(
            "--result", help="also store the rows shown, all of them, in this folder"
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("grid", _grid, grid_args)
    merge_parser = add_command("merge", _merge, bundle_args)
    merge_parser.add_argument("folder", help="the folder that holds the pages")
    merge_parser.add_argument(
        "--records", help="where to keep the report and the list of skipped files"
    )
    merge_parser.add_argument(
        "--part-files", type=int, help="split bundles after this many files"
    )
    atlas_parser = add_command("atlas", _atlas, grid_args, bundle_args)
    atlas_parser.add_argument("--name-column", default="commune_name")
    run_parser = add_command("run", _run)
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--target", help="where a plan that writes puts its outputs"
    )
    subparsers.add_parser("plans", help="List the ready-made plans.")
    return parser
