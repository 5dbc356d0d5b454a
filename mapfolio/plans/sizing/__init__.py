"""Plans for choosing an atlas layout and scale and estimating page counts."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapfolio.layout import A4_LANDSCAPE
from mapfolio.operators import estimates, sizing
from mapfolio.operators.cover import minimize_sheets
from mapfolio.operators.families import cluster_window_sizes
from mapfolio.plans.inputs import rename_id_to_commune_code, layer, read_valid_communes
from mapfolio.runtime import reliable_checkpoint, new_run_dir
from mapfolio.sources.store import VersionedOutput
from mapfolio.sources.tables import read_table

# Communes whose code ends in one of these digits are held out of training as the test set.
HOLDOUT_SUFFIXES = tuple("0123456")


def _read_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layouts")


def layout_cut_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each layout's page coverage and required cuts and bands before grid generation."""
    return sizing.cut_summary(
        read_valid_communes(spark, data_dir), _read_layouts(spark, data_dir)
    )


def layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare layouts by total page count and paper usage across all communes."""
    return sizing.compare_layouts(
        read_valid_communes(spark, data_dir), _read_layouts(spark, data_dir)
    )


def sheet_total_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each layout's total page count to within 2% from a sample of communes."""
    return estimates.estimate_sheet_totals(
        layer(spark, data_dir), _read_layouts(spark, data_dir)
    )


def best_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose landscape or portrait for each commune, whichever needs fewer pages."""
    return rename_id_to_commune_code(
        sizing.best_orientation(read_valid_communes(spark, data_dir), A4_LANDSCAPE)
    )


def single_page_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most detailed layout that fits each commune on a single page."""
    communes = read_valid_communes(spark, data_dir)
    layouts = _read_layouts(spark, data_dir)
    return rename_id_to_commune_code(
        sizing.single_page_layouts(communes, layouts, A4_LANDSCAPE)
    )


def scale_for_page_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most detailed scale at which each commune needs no more than four pages."""
    return rename_id_to_commune_code(
        sizing.scale_for_page_budget(read_valid_communes(spark, data_dir), A4_LANDSCAPE)
    )


def fewest_sheets_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize page placement to cover each commune with fewer pages than the centred grid."""
    return rename_id_to_commune_code(
        minimize_sheets(read_valid_communes(spark, data_dir), A4_LANDSCAPE)
    )


def print_run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the page counts of a newly generated atlas by department, by region and overall."""
    return sizing.rollup_page_totals(layer(spark, data_dir), A4_LANDSCAPE)


def extent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scales at which 50%, 90% and 99% of each region's communes fit on one page."""
    quantiles = sizing.scale_quantiles(
        read_valid_communes(spark, data_dir), "region_code", A4_LANDSCAPE
    )
    return quantiles.withColumnRenamed("perimeters", "commune_count")


def sheet_count_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train, save and apply a model that predicts a commune's page count without building a grid."""
    is_holdout = F.right("perimeter_id", F.lit(1)).isin(*HOLDOUT_SUFFIXES)
    labelled_communes = sizing.with_sheet_total(
        read_valid_communes(spark, data_dir), A4_LANDSCAPE
    )
    features = reliable_checkpoint(
        estimates.measure_outlines(labelled_communes, "sheets")
    )
    model = estimates.fit_sheet_model(features.filter(~is_holdout), A4_LANDSCAPE)
    if model:
        model_path = VersionedOutput(
            spark, target or new_run_dir(spark, "model")
        ).publish(model.save)
        model = PipelineModel.load(model_path)
    predictions = estimates.predict_sheet_counts(
        features, model, A4_LANDSCAPE
    ).withColumn("held_out", is_holdout)
    return rename_id_to_commune_code(
        predictions.select("perimeter_id", "held_out", "sheets", "predicted")
    )


def window_format_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group communes into six clusters by size and shape, each with a suggested window format."""
    return rename_id_to_commune_code(
        cluster_window_sizes(read_valid_communes(spark, data_dir))
    )
