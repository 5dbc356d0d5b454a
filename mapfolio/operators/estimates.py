"""Sheet count estimates without a full cut: sampled totals per layout and predictions per outline."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.bands import Bands, is_oversize
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.edges import clamp
from mapfolio.functions.slices import sheet_count
from mapfolio.layout import GroundDimensions, Layout, RowLayout
from mapfolio.operators.perimeters import filter_valid_rows, with_fields
from mapfolio.operators.sizing import cross_join_layouts
from mapfolio.runtime import reliable_checkpoint

# Expected relative error of a perimeter's initial sheet count estimate.
GUESS_SPREAD = 1 / 3
# An estimate is accepted once this many standard errors fit within the error tolerance.
STANDARD_ERRORS = 4.5
# Outlines fill most of their bounding box, so the initial estimate is this far from min to max.
ESTIMATE_FRACTION = 0.75
# Decimal sums do not depend on row order.
_EXACT_DECIMAL = "decimal(34,4)"


def sheet_bounds(box: Box, layout: GroundDimensions) -> tuple[Column, Column]:
    """Return the minimum and maximum sheet count for an outline with this bounding box."""
    max_sheets = (
        Bands.rows(box, layout).size.cast("long") * Bands.columns(box, layout).size
    )
    return F.when(is_oversize(box, layout), 2).otherwise(1), max_sheets


def estimate_sheet_totals(
    layer: DataFrame, layouts: DataFrame, error: float = 0.02
) -> DataFrame:
    """Estimate the sheet total of all valid rows per valid layout, within relative ``error``.

    Bounding boxes give an initial estimate for every perimeter. Perimeters are sampled by a hash of
    their id, with probability proportional to that estimate's possible error, and cut to correct it
    (Horvitz-Thompson estimator). Cochran's formula sets the initial sample size from the error
    tolerance. The sample is then enlarged until its estimated standard error is small enough.
    """
    sample_size = (STANDARD_ERRORS * GUESS_SPREAD / error) ** 2
    sample_rate = sample_size / (sample_size + layer.count())
    while True:
        totals = reliable_checkpoint(
            _sampled_totals(filter_valid_rows(layer), layouts, sample_rate)
        )
        # A sampled row represents at most 1 / sample_rate sheets; the extra term covers unsampled rows.
        margin = STANDARD_ERRORS * (F.sqrt("variance") + 2 / sample_rate)
        if (
            sample_rate >= 1
            or totals.filter(margin > error * F.col("estimated_sheets")).isEmpty()
        ):
            return totals.drop("variance")
        sample_rate *= 4


def _sampled_totals(
    perimeters: DataFrame, layouts: DataFrame, sample_rate: float
) -> DataFrame:
    layout = RowLayout()
    min_sheets, max_sheets = sheet_bounds(Box.named(), layout)
    initial_estimate = F.col("guess")
    probability = F.col("chance")
    box_estimates = F.struct(
        min_sheets.alias("fewest"),
        (min_sheets + ESTIMATE_FRACTION * (max_sheets - min_sheets)).alias("guess"),
        F.least(sample_rate * (max_sheets - min_sheets), F.lit(1.0)).alias("chance"),
    )
    candidates = with_fields(
        cross_join_layouts(perimeters, layouts).dropna(subset="layout_id"),
        box_estimates,
    )
    is_sampled = (
        F.shiftrightunsigned(F.xxhash64("perimeter_id"), 11) / 2**53 < probability
    )
    sampled_cols = (
        F.when(is_sampled, F.col(name)).alias(f"drawn_{name}")
        for name in ("geom", *BOX_COLUMNS)
    )
    sample = with_fields(candidates, F.struct(*sampled_cols))
    sheets = sheet_count(F.col("drawn_geom"), Box.named("drawn_"), layout)
    correction = F.col("correction")
    estimate = F.round(
        F.sum((initial_estimate + correction).cast(_EXACT_DECIMAL))
    ).cast("long")
    return (
        sample.withColumn(
            "correction",
            F.when(is_sampled, (sheets - initial_estimate) / probability).otherwise(0),
        )
        .groupBy("layout_id")
        .agg(
            F.count("*").alias("perimeters"),
            F.count_if(F.col("fewest") == 1).alias("fitting"),
            F.greatest(estimate, F.sum("fewest")).alias("estimated_sheets"),
            F.sum(((1 - probability) * correction**2).cast(_EXACT_DECIMAL)).alias(
                "variance"
            ),
        )
    )


def measure_outlines(perimeters: DataFrame, *kept: str) -> DataFrame:
    """Compute the model inputs: bounding box, area, outline length and polygon count."""
    geom = F.col("geom")
    return perimeters.select(
        "perimeter_id",
        *kept,
        *BOX_COLUMNS,
        G.area("geom").alias("area_m2"),
        G.outline_length("geom").alias("outline_m"),
        F.array_size(geom).alias("polygons"),
    )


def _sheet_model_features(layout: Layout) -> dict[str, Column]:
    """Build scale-invariant features describing how much of its bounding box an outline fills."""
    box = Box.named()
    num_rows = Bands.rows(box, layout).size
    num_columns = Bands.columns(box, layout).size
    width_in_pages = box.width / layout.ground_width
    height_in_pages = box.height / layout.ground_height
    page_area = layout.ground_width * layout.ground_height
    # Expected grid cells intersected grow with area, outline length and polygon count (Santaló).
    cell_coverage = F.col("area_m2") / page_area + F.col("outline_m") / (
        2 * page_area**0.5
    )
    cell_coverage = (cell_coverage + F.col("polygons")) / num_rows / num_columns
    return {
        "box_fill": F.col("area_m2") / box.area,
        "cells_met": F.least(cell_coverage, F.lit(1.0)),
        "width_used": width_in_pages / num_columns,
        "height_used": height_in_pages / num_rows,
        "last_column": F.sqrt(F.greatest(width_in_pages - num_columns + 1, F.lit(0.0)))
        / num_columns,
        "per_row": 1 / num_rows,
        "per_column": 1 / num_columns,
        "one_band": ((num_rows == 1) | (num_columns == 1)).cast("double"),
        "one_polygon": (F.col("polygons") == 1).cast("double"),
    }


def fit_sheet_model(examples: DataFrame, layout: Layout) -> PipelineModel | None:
    """Fit a regression on ``sheets``, normalized between the bounding box's min and max counts.

    Return None if the two bounds are equal for every example, which leaves no training data.
    """
    min_sheets, max_sheets = sheet_bounds(Box.named(), layout)
    features = _sheet_model_features(layout)
    label = (F.col("sheets") - min_sheets) / (max_sheets - min_sheets)
    training = examples.filter(max_sheets > min_sheets)
    if training.isEmpty():
        return None
    training = training.withColumns(
        {**features, "label": label, "weight": max_sheets - min_sheets}
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
    return Pipeline(stages=[assembler, regression]).fit(training)


def predict_sheet_counts(
    measures: DataFrame, model: PipelineModel | None, layout: Layout
) -> DataFrame:
    """Add the ``predicted`` sheet count, clamped to the range that the bounding box allows."""
    min_sheets, max_sheets = sheet_bounds(Box.named(), layout)
    if model:
        predictions = model.transform(
            measures.withColumns(_sheet_model_features(layout))
        )
    else:
        predictions = measures.withColumn(
            "prediction", _sheet_model_features(layout)["cells_met"]
        )
    predicted = min_sheets + clamp(F.col("prediction"), 0.0, 1.0) * (
        max_sheets - min_sheets
    )
    return predictions.select(
        *measures.columns, F.round(predicted, 2).alias("predicted")
    )
