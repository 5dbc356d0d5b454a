"""Choose a layout and budget a print run before any grid is stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions import geometry as G
from mapfolio.functions.bands import band_count, is_oversize, needed_scale
from mapfolio.functions.boxes import BOX_COLUMNS, Box
from mapfolio.functions.reuse import built_once
from mapfolio.functions.slices import sheet_count
from mapfolio.layout import GroundDimensions, Layout, RowLayout
from mapfolio.operators.bands import BAND_ALLOWANCE_M
from mapfolio.operators.perimeters import VALID, with_fields, with_status
from mapfolio.runtime import task_count

# Maximum number of layouts to embed in the query plan as a literal.
MAX_INLINE_LAYOUTS = 1_000
QUANTILES = {"scale_p50": 0.5, "scale_p90": 0.9, "scale_p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def with_ground_size(df: DataFrame, layout: GroundDimensions) -> DataFrame:
    """Add ``ground_width`` and ``ground_height``, the ground size of one sheet in metres."""
    sizes = {"ground_width": layout.ground_width, "ground_height": layout.ground_height}
    return df.withColumns({name: F.lit(size) for name, size in sizes.items()})


def cross_join_layouts(
    perimeters: DataFrame, layouts: DataFrame, max_inline: int = MAX_INLINE_LAYOUTS
) -> DataFrame:
    """Cross join perimeters with the valid layouts, or add null layout columns if there are none.

    Up to ``max_inline`` layouts are exploded from a literal. Beyond that, the layouts are
    replicated for each salt value and equi-joined on the salt.
    """
    valid_layouts = layouts.filter(RowLayout().is_valid).drop("layout_name")
    json_rows = (
        valid_layouts.select(F.to_json(F.struct("*"))).limit(max_inline + 1).collect()
    )
    if len(json_rows) <= max_inline:
        layouts_json = f"[{','.join(row[0] for row in json_rows)}]"
        layout_array = F.from_json(
            F.lit(layouts_json), f"array<{valid_layouts.schema.simpleString()}>"
        )
        return perimeters.select("*", F.inline_outer(layout_array))
    num_salts = task_count(perimeters.sparkSession)
    salted = perimeters.withColumn(
        "_lane", F.pmod(F.hash("perimeter_id"), F.lit(num_salts))
    )
    replicated = valid_layouts.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), "_lane").drop("_lane")


def with_sheet_total(
    perimeters: DataFrame, layout: GroundDimensions, output_col: str = "sheets"
) -> DataFrame:
    """Add each perimeter's sheet count, without shuffling or evaluating the cut twice."""
    return with_fields(perimeters, F.struct(_sheet_total(layout).alias(output_col)))


@built_once
def _sheet_total(layout: GroundDimensions) -> Column:
    return sheet_count(F.col("geom"), Box.named(), layout)


def with_area(perimeters: DataFrame) -> DataFrame:
    """Add ``area_m2``. Call this before replicating rows so that the area is computed once."""
    return with_fields(perimeters, F.struct(G.area("geom").alias("area_m2")))


def cut_summary(perimeters: DataFrame, layouts: DataFrame) -> DataFrame:
    """Summarise oversize perimeters and maximum band counts per layout from bounding boxes only."""
    box, layout = Box.named(), RowLayout()
    oversize = is_oversize(box, layout)
    counts = {"fitting": F.count_if(~oversize), "oversize": F.count_if(oversize)}
    band_metrics = {
        "max_rows": band_count(box.height, layout.ground_height),
        "max_cols": band_count(box.width, layout.ground_width),
        "band_width": box.width + BAND_ALLOWANCE_M,
    }
    totals = cross_join_layouts(perimeters, layouts).groupBy("layout_id")
    totals = totals.agg(
        *(count.alias(name) for name, count in counts.items()),
        *(
            F.max(F.when(oversize, value)).alias(name)
            for name, value in band_metrics.items()
        ),
    )
    zero_fill_cols = ["ground_width", "ground_height", *counts]
    return with_ground_size(layouts.join(totals, "layout_id", "left"), layout).select(
        "layout_id",
        layout.is_valid.alias("is_valid"),
        *(
            F.when(layout.is_valid, F.zeroifnull(name)).alias(name)
            for name in zero_fill_cols
        ),
        *band_metrics,
    )


def compare_layouts(perimeters: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the layer's page totals and paper fill ratio for each valid layout."""
    layout, sheets = RowLayout(), F.col("sheets")
    candidates = cross_join_layouts(with_area(perimeters), layouts).filter(
        F.isnotnull("layout_id")
    )
    return (
        with_sheet_total(candidates, layout)
        .groupBy("layout_id")
        .agg(
            F.count("*").alias("perimeters"),
            F.sum(sheets).alias("sheets"),
            F.count_if(sheets == 1).alias("single_sheet"),
            F.max(sheets).alias("max_sheets"),
            (F.sum("area_m2") / (F.sum(sheets) * F.max(layout.frame_area))).alias(
                "fill_ratio"
            ),
        )
    )


def best_orientation(perimeters: DataFrame, landscape: Layout) -> DataFrame:
    """Choose the orientation with fewer sheets for each perimeter, preferring landscape on ties."""
    layouts_by_col = {
        "landscape_sheets": landscape,
        "portrait_sheets": landscape.turned(),
    }
    counts = perimeters.withColumns(
        {name: _sheet_total(layout) for name, layout in layouts_by_col.items()}
    )
    sheets_saved = F.col("landscape_sheets") - F.least(*layouts_by_col)
    orientation = F.when(sheets_saved > 0, "portrait").otherwise("landscape")
    return counts.select(
        "perimeter_id",
        *layouts_by_col,
        orientation.alias("orientation"),
        sheets_saved.alias("sheets_saved"),
    )


def single_page_layouts(
    perimeters: DataFrame, layouts: DataFrame, map_window: Layout
) -> DataFrame:
    """Find each perimeter's most detailed one-page layout and the scale to fit ``map_window``."""
    box, layout = Box.named(), RowLayout()
    fits = ~is_oversize(box, layout)
    sort_key = F.struct("map_scale", layout.width_mm * layout.height_mm, "layout_id")
    best_layout = F.min(F.when(fits, sort_key))
    return (
        cross_join_layouts(perimeters, layouts)
        .groupBy("perimeter_id")
        .agg(
            F.count_if(fits).alias("fitting_layouts"),
            best_layout["layout_id"].alias("layout_id"),
            best_layout["map_scale"].alias("map_scale"),
            F.max(needed_scale(box, map_window)).alias("needed_scale"),
        )
    )


def scale_for_page_budget(
    perimeters: DataFrame, layout: Layout, max_pages: int = 4, scale_step: int = 5000
) -> DataFrame:
    """Find each perimeter's first scale, from the layout's upwards, that fits in ``max_pages``.

    Most perimeters fit at the layout's base scale. Sheet count is not monotonic in scale, so the
    rest try every step between a lower bound from their area and an upper bound from their box.
    """
    scale = F.col("map_scale")
    base_scale = F.lit(int(layout.map_scale)).cast("long")
    base_sheets = F.col("base_sheets")
    # Once the box spans less than k sheets on each axis, it has at most k rows of k columns.
    upper_bound = needed_scale(Box.named(), layout) / int(max_pages**0.5) * (1 + 1e-9)
    max_area = max_pages * layout.ground_width * layout.ground_height
    lower_bound = layout.map_scale * F.sqrt(G.area("geom") / max_area) * (1 - 1e-9)
    step_bounds = (
        F.greatest(F.ceil((bound - base_scale) / scale_step), F.lit(1))
        for bound in (lower_bound, upper_bound)
    )
    step = F.explode_outer(
        F.when(base_sheets > max_pages, F.sequence(*step_bounds))
    ).alias("_step")
    candidates = with_sheet_total(perimeters, layout, "base_sheets").select("*", step)
    # Null out the bounding box of perimeters already within budget so they are not cut again.
    boxes = {name: F.when(base_sheets > max_pages, F.col(name)) for name in BOX_COLUMNS}
    candidates = candidates.withColumns(
        {"map_scale": base_scale + F.zeroifnull("_step") * scale_step, **boxes}
    )
    candidate_layout = RowLayout(
        layout.width_mm, layout.height_mm, layout.overlap_mm, scale
    )
    sheets = F.when(base_sheets > max_pages, F.col("sheets")).otherwise(base_sheets)
    feasible_scale = F.when(sheets <= max_pages, scale)
    return (
        with_sheet_total(candidates, candidate_layout)
        .groupBy("perimeter_id")
        .agg(
            F.min(feasible_scale).alias("map_scale"),
            F.min_by(sheets, feasible_scale).alias("sheets"),
            F.min(base_sheets).alias("base_sheets"),
        )
    )


def rollup_page_totals(
    layer: DataFrame, layout: Layout, srid: int = G.DEFAULT_SRID
) -> DataFrame:
    """Roll up page totals by department, region and overall. Invalid rows count but add no pages."""
    is_valid = F.col("status") == VALID
    validated = with_status(layer, srid)
    masked = validated.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in BOX_COLUMNS}
    )
    sheets = F.col("sheets")
    group_cols = ("region_code", "department_code")
    tier = F.lit(["department", "region", "all"])[F.bit_count(F.grouping_id())]
    totals = {
        "commune_count": F.count("*"),
        "unsound": F.count_if(~is_valid),
        "single_sheet": F.count_if(sheets == 1),
        "ten_or_more": F.count_if(sheets >= 10),
        "sheets": F.sum(sheets),
        "max_sheets": F.max(sheets),
    }
    # A rollup of empty input has no grand total row, so union in a placeholder.
    placeholder = layer.sparkSession.range(1).select(F.lit("all").alias("tier"))
    return (
        with_sheet_total(masked, layout)
        .rollup(*group_cols)
        .agg(tier.alias("tier"), *(total.alias(name) for name, total in totals.items()))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("tier", *group_cols)
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in totals))
    )


def scale_quantiles(
    perimeters: DataFrame, key: Column | str, map_window: Layout
) -> DataFrame:
    """Return the scales at which 50%, 90%, 99% and all of each key's perimeters fit on one page."""
    scale = needed_scale(Box.named(), map_window)
    quantiles = F.percentile_approx(scale, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return perimeters.groupBy(key).agg(
        F.count("*").alias("perimeters"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max(scale).alias("max_scale"),
    )
