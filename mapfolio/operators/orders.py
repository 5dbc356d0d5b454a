"""Build many grid orders in one query plan, applying filters as joins and deduplicating cuts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapfolio.layout import LAYOUT_COLUMNS, RowLayout
from mapfolio.operators.cutting import GRID_COLUMNS, cut_sheets
from mapfolio.operators.numbering import with_running_totals
from mapfolio.operators.perimeters import filter_valid_rows
from mapfolio.operators.skew import fan_out_join, salted_join
from mapfolio.runtime import reliable_checkpoint

# Orders may filter on layer columns with this suffix.
FILTER_SUFFIX = "_code"
ORDERS_PER_SALT = 256

_FILTER_KEY = ("layer_name", "filter_column", "filter_value")
_REQUEST_KEY = (*_FILTER_KEY, "layout_id")
_OUTLINE_KEY = ("layer_name", "perimeter_id")
_CUT_KEY = (*_OUTLINE_KEY, "layout_id")


def _filter_columns(layer: DataFrame) -> list[str]:
    return [name for name in layer.columns if name.endswith(FILTER_SUFFIX)]


def validate_orders(
    orders: DataFrame, layouts: DataFrame, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``refusal``: ``bad_layer``, ``bad_filter``, ``bad_layout``, or null for a valid order."""
    requested_layer = F.col("layer_name")
    filter_column = F.col("filter_column")
    is_known_filter = F.lit(False)
    for layer_name, layer in layers.items():
        is_known_filter |= (requested_layer == layer_name) & filter_column.isin(
            _filter_columns(layer)
        )
    valid_layouts = layouts.filter(RowLayout().is_valid).select(
        "layout_id", F.lit(True).alias("_valid")
    )
    rejection_reason = (
        F.when(~requested_layer.isin(list(layers)).eqNullSafe(True), "bad_layer")
        .when(
            ~is_known_filter.eqNullSafe(True) | F.isnull("filter_value"), "bad_filter"
        )
        .when(F.isnull("_valid"), "bad_layout")
    )
    return (
        orders.join(valid_layouts, "layout_id", "left")
        .withColumn("refusal", rejection_reason)
        .drop("_valid")
    )


def build_order_grids(
    orders: DataFrame, layouts: DataFrame, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the grid for each valid order, with ``gid`` starting at 1 per ``order_id``.

    Each layer must have its id in ``perimeter_id``. Requests are deduplicated, and an outline is
    cut once per layout however many requests match it; only the final join replicates its sheets.
    """
    filter_values, outlines = [], []
    for name, layer in layers.items():
        tagged_layer = layer.withColumn("layer_name", F.lit(name))
        filter_values.append(
            tagged_layer.unpivot(_OUTLINE_KEY, _filter_columns(layer), *_FILTER_KEY[1:])
        )
        outlines.append(tagged_layer.select(*_OUTLINE_KEY, "srid", "geom"))
    filter_values, outlines = (
        reduce(DataFrame.unionByName, dfs) for dfs in (filter_values, outlines)
    )

    matches = reliable_checkpoint(
        salted_join(filter_values, orders.select(*_REQUEST_KEY).distinct(), _FILTER_KEY)
    )
    cuts = matches.select(*_CUT_KEY).distinct()
    cuts = cuts.join(layouts.select("layout_id", *LAYOUT_COLUMNS), "layout_id")
    sheets = cut_sheets(
        filter_valid_rows(outlines.join(cuts, list(_OUTLINE_KEY))), RowLayout()
    )
    sheets = reliable_checkpoint(sheets.drop(*LAYOUT_COLUMNS))

    sheet_counts = sheets.groupBy(*_CUT_KEY).agg(F.count("*").alias("size"))
    matches_with_counts = reliable_checkpoint(
        matches.join(sheet_counts, list(_CUT_KEY))
    )
    running_totals = with_running_totals(
        matches_with_counts, _REQUEST_KEY, ["perimeter_id"], {"last_gid": F.col("size")}
    )
    gid_offsets = salted_join(
        orders.select("order_id", *_REQUEST_KEY), running_totals, _REQUEST_KEY
    )
    gid_offsets = gid_offsets.select(
        "order_id", *_CUT_KEY, (F.col("last_gid") - F.col("size")).alias("before")
    )
    return (
        fan_out_join(
            reliable_checkpoint(gid_offsets), sheets, _CUT_KEY, ORDERS_PER_SALT
        )
        .withColumn("gid", F.col("before") + F.col("num"))
        .select("order_id", *GRID_COLUMNS)
    )


def order_report(validated_orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return each order's ``status`` and the size of its grid."""
    per_perimeter = sheets.groupBy("order_id", "perimeter_id").agg(
        F.count("*").alias("sheets"), F.sum("area_m2").alias("area_m2")
    )
    totals = per_perimeter.groupBy("order_id").agg(
        F.count("*").alias("perimeters"),
        F.sum("sheets").alias("sheets"),
        F.max("sheets").alias("max_sheets"),
        F.sum("area_m2").alias("area_m2"),
    )
    build_status = F.when(F.isnull("sheets"), "empty").otherwise("built")
    return validated_orders.join(totals, "order_id", "left").select(
        "order_id",
        F.coalesce("refusal", build_status).alias("status"),
        *(F.zeroifnull(name).alias(name) for name in totals.columns[1:]),
    )
