"""Build tables of contents and pack each book's entries into volumes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.kernels.arrays import offsets
from mapfolio.operators.numbering import RANGE_ID, with_range_id, with_running_totals
from mapfolio.runtime import reliable_checkpoint

VOLUME_PAGES = 200
COMBINING_MARKS = r"[\x{300}-\x{36F}]"


def with_page_counts(layer: DataFrame, id_column: str, grid: DataFrame) -> DataFrame:
    """Add ``page_count``, the count of distinct sheet numbers, dropping rows without sheets."""
    by_perimeter = grid.groupBy(F.col("perimeter_id").alias(id_column))
    return layer.join(
        by_perimeter.agg(F.count_distinct("num").alias("page_count")), id_column
    )


def sort_name(name: Column) -> Column:
    """Normalize a name into a sort key that ignores surrounding spaces, accents and case."""

    @F.arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return F.lower(F.regexp_replace(normalize_nfd(F.trim(name)), COMBINING_MARKS, ""))


def table_of_contents(
    entries: DataFrame, book_column: str, id_column: str, name_column: str
) -> DataFrame:
    """Assign ``entry_no`` and a page range to each book's entries in alphabetical order."""
    keyed = reliable_checkpoint(
        entries.withColumn("sort_name", sort_name(F.col(name_column)))
    )
    order_by = [F.asc_nulls_last("sort_name"), id_column]
    weights = {"entry_no": F.lit(1), "last_page": F.col("page_count")}
    numbered = with_running_totals(keyed, [book_column], order_by, weights)
    return numbered.withColumn(
        "first_page", F.col("last_page") - F.col("page_count") + 1
    )


def pack_volumes(
    entries: DataFrame, book_column: str, id_column: str, capacity: int = VOLUME_PAGES
) -> DataFrame:
    """Pack each book's entries into volumes in id order, using next-fit bin packing.

    Next-fit is sequential, but each id range depends on earlier ranges only through the free pages
    left in the current volume. Each range is therefore simulated for every possible starting value,
    these small transition tables are chained, and each range is packed from its actual start state.
    """
    book = F.struct(book_column).alias("book")
    ranged = with_range_id(
        entries.select(book, id_column, "page_count"), ["book", id_column]
    )
    key_ddl = ranged.select("book", RANGE_ID).schema.toDDL()

    def build_transitions(table: pa.Table) -> pa.Table:
        page_counts = table.sort_by(id_column)["page_count"].to_numpy()
        opened, remaining = _simulate_packing(
            page_counts, np.arange(capacity + 1), capacity
        )
        key_row = table.select(["book", RANGE_ID]).slice(0, 1)
        return key_row.append_column("opened", [[opened]]).append_column(
            "left", [[remaining]]
        )

    def assign_volumes(table: pa.Table, state: pa.Table) -> pa.Table:
        table, (state,) = table.sort_by(id_column), state.to_pylist()
        free_pages = state["room"]
        volume = state["volumes"]
        volumes = []
        for page_count in table["page_count"].to_pylist():
            if page_count > free_pages:
                free_pages, volume = capacity, volume + 1
            free_pages -= page_count
            volumes.append(volume)
        return table.append_column("volume_no", pa.array(volumes, pa.int64()))

    by_range = ranged.groupBy("book", RANGE_ID)
    transitions = by_range.applyInArrow(
        build_transitions, f"{key_ddl}, opened array<bigint>, left array<bigint>"
    )
    packed = by_range.cogroup(
        _range_start_states(transitions).groupBy("book", RANGE_ID)
    ).applyInArrow(assign_volumes, f"{ranged.schema.toDDL()}, volume_no bigint")
    return packed.groupBy(
        F.col("book")[book_column].alias(book_column), "volume_no"
    ).agg(
        F.min(id_column).alias("first_code"),
        F.max(id_column).alias("last_code"),
        F.count("*").alias("entry_count"),
        F.sum("page_count").alias("page_count"),
    )


def _simulate_packing(page_counts: np.ndarray, free_pages: np.ndarray, capacity: int):
    """Return the volumes opened and the capacity remaining for each initial ``free_pages``."""
    prefix_sums = offsets(page_counts)
    entry_count = len(page_counts)
    next_start = np.searchsorted(prefix_sums, prefix_sums[:-1] + capacity, "right") - 1
    next_start = np.maximum(next_start, np.arange(entry_count) + 1)
    volume_start = np.searchsorted(prefix_sums, free_pages, "right") - 1
    opened = np.zeros_like(free_pages)
    remaining = free_pages - prefix_sums[-1]
    while (active := volume_start < entry_count).any():
        opened[active] += 1
        remaining[active] = capacity - (
            prefix_sums[-1] - prefix_sums[volume_start[active]]
        )
        volume_start[active] = next_start[volume_start[active]]
    return opened, np.maximum(remaining, 0)


def _range_start_states(transitions: DataFrame) -> DataFrame:
    """Return the free pages (``room``) and the count of ``volumes`` at the start of each range."""

    def make_state(free_pages: Column, volumes: Column) -> Column:
        return F.struct(
            free_pages.cast("int").alias("room"), volumes.cast("long").alias("volumes")
        )

    def advance(states: Column, transition: Column) -> Column:
        free_pages = F.element_at(states, -1)["room"]
        volumes = F.element_at(states, -1)["volumes"]
        next_state = make_state(
            transition["left"][free_pages], volumes + transition["opened"][free_pages]
        )
        return F.array_append(states, next_state)

    # A book has at most one range per partition, so the collected list stays small.
    collected = F.sort_array(
        F.collect_list(F.struct(RANGE_ID, "opened", "left"))
    ).alias("outcomes")
    initial = F.array(make_state(F.lit(0), F.lit(0)))
    states = F.slice(
        F.aggregate("outcomes", initial, advance), 1, F.array_size("outcomes")
    )
    pairs = F.arrays_zip(
        F.col("outcomes")[RANGE_ID].alias(RANGE_ID), states.alias("start")
    )
    range_states = (
        transitions.groupBy("book").agg(collected).select("book", F.inline(pairs))
    )
    return range_states.select("book", RANGE_ID, "start.*")
