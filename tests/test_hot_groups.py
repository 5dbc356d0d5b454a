"""Skewed keys are split across tasks without changing the results."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from mapfolio.operators import absorption, binding, neighbours, skew
from mapfolio.operators.numbering import number_sorted_rows, with_running_totals
from mapfolio.operators.sheets import sheet_index
from mapfolio.runtime import GROUP_ROWS_SETTING
from tests.support import laws
from tests.support.compare import assert_rows_match, collect_rows
from tests.support.geometry import compute_measures, normalise_geometry
from tests.support.inputs import TINY_LAYOUT, block, make_grid_df, make_perimeters_df
from tests.support.tables import grouped

pytestmark = pytest.mark.usefixtures("small_groups")


@pytest.fixture
def facts(spark):
    """Return 600 rows: a third with key "hot", a sixth with a null key, the rest in small groups."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 97).cast("string")
    )
    return spark.range(600).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_regular_join(spark, facts, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "key string, n int"
    )
    expected = Counter(facts.join(lookup_df, "key", how).collect())
    assert (
        Counter(skew.salted_join(facts, lookup_df, ["key"], how).collect()) == expected
    )


def test_fan_out_join_distributes_key_skewed_on_both_sides(facts):
    joined_df = skew.fan_out_join(facts, facts.toDF("other", "key"), ["key"], 50, 50)
    rows = joined_df.select("id", "other", F.spark_partition_id()).collect()
    expected = (
        facts.join(facts.toDF("other", "key"), "key").select("id", "other").collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 4


def test_nested_join_emits_one_match_per_bounded_batch(spark, facts):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("5", 3), (None, 4)], "key string, n int"
    )
    batches = skew.nested_join(facts, lookup_df, ["key"], "own", 10).collect()
    actual = Counter((row.key, item.id, row.n) for row in batches for item in row.own)
    assert actual == Counter(map(tuple, facts.join(lookup_df, "key", "left").collect()))
    assert max(len(row.own) for row in batches) == 10
    assert sum(row.key == "hot" for row in batches) < 40


def test_running_totals_continue_across_partitions(facts):
    expected = [
        row | {"total": total}
        for rows in grouped(collect_rows(facts), "key").values()
        for row, total in zip(rows[::-1], accumulate(row["id"] for row in rows[::-1]))
    ]
    assert_rows_match(
        with_running_totals(facts, ["key"], [F.desc("id")], {"total": F.col("id")}),
        expected,
    )


def test_row_numbers_continue_across_partitions(facts):
    sorted_df = (
        facts.dropna()
        .repartitionByRange(9, "key", "id")
        .sortWithinPartitions("key", "id")
    )
    rows = collect_rows(number_sorted_rows(sorted_df, "overall", "key", "in_key"))
    assert [row["overall"] for row in rows] == list(range(1, 501))
    for group in grouped(rows, "key").values():
        assert [row["in_key"] for row in group] == list(range(1, len(group) + 1))


def test_pack_volumes_matches_sequential_packing(spark):
    rng = random.Random(6)
    books = ["big", "big", None, "small"]
    page_counts = [1, 1, 2, 3, 7, 19, 20, 21, 45]
    entries = [
        (rng.choice(books), f"{code:04d}", rng.choice(page_counts))
        for code in range(700)
    ]
    expected = []
    for book in set(books):
        volumes = []
        for _, code, count in (entry for entry in entries if entry[0] == book):
            if not volumes or sum(volumes[-1].values()) + count > 20:
                volumes.append({})
            volumes[-1][code] = count
        for volume_no, volume in enumerate(volumes, 1):
            expected.append(
                (
                    book,
                    volume_no,
                    min(volume),
                    max(volume),
                    len(volume),
                    sum(volume.values()),
                )
            )
    entries_df = spark.createDataFrame(
        entries, "book string, code string, page_count bigint"
    )
    assert Counter(
        binding.pack_volumes(entries_df, "book", "code", 20).collect()
    ) == Counter(expected)


@pytest.fixture
def crowded_grid(spark):
    """Return a grid skewed towards one perimeter, with many tied, duplicate and oversized sheets."""
    rng = random.Random(7)
    sheets = [("big", 1, (0, 0, 1, 1))] * 15 + [("big", 2, (0, 0, 9, 1))] * 2
    for i in range(90):
        x, y = rng.randint(-8, 8), rng.randint(-4, 4)
        bbox = x, y, x + rng.randint(1, 3), y + rng.choice((0.5, 1, 1, 2))
        sheets.append(("big" if i % 3 else f"p{i % 4}", rng.randint(1, 60), bbox))
    return make_grid_df(spark, rng.sample(sheets, len(sheets)))


def add_sheet_measures(grid_df) -> list[dict]:
    sheets = [
        row | {"geom": normalise_geometry(row["geom"])} for row in collect_rows(grid_df)
    ]
    return [sheet | compute_measures(sheet["geom"]) for sheet in sheets]


def test_sheet_count_is_max_sheet_number_per_perimeter(crowded_grid):
    expected = [
        {
            "gid": sheet["gid"],
            "sheet_count": max(other["num"] for other in perimeter_sheets),
        }
        for perimeter_sheets in grouped(
            add_sheet_measures(crowded_grid), "perimeter_id"
        ).values()
        for sheet in perimeter_sheets
    ]
    names_df = crowded_grid.limit(0).select("perimeter_id", F.lit("").alias("name"))
    index_df = sheet_index(crowded_grid, names_df, "perimeter_id", "name", TINY_LAYOUT)
    assert_rows_match(index_df.select(*expected[0]), expected)


def test_merge_sheets_converges_in_two_passes_on_long_row_of_equal_sheets(
    spark, monkeypatch
):
    def offers_spy(groups, layout):
        calls.append(groups)
        return original_offers(groups, layout)

    calls, original_offers = [], absorption._offers
    monkeypatch.setattr(absorption, "_offers", offers_spy)
    spark.conf.set(GROUP_ROWS_SETTING, "200")
    grid_df = make_grid_df(
        spark, [("row", 1, (2 * x, 0, 2 * x + 2, 2)) for x in range(400)]
    )
    groups = dict(
        absorption.merge_sheets(grid_df, TINY_LAYOUT).select("gid", "new_num").collect()
    )
    assert groups == {gid: (gid + 1) // 2 for gid in range(1, 401)}
    assert len(calls) == 2


def test_merge_sheets_matches_sequential_pairwise_merge(crowded_grid):
    expected = laws.expected_absorption(add_sheet_measures(crowded_grid), 4, 2)
    assert_rows_match(absorption.merge_sheets(crowded_grid, TINY_LAYOUT), expected)


def test_merge_sheets_skips_pair_enumeration_for_dense_overlaps(spark, monkeypatch):
    monkeypatch.delattr(absorption, "_offers")
    spark.conf.set(GROUP_ROWS_SETTING, "200")
    rng = random.Random(21)
    corners = [(rng.randrange(14) / 2, rng.randrange(8) / 2) for _ in range(80)]
    grid_df = make_grid_df(
        spark, [("heap", 1, (x, y, x + rng.choice((1, 2)), y + 1)) for x, y in corners]
    )
    assert_rows_match(
        absorption.merge_sheets(grid_df, TINY_LAYOUT),
        laws.expected_absorption(add_sheet_measures(grid_df), 4, 2),
    )


def test_long_chain_forms_one_connected_component(spark):
    codes = random.Random(8).sample([f"{code:03d}" for code in range(60)], 60)
    chain = {code: [[block(x, 0, x + 1, 1)]] for x, code in enumerate(codes)}
    chain["corner"] = [[block(-1, -1, 0, 0)]]
    regions = {code: "r" for code in chain if code != codes[50]}
    perimeters_df = make_perimeters_df(spark, chain, region_code=regions)
    components_df = neighbours.connected_components(perimeters_df, "region_code")
    expected = [
        {
            "perimeter_id": code,
            "block_code": min(component),
            "block_size": len(component),
        }
        for component in (codes[:50], codes[50:51], codes[51:], ["corner"])
        for code in component
    ]
    assert_rows_match(components_df.select(*expected[0]), expected)


def test_colouring_is_valid_and_deterministic_across_batches(spark):
    def cell_id(x: int, y: int) -> str:
        return f"{x}:{y}"

    indices = range(9)
    cells = {
        cell_id(x, y): [[block(x, y, x + 1, y + 1)]] for x in indices for y in indices
    }
    cells["alone"] = [[block(-9, -9, -8, -8)]]
    adjacent_indices = [
        (a, b) for pair in pairwise(indices) for a, b in (pair, pair[::-1])
    ]
    edges = [
        (cell_id(a, c), cell_id(b, c)) for a, b in adjacent_indices for c in indices
    ]
    edges += [
        (cell_id(c, a), cell_id(c, b)) for a, b in adjacent_indices for c in indices
    ]
    rows = collect_rows(
        neighbours.assign_colours(make_perimeters_df(spark, cells), batch_size=20)
    )
    assert len(rows) == len(cells)
    laws.assert_valid_colouring(rows, edges, "perimeter_id")
    reordered_df = make_perimeters_df(spark, dict(reversed(cells.items()))).repartition(
        3
    )
    assert_rows_match(neighbours.assign_colours(reordered_df, batch_size=20), rows)
