"""Tests for bundling folders by name alone and merging large bundles in balanced segments."""

import uuid
from pathlib import Path

import pytest
from mapfolio.operators.pages import page_sort_string
from tests.support.pdf import make_page_sort_key


def read_bundles(root: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in (root / "maps/output").iterdir()}


@pytest.mark.parametrize("order", ["name", "number"])
def test_page_sort_string_matches_reference_order(spark, order):
    suffixes = ["10", "2", "02", "0", "x", "", "9" * 18, "1" * 19, "é_3", "😀_3"]
    files = [{"file_name": f"a_{suffix}.pdf"} for suffix in suffixes]
    sorted_df = spark.createDataFrame(files).orderBy(page_sort_string(order))
    assert [row.asDict() for row in sorted_df.collect()] == sorted(
        files, key=make_page_sort_key(order)
    )
