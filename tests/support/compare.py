"""Compare results ignoring row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-4)
    return actual == expected


def assert_rows_match(result: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, ignoring extra columns in the expected rows."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} were expected"
    columns = list(actual[0]) if actual else []
    float_columns = {
        name for row in actual for name in columns if isinstance(row[name], float)
    }

    def sort_key(row: dict) -> tuple:
        exact_values = [str(row[name]) for name in columns if name not in float_columns]
        return exact_values, [
            round(row[name] or 0, 3) for name in columns if name in float_columns
        ]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: expected_row[name]
            for name in columns
            if not is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"{row} should have {mismatches}"
