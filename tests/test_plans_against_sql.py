"""Check that each plan with a DuckDB reference query returns the same rows as that query."""

import importlib

import pytest

from mapfolio.plans.statements import load_sql, find_sql_files
from tests.support.compare import assert_rows_match


def marked(plan_name: str):
    module = importlib.import_module(
        f"mapfolio.plans.{find_sql_files()[plan_name].parent.name}"
    )
    return pytest.param(
        plan_name, marks=pytest.mark.plan(run=getattr(module, plan_name))
    )


@pytest.mark.parametrize("name", [marked(name) for name in find_sql_files()])
def test_plan_matches_reference_sql(result, duck, name):
    expected = duck.sql(load_sql(name)).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows_match(result.rows, expected.to_pylist())
