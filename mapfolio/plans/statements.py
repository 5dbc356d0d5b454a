"""DuckDB reference queries used to verify plan results.

The queries favour readability over performance and expect each input table as a view with the same
name. A ``{name}`` placeholder in a ``WITH`` clause expands to the CTE in ``shared/<name>.sql``.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_DIR = _PLANS_DIR / "shared"


def find_sql_files() -> dict[str, Path]:
    """Return the SQL file path for each plan that has one, keyed by plan name."""
    return {
        path.stem: path
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.parent != _SHARED_DIR
    }


def expand_shared_ctes(sql: str) -> str:
    """Recursively replace ``{name}`` placeholders with the shared CTE definitions."""

    def render_cte(match: re.Match) -> str:
        body = (_SHARED_DIR / f"{match[1]}.sql").read_text("utf-8")
        return f"{match[1]} AS (\n{expand_shared_ctes(body)})"

    return re.sub(r"\{([a-z_]+)\}", render_cte, sql)


def load_sql(plan_name: str) -> str:
    """Load a plan's reference query with all shared CTEs expanded."""
    return expand_shared_ctes(find_sql_files()[plan_name].read_text("utf-8"))
