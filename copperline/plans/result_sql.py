"""Plain-SQL statements of what the queries return, for checking the Spark plans.

Each `sql/<name>.sql` file is a SELECT over the archive tables (`archive_files`,
`street_rows`, `outcome_rows`, `search_rows`, `run_log`) or over the views before
it in `VIEWS`. `statement(name)` chains the views into one `WITH` statement that
DuckDB runs over the same Parquet tables; the tests compare its rows with the
Spark result. The SQL is written independently of the DataFrame plans, favouring
the most literal reading (correlated subqueries, integer rounding) over speed.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared views in dependency order.
VIEWS = [
    "members",
    "folder_months",
    "header_problems",
    "line_violations",
    "verdicts",
    "kept_files",
    "raw_crimes",
    "raw_outcomes",
    "raw_searches",
    "fct_crimes",
    "fct_outcomes_typed",
    "fct_stop_and_search",
    "crimes_by_area_force_month_type",
    "crimes_by_month_type",
    "force_share_by_month_type",
    "crimes_by_area_month",
    "area_month_vs_prior_year",
    "area_ytd_vs_prior_year",
    "change_map_rows",
    "report_headlines",
    "mart_checks",
]

# Views that exist only as building blocks and are not query results.
_BUILDING_BLOCKS = {
    "members",
    "folder_months",
    "header_problems",
    "line_violations",
    "verdicts",
    "kept_files",
    "raw_crimes",
    "raw_outcomes",
    "raw_searches",
    "fct_outcomes_typed",
}


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(l for l in lines if not l.lstrip().startswith("--")).strip().rstrip(";")


def names() -> list[str]:
    """Query names that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _BUILDING_BLOCKS)


def with_views(select: str) -> str:
    """`select` (a query over the shared views) as one statement with the views as CTEs."""
    ctes = ",\n".join(f"{v} AS (\n{_body(v)}\n)" for v in VIEWS)
    return f"WITH {ctes}\nSELECT * FROM ({select}) AS result"


def statement(name: str) -> str:
    """One DuckDB statement for query `name`, with every shared view as a CTE."""
    return with_views(f"SELECT * FROM {name}" if name in VIEWS else _body(name))
