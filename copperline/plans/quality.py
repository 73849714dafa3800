"""The declared assertions on the fact table and marts, and the gated model build.

The build runs models in dependency order and checks each right after it is
written. A model whose inputs were not built, or whose inputs failed a check, is
skipped; everything that can be built is built, and the build then reports failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.operators.checks import ChecksFailed, run_checks
from copperline.plans.models import CrimeModels
from copperline.schemas import CRIME_TYPES

BY_AREA_TYPE = "crimes_by_area_force_month_type"
BY_MONTH_TYPE = "crimes_by_month_type"
FORCE_SHARE = "force_share_by_month_type"
BY_AREA_MONTH = "crimes_by_area_month"
MONTH_VS_PRIOR = "area_month_vs_prior_year"
YEAR_TO_DATE = "area_ytd_vs_prior_year"

# (model, check, columns, accepted values) for every declared assertion.
DECLARED_CHECKS: list[tuple] = [
    ("fct_crimes", "unique", ["id"], None),
    ("fct_crimes", "not_null", ["id"], None),
    (BY_AREA_TYPE, "unique_combination", ["month", "falls_within", "lsoa_code", "crime_type", "lsoa_name"], None),
    (BY_AREA_TYPE, "not_null", ["crime_type"], None),
    (BY_AREA_TYPE, "accepted_values", ["crime_type"], CRIME_TYPES),
    (BY_AREA_TYPE, "not_null", ["month"], None),
    (BY_MONTH_TYPE, "unique_combination", ["month", "crime_type"], None),
    (BY_MONTH_TYPE, "not_null", ["crime_type"], None),
    (BY_MONTH_TYPE, "accepted_values", ["crime_type"], CRIME_TYPES),
    (BY_MONTH_TYPE, "not_null", ["month"], None),
    (BY_AREA_MONTH, "unique_combination", ["lsoa_code", "month"], None),
    (BY_AREA_MONTH, "not_null", ["month"], None),
    (MONTH_VS_PRIOR, "unique_combination", ["lsoa_code", "month"], None),
    (MONTH_VS_PRIOR, "not_null", ["month"], None),
    (YEAR_TO_DATE, "unique_combination", ["lsoa_code"], None),
    (YEAR_TO_DATE, "not_null", ["lsoa_code"], None),
    (YEAR_TO_DATE, "not_null", ["longitude"], None),
    (YEAR_TO_DATE, "not_null", ["latitude"], None),
]

# Models in build order with the models each reads.
BUILD_ORDER: list[tuple[str, list[str]]] = [
    ("fct_crimes", []),
    ("fct_outcomes", []),
    ("fct_stop_and_search", []),
    (BY_AREA_TYPE, ["fct_crimes"]),
    (BY_MONTH_TYPE, [BY_AREA_TYPE]),
    (FORCE_SHARE, [BY_AREA_TYPE, BY_MONTH_TYPE]),
    (BY_AREA_MONTH, ["fct_crimes"]),
    (MONTH_VS_PRIOR, [BY_AREA_MONTH]),
    (YEAR_TO_DATE, [MONTH_VS_PRIOR]),
]

_MODEL_ATTR = {
    "fct_crimes": "fct_crimes",
    "fct_outcomes": "fct_outcomes",
    "fct_stop_and_search": "fct_stop_and_search",
    BY_AREA_TYPE: "area_force_month_type",
    BY_MONTH_TYPE: "month_type",
    FORCE_SHARE: "force_share",
    BY_AREA_MONTH: "area_month",
    MONTH_VS_PRIOR: "area_month_vs_prior",
    YEAR_TO_DATE: "area_ytd",
}


def checks_for(model: str) -> list[tuple]:
    return [c for c in DECLARED_CHECKS if c[0] == model]


def mart_checks(models: CrimeModels) -> DataFrame:
    """Every declared assertion with its failure count and verdict."""
    tables = {m: getattr(models, _MODEL_ATTR[m]) for m in {c[0] for c in DECLARED_CHECKS}}
    return run_checks(tables, DECLARED_CHECKS)


def build_marts(models: CrimeModels) -> DataFrame:
    """Build facts and marts in order, checking each; skip dependents of failures.

    Returns one row per model: status 'built' or 'skipped', its row count and its
    number of failed assertions (NULL when skipped). Call `raise_if_failed` on the
    result to turn a failed assertion into a failed run.
    """
    spark = models.spark
    healthy: set[str] = set()
    rows = []
    for model, inputs in BUILD_ORDER:
        if not all(i in healthy for i in inputs):
            rows.append((model, "skipped", None, None))
            continue
        table = getattr(models, _MODEL_ATTR[model])
        n = table.count()
        declared = checks_for(model)
        failed = 0
        if declared:
            report = run_checks({model: table}, declared)
            failed = report.where(~F.col("passed")).count()
        if failed == 0:
            healthy.add(model)
        rows.append((model, "built", n, failed))
    return spark.createDataFrame(
        rows, "model string, status string, rows bigint, failed_checks bigint"
    )


def raise_if_failed(status: DataFrame) -> None:
    """Fail the run when an assertion failed; takes what `build_marts` or `mart_checks` returns."""
    bad = ~F.col("passed") if "passed" in status.columns else F.col("failed_checks") > 0
    failed = status.where(bad).select("model").distinct().collect()
    if failed:
        raise ChecksFailed("failed checks in: " + ", ".join(r["model"] for r in failed))
