"""Assertions as DataFrames: one row per check with its violation count.

All checks of one table run over it in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ("table_name", "check_kind", "check_columns", "violations")


class AssertionFailed(RuntimeError):
    """Raised when a build's assertions report violations."""


def table_checks(df: DataFrame, table: str, not_null: Sequence[str] = (), unique: Sequence[str] = ()) -> DataFrame:
    """Violations of a table's checks, one row for each column that must not be NULL and one for its key.

    The table is read once: rows and NULLs are counted per key, and the counts answer every check. A
    key is violated once for each value (NULL being one) that occurs more than once.
    """
    missing = [F.count_if(F.col(c).isNull()).alias(f"missing{i}") for i, c in enumerate(not_null)]
    per_key = df.groupBy(*unique).agg(F.count(F.lit(1)).alias("copies"), *missing)
    totals = per_key.agg(*(F.sum(f"missing{i}").alias(f"missing{i}") for i in range(len(not_null))), F.count_if(F.col("copies") > 1).alias("repeated"))
    checks = [("not_null", c, f"missing{i}") for i, c in enumerate(not_null)]
    if unique:
        checks.append(("unique", ",".join(unique), "repeated"))
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(kind).alias("check_kind"),
            F.lit(columns).alias("check_columns"),
            F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
        )
        for kind, columns, violations in checks
    ]
    return totals.select(F.inline(F.array(*rows)))


def raise_on_violations(checks: DataFrame) -> DataFrame:
    """Fail when any check has violations; returns the (small) result rows otherwise."""
    bad = checks.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name} {r.check_kind}({r.check_columns})={r.violations}" for r in bad)
        raise AssertionFailed(f"assertions failed: {detail}")
    return checks
