"""Ordered rule chains: the first rule that fires labels a row, else NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """A CASE WHEN chain over (condition, reason) pairs in order; NULL when none fires.

    A condition that evaluates to NULL does not fire, as in SQL.
    """
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def record_key(*parts: Column | str) -> Column:
    """Parts joined with '/', each NULL part written '?' (raw text kept, so '01' stays '01')."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("?")) for p in parts]
    return F.concat_ws("/", *cols)
