"""Small building blocks shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def as_of_lit(as_of=None) -> Column:
    """The as-of instant as a timestamp literal (UTC when no zone is given)."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)


def month_of(c) -> Column:
    """Calendar month 'yyyy-MM' of a timestamp in the session zone (UTC)."""
    return F.date_format(c, "yyyy-MM")


def completed() -> Column:
    """True for status exactly COMPLETED; false (never NULL) otherwise, a NULL status included."""
    return F.coalesce(F.col("status") == "COMPLETED", F.lit(False))


def completed_rows() -> Column:
    """Filter for status exactly COMPLETED; unlike ``completed`` it reaches the Parquet scan."""
    return F.col("status") == "COMPLETED"


def ratio_at_most(num: Column, den: Column, threshold) -> Column:
    """``num / den <= threshold`` by cross-multiplication (exact); NULL when ``den`` is 0."""
    t = F.lit(threshold)
    return F.when(den > 0, num <= t * den).when(den < 0, num >= t * den)


def band(value: Column, bands, otherwise) -> Column:
    """First matching band: ``bands`` is a list of (condition, result)."""
    expr = None
    for cond, result in bands:
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(otherwise))
