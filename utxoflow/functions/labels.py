"""Telemetry label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def label_or_unknown(c: str) -> Column:
    """An empty coin or network label becomes ``unknown``; other text is kept as is."""
    v = F.col(c)
    return F.when(v.isNull() | (v == ""), F.lit(UNKNOWN)).otherwise(v)


def outcome(error_col: str = "error") -> Column:
    """``error`` when the operation reported an error, else ``success``."""
    return F.when(F.col(error_col).isNotNull(), F.lit("error")).otherwise(F.lit("success"))


def full_match(c: Column, pattern: str) -> Column:
    """Regular expression anchored at both ends of the text."""
    return c.rlike(r"\A(?:" + pattern + r")\z")
