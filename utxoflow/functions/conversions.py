"""Number and text conversions of block documents, as JVM-side column expressions.

Spark is lenient where the node's consumers are strict (``conv`` of bad hex
gives 0, ``floor(NaN)`` gives 0, ``$`` matches before a trailing newline), so
every conversion here comes with an explicit validity test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UINT32_MAX = 4294967295
SATOSHIS_PER_COIN = 100_000_000
# Largest amount in coins whose satoshi value still fits a signed 64-bit integer.
MAX_COINS = float(2 ** 63 - 1) / SATOSHIS_PER_COIN


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uint32(c: str | Column) -> Column:
    """True when the value lies in 0..2^32-1; a missing value counts as 0."""
    v = F.coalesce(col_(c), F.lit(0))
    return (v >= 0) & (v <= UINT32_MAX)


def amount_is_valid(c: str | Column) -> Column:
    """A coin amount converts when it is finite, not negative and fits in satoshis."""
    v = F.coalesce(col_(c), F.lit(0.0))
    return (~F.isnan(v)) & (v >= 0) & (v < MAX_COINS)


def to_satoshis(c: str | Column) -> Column:
    """Coins to integer satoshis, rounded half away from zero.

    The fraction is compared with a half on its own: above 2^52 the sum of an odd
    amount and a half is no double and would round up.
    """
    v = F.coalesce(col_(c), F.lit(0.0))
    satoshis = v * F.lit(float(SATOSHIS_PER_COIN))
    whole = F.floor(satoshis)
    return F.when(amount_is_valid(v), whole + (satoshis - whole >= 0.5).cast("long")).cast("long")


def bits_are_valid(c: str | Column) -> Column:
    """Compact target text: non-empty, hex digits only, value at most 2^32-1."""
    s = col_(c)
    stripped = F.regexp_replace(s, r"\A0+", "")
    return (s.isNotNull() & s.rlike(r"\A[0-9a-fA-F]+\z")
            & (F.length(stripped) <= 8))


def parse_bits(c: str | Column) -> Column:
    """Hex compact target to an unsigned number; null when it is not valid."""
    s = col_(c)
    return F.when(bits_are_valid(s), F.conv(s, 16, 10).cast("long"))


def hex_is_valid(c: str | Column) -> Column:
    """Even length and hex digits only (the empty text is valid)."""
    s = F.coalesce(col_(c), F.lit(""))
    return ((F.length(s) % 2) == 0) & ~s.rlike("[^0-9a-fA-F]")


def epoch_seconds_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_seconds(F.coalesce(col_(c), F.lit(0)))
