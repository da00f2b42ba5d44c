"""Column expressions that carry the marketplace's business rules.

All of them compile to JVM expressions inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review score is exactly one character from 1 to 5. \A and \z anchor the whole text:
# Java's $ would also match before a final line break and accept "5\n".
SCORE_PATTERN = r"\A[1-5]\z"

# The one text form review dates take: 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_TEXT_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Rule-based segment names.
VIP = "VIP Customers"
ACTIVE = "Active Customers"
AT_RISK = "At-Risk Customers"
LOST = "Lost Customers"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_score(score: str | Column) -> Column:
    """True when the score text is one digit from 1 to 5; null text is not valid."""
    return F.coalesce(_col(score).rlike(SCORE_PATTERN), F.lit(False))


def score_as_int(score: str | Column) -> Column:
    """The score digit as an int; text that is not a number gives null instead of failing."""
    return _col(score).try_cast("int")


def parse_timestamp_text(text: str | Column) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS' as a timestamp without zone.

    Anything else, including impossible dates such as Feb 30, becomes null rather than failing
    the job. No time zone is involved, so daylight-saving gaps cannot shift a value.
    """
    c = _col(text)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (date difference); negative when earlier."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward minus infinity."""
    seconds = F.timestamp_diff("SECOND", _col(start), _col(end))
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` with fractions; negative when earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)) / F.lit(3600.0)


def add_days(ts: str | Column, days: int) -> Column:
    """Add whole days and keep the time of day (``date_add`` would drop it)."""
    return F.timestamp_add("DAY", F.lit(days), _col(ts))


def delay_flag(actual: str | Column, promised: str | Column) -> Column:
    """True only when both times are present and ``actual`` is strictly later; never null."""
    return F.coalesce(_col(actual) > _col(promised), F.lit(False))


def segment_by_rules(
    recency: str | Column,
    monetary: str | Column,
    vip_min: float = 500,
    active_days: int = 180,
    at_risk_days: int = 365,
) -> Column:
    """First matching rule: VIP by spend, then Active, At-Risk and Lost by recency.

    Null monetary is never VIP; null recency is always Lost, even at a VIP spend.
    """
    r, m = _col(recency), _col(monetary)
    return (
        F.when((m >= F.lit(vip_min)) & r.isNotNull(), F.lit(VIP))
        .when(r <= F.lit(active_days), F.lit(ACTIVE))
        .when(r.between(active_days + 1, at_risk_days), F.lit(AT_RISK))
        .otherwise(F.lit(LOST))
    )


def map_values(c: str | Column, mapping: Mapping) -> Column:
    """Look a value up in a fixed dictionary; a missing key gives null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), _col(c))


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Round half to even (0.25 -> 0.2), as the cluster report requires."""
    return F.bround(_col(c), digits)
