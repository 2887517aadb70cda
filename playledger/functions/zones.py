"""Local time conversion for listeners whose time zone may be missing or invalid."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _iana_zones_sql() -> str:
    return ", ".join(f"'{name}'" for name in sorted(available_timezones()))


def is_iana_zone(zone_col: str) -> Column:
    """Check that a column contains an IANA time zone name that Spark can resolve.

    Spark alone would also accept offsets and ambiguous abbreviations such as ``IST``.
    """
    is_resolvable_sql = (
        f"try_make_timestamp(2000, 1, 1, 0, 0, 0, `{zone_col}`) IS NOT NULL"
    )
    return F.expr(
        f"IF(`{zone_col}` IN ({_iana_zones_sql()}), {is_resolvable_sql}, FALSE)"
    )


def to_local_time(timestamp_col: str, zone_col: str) -> Column:
    """Shift a timestamp so its UTC date and hour match local time; a null zone defaults to UTC."""
    return F.from_utc_timestamp(timestamp_col, F.coalesce(zone_col, F.lit("UTC")))
