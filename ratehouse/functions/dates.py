"""Date arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, used as the month key throughout the project."""
    return F.trunc(day, "month")


def month_number(day: str) -> Column:
    """Return a sequential month index for range frames and detecting consecutive months."""
    return F.expr(f"year({day}) * 12 + month({day})")


def to_utc_date(timestamp: str) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = f"unix_micros({timestamp})"
    epoch_days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(int({epoch_days}))")


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.lit(datetime.combine(day, time(), UTC))


def month_sequence(start_month: date, end_month: date) -> Column:
    """Return an array of months from ``start_month`` to ``end_month``, inclusive."""
    return F.expr(
        f"sequence(DATE '{start_month}', DATE '{end_month}', INTERVAL 1 MONTH)"
    )
