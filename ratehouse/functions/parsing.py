"""Parsers for raw strings. Invalid input yields null and never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source date format and the data type of all stored rates.
DATE_FORMAT = "dd/MM/yyyy"
RATE_TYPE = "decimal(18,8)"

_DATE_PATTERN = r"\A\d\d/\d\d/\d{4}\z"
_RATE_PATTERN = r"\A\s*+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_date(text: str) -> Column:
    """Parse a strict ``dd/MM/yyyy`` date in the years 1 to 9999, returning null if invalid.

    Casting the reordered digits is faster than using a date formatter, and never raises on dates
    that exist only in the Julian calendar.
    """
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' AND NOT endswith({text}, '0000') THEN try_cast(
            concat_ws('-', substr({text}, 7), substr({text}, 4, 2), substr({text}, 1, 2)) AS date)
        END""")


def parse_rate(text: str) -> Column:
    """Parse a number with a decimal point or comma to 8 decimal places, returning null if invalid.

    Values in scientific notation are first range-checked as doubles, because the decimal cast
    treats ``0e99`` as an overflow and would try to expand every digit of ``1e-999999999``.
    """
    normalized = f"replace({text}, ',', '.')"
    has_exponent = f"(contains({text}, 'e') OR contains({text}, 'E'))"
    magnitude = f"abs(try_cast({normalized} AS double))"
    return F.expr(f"""
        CASE WHEN {text} NOT RLIKE r'{_RATE_PATTERN}' THEN NULL
             WHEN {has_exponent} AND {magnitude} NOT BETWEEN 1e-9 AND 1e11
                 THEN if({magnitude} < 1, cast(0 AS {RATE_TYPE}), NULL)
             ELSE try_cast({normalized} AS {RATE_TYPE}) END""")


def date_fault(text: str, parsed: str) -> Column:
    """Classify a date parse error as ``missing``, ``malformed`` or ``impossible``; null if valid."""
    return _classify_parse_error(text, parsed, _DATE_PATTERN, "impossible")


def rate_fault(text: str, parsed: str) -> Column:
    """Classify a rate parse error as ``missing``, ``malformed`` or ``overflow``; null if valid."""
    return _classify_parse_error(text, parsed, _RATE_PATTERN, "overflow")


def _classify_parse_error(
    text: str, parsed: str, pattern: str, default_reason: str
) -> Column:
    return F.expr(f"""
        CASE WHEN {parsed} IS NOT NULL THEN NULL
             WHEN {text} IS NULL THEN 'missing'
             WHEN {text} NOT RLIKE r'{pattern}' THEN 'malformed'
             ELSE '{default_reason}' END""")
