"""Arithmetic on percentage rates. Arguments are column names or SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratehouse.functions.parsing import RATE_TYPE

# Rates of -100 percent or less are placeholders and have no valid growth factor.
USABLE_RATE_FILTER = "value_pct > -100"


def growth_factor(rate: str) -> Column:
    """Return the growth factor ``1 + rate/100`` as a double."""
    return F.expr(f"double(100 + {rate}) / 100")


def log_growth_factor(rate: str) -> Column:
    """Return the natural logarithm of :func:`growth_factor`, or null for rates of -100 or less."""
    return F.expr(f"log1p(double({rate}) / 100)")


def real_rate(interest: str, inflation: str) -> Column:
    """Return the unrounded Fisher real rate, ``((1 + interest/100) / (1 + inflation/100) - 1) * 100``.

    The formula is rearranged to avoid catastrophic cancellation when the result is near zero.
    """
    return F.expr(f"100 * double({interest} - {inflation}) / double(100 + {inflation})")


def decimal_mean(total: str, count: str, data_type: str = RATE_TYPE) -> Column:
    """Return the mean as a decimal with 8 places, rounding half away from zero."""
    return F.expr(f"cast(cast({total} AS decimal(26,8)) / int({count}) AS {data_type})")


def published_real_rate(interest: str, inflation: str) -> Column:
    """Return :func:`real_rate` as the decimal stored in gold; null if undefined or on overflow.

    The result is rounded successively to 13, 12, 10 and 8 decimal places. The numerator's type
    limits the scale of the division itself to 13.
    """
    numerator = f"cast(({interest} - {inflation}) * 100 AS decimal(25,8))"
    rate = (
        f"round(round(round(try_divide({numerator}, 100 + {inflation}), 13), 12), 10)"
    )
    return F.expr(f"try_cast({rate} AS {RATE_TYPE})")


def rounded_growth_factor(rate: str) -> Column:
    """Return the growth factor rounded to 9 places and scaled by 1e9, or null if not positive."""
    return F.expr(
        f"nullif(greatest(bigint(round(1 + {rate} * 0.01, 9) * 1000000000), 0), 0)"
    )


def compound_factors(factors: Sequence[str]) -> Column:
    """Compound up to 12 :func:`rounded_growth_factor` columns into a percentage, accurate to 1e-8.

    Null factors are skipped. Returns null if all factors are null or the result overflows. Doubles
    are precise enough for products below 1000. For larger products, the mantissas are multiplied as
    decimals and the exponents are summed separately to avoid intermediate precision loss or overflow.
    """
    double_product = " * ".join(f"coalesce({factor} / 1e9, 1)" for factor in factors)
    decimal_product = f"""aggregate(
        array_compact(array({", ".join(factors)})),
        named_struct('digits', cast(1 AS decimal(38,25)), 'power', 0),
        (p, f) -> named_struct(
            'digits', cast(p.digits * cast(concat(f, 'E-', length(f) - 1) AS decimal(19,18))
                           AS decimal(38,25)),
            'power', p.power + length(f) - 10),
        p -> try_cast(concat(p.digits, 'E', p.power) AS decimal(30,20)))"""
    return F.expr(f"""
        CASE WHEN coalesce({", ".join(factors)}) IS NULL THEN NULL
             WHEN {double_product} < 1000 THEN cast(({double_product} - 1) * 100 AS {RATE_TYPE})
             ELSE try_cast(({decimal_product} - 1) * 100 AS {RATE_TYPE}) END""")
