"""Business-day arithmetic using array lookups instead of a join to the calendar table."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BusinessCalendar:
    """Maps between business days and their 1-based ordinals.

    The dates are collected to the driver and embedded in the query plan. They are distinct, so
    their count is bounded by the date range rather than the data volume.
    """

    def __init__(self, business_days: DataFrame) -> None:
        rows = (
            business_days.select(F.unix_date("business_date"))
            .dropna()
            .distinct()
            .collect()
        )
        epoch_days = {day for (day,) in rows}
        self.size = len(epoch_days)
        self._eve = min(epoch_days, default=1) - 1
        self._span = max(epoch_days, default=0) - self._eve
        self._days = _array_literal([self._eve, *sorted(epoch_days)])
        self._counts = _array_literal(
            list(
                accumulate(
                    int(self._eve + offset in epoch_days)
                    for offset in range(self._span + 1)
                )
            )
        )

    def through(self, day: str) -> Column:
        """Return the number of business days up to and including ``day``."""
        offset = f"greatest(0, least({self._span}, unix_date({day}) - ({self._eve})))"
        return F.get(self._counts, F.expr(f"if({day} IS NULL, NULL, {offset})"))

    def before(self, day: str) -> Column:
        """Return the number of business days before ``day``."""
        return self.through(f"date_sub({day}, 1)")

    def contains(self, day: str) -> Column:
        """Return whether ``day`` is a business day."""
        return self.through(day) > self.before(day)

    def nth(self, ordinal: str) -> Column:
        """Return the business day with the given 1-based ordinal."""
        return F.date_from_unix_date(F.get(self._days, F.expr(ordinal)))


def _array_literal(values: list[int]) -> Column:
    # Spark constant-folds this single string; building one literal per element takes seconds.
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")
