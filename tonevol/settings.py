"""The study's default period, benchmark and conventions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

BENCHMARK = "SPY"
TRADING_DAYS = 252
VOLATILITY_WINDOW = 21
SIGNIFICANCE = 0.05
SEED = 42


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive).

    The period's *calendar*, used as the date spine for daily series, also includes ``end``.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start {self.start}"
            )

    @property
    def calendar_days(self) -> int:
        """The number of days from ``start`` to ``end``, inclusive."""
        return (self.end - self.start).days + 1

    def contains(self, column: str = "date") -> Column:
        """Return a predicate matching dates in the period, excluding ``end``."""
        date_col = F.col(column)
        return (date_col >= self.start) & (date_col < self.end)

    def on_calendar(self, column: str = "date") -> Column:
        """Return a predicate matching dates in the period, including ``end``."""
        return F.col(column).between(self.start, self.end)


STUDY_PERIOD = Period(date(2020, 1, 1), date(2026, 1, 1))
