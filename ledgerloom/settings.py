"""Dates and constants shared across jobs."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

SEED = 42


@dataclass(frozen=True)
class Timeline:
    """The historical date range, its train/validation/test split, and the forecast horizon.

    All end dates are inclusive. `train_end` is also the snapshot date of the customer datasets.
    """

    history_start: date = date(2012, 7, 4)
    train_end: date = date(2021, 12, 31)
    validation_end: date = date(2022, 6, 30)
    history_end: date = date(2022, 12, 31)
    horizon_days: int = 548

    def __post_init__(self) -> None:
        if (
            not self.history_start
            <= self.train_end
            <= self.validation_end
            <= self.history_end
        ):
            raise ValueError(
                "expected history_start <= train_end <= validation_end <= history_end"
            )
        if self.horizon_days < 1:
            raise ValueError("horizon_days must be positive")

    @property
    def forecast_start(self) -> date:
        return self.history_end + timedelta(days=1)

    @property
    def forecast_end(self) -> date:
        return self.history_end + timedelta(days=self.horizon_days)

    @property
    def last_month_start(self) -> date:
        """First day of the final month of history. Stores with no sales in that month are considered closed."""
        return self.history_end.replace(day=1)

    def ending_on(self, cutoff_date: date) -> "Timeline":
        """Return a copy of the timeline with history truncated at `cutoff_date`, for backtesting."""
        capped_split_ends = {
            name: min(getattr(self, name), cutoff_date)
            for name in ("train_end", "validation_end")
        }
        return replace(self, history_end=cutoff_date, **capped_split_ends)


TIMELINE = Timeline()
