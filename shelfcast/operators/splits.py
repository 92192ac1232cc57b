"""Time-based train/test splits that keep evaluation dates from leaking into training."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.keys import SERIES_KEY
from shelfcast.operators.panel import coerce_dates
from shelfcast.sources.tables import materialize

# Holdout lengths, in calendar days, for evaluating baseline models and trained models.
BASELINE_HOLDOUT_DAYS = 15
MODEL_HOLDOUT_DAYS = 30


@dataclass(frozen=True)
class Timeline:
    """Row counts per date for a table, or for a date range within it.

    The counts are collected once, with one entry per date. Splits, folds and emptiness checks are derived from
    them without another scan, and filter on date literals to enable Parquet predicate pushdown.
    """

    rows_per_date: Mapping[dt.date, int]
    column: str = "date"

    @classmethod
    def of(cls, df: DataFrame, column: str = "date") -> "Timeline":
        """Build a timeline by counting rows per non-null date."""
        if column not in df.columns:
            raise ValueError(f"Cannot split by time: there is no column '{column}'")
        counts = df.filter(F.col(column).isNotNull()).groupBy(column).count().collect()
        return cls(dict(sorted(counts)), column)

    @property
    def dates(self) -> list[dt.date]:
        """The dates that have rows, in ascending order."""
        return list(self.rows_per_date)

    @property
    def first(self) -> dt.date:
        """The earliest date. Raises ``ValueError`` if the timeline is empty."""
        return self._dates_or_fail()[0]

    @property
    def last(self) -> dt.date:
        """The latest date. Raises ``ValueError`` if the timeline is empty."""
        return self._dates_or_fail()[-1]

    @property
    def n_rows(self) -> int:
        """The total row count across all dates."""
        return sum(self.rows_per_date.values())

    @property
    def condition(self) -> Column:
        """A predicate matching rows in this timeline's date range."""
        return F.col(self.column).between(self.first, self.last)

    def between(self, start: dt.date, end: dt.date) -> "Timeline":
        """Return the timeline from ``start`` to ``end``, inclusive."""
        return Timeline(
            {day: n for day, n in self.rows_per_date.items() if start <= day <= end},
            self.column,
        )

    def before(self, cutoff: dt.date) -> "Timeline":
        """Return the timeline strictly before ``cutoff``."""
        return self.between(dt.date.min, cutoff - dt.timedelta(1))

    def holdout(self, days: int, end: dt.date | None = None) -> "Split":
        """Hold out ``days`` calendar days ending at ``end`` (default: the latest date) and train on earlier dates."""
        if days < 1:
            raise ValueError(f"A holdout must be at least 1 day long, not {days}")
        end = end or self.last
        start = end - dt.timedelta(days - 1)
        split = Split(self.before(start), self.between(start, end))
        for split_name, timeline in split._asdict().items():
            if not timeline.n_rows:
                raise ValueError(
                    f"The holdout from {start} to {end} leaves no {split_name} rows"
                )
        return split

    def expanding_folds(self, n_folds: int = 3) -> list["Split"]:
        """Return expanding-window folds that validate on the last ``n_folds`` equal-sized blocks of dates."""
        dates = self.dates
        fold_size = len(dates) // (n_folds + 1)
        if not fold_size:
            raise ValueError(
                f"{n_folds} folds need at least {n_folds + 1} dates, but there are {len(dates)}"
            )
        fold_starts = range(len(dates) - n_folds * fold_size, len(dates), fold_size)
        return [
            Split(
                self.before(dates[i]), self.between(dates[i], dates[i + fold_size - 1])
            )
            for i in fold_starts
        ]

    def _dates_or_fail(self) -> list[dt.date]:
        if not self.rows_per_date:
            raise ValueError("Cannot split by time: there are no rows with a date")
        return self.dates


class Split(NamedTuple):
    """A training period and the test period that follows it."""

    train: Timeline
    test: Timeline

    @property
    def label(self) -> Column:
        """A column labelling each row ``train`` or ``test``, or null if it is in neither period."""
        return F.when(self.train.condition, "train").when(self.test.condition, "test")


def split_temporal_holdout(
    df: DataFrame,
    days: int = BASELINE_HOLDOUT_DAYS,
    end: dt.date | None = None,
    column: str = "date",
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets; dates may be strings. Raises ``ValueError`` if either set is empty."""
    df = coerce_dates(df, column)
    split = Timeline.of(df, column).holdout(days, end)
    return df.filter(split.train.condition), df.filter(split.test.condition)


def latest_date(df: DataFrame) -> Column:
    """Return the latest date as a literal to enable predicate pushdown, or null if ``df`` is empty."""
    return F.lit(df.agg(F.max("date")).first()[0]).cast("date")


def is_within_last_days(days: int, max_date: Column) -> Column:
    """Return whether a row falls in the last ``days`` calendar days, given the latest date ``max_date``."""
    return F.col("date") > F.date_sub(max_date, days)


def nth_latest_date(df: DataFrame, n: int) -> Column:
    """Return the earliest of the latest ``n`` distinct dates as a literal, or null if ``df`` is empty."""
    latest_dates = df.select("date").distinct().orderBy(F.desc("date")).take(n)
    return F.lit(latest_dates[-1].date if latest_dates else None).cast("date")


def filter_with_lookback(
    sales: DataFrame, start: Column, lookback_rows: int, also: Column | None = None
) -> DataFrame:
    """Return sales from ``start`` onward, plus at least ``lookback_rows`` earlier rows per series where available.

    A lookback of ``2 * lookback_rows`` days covers nearly every series. Older rows are shuffled only for series
    with too few rows in that window, or when they match the ``also`` predicate.
    """
    date = F.col("date")
    is_recent = date >= F.date_sub(start, 2 * lookback_rows)
    is_short = (F.count_if(date < start) < lookback_rows) & (F.max(date) >= start)
    short_series = (
        sales.filter(is_recent)
        .groupBy(*SERIES_KEY)
        .agg(is_short.alias("is_short"))
        .filter("is_short")
    )
    predicate = is_recent if also is None else is_recent | also
    older_sales = sales.filter(~predicate).join(
        materialize(short_series, "short-series"), SERIES_KEY, "left_semi"
    )
    return sales.filter(predicate).unionByName(older_sales)
