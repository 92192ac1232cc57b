"""Direct effects of promotions on the promoted series: lift by day, episode and promotion depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import relative_change
from shelfcast.functions.quantiles import describe_groups
from shelfcast.functions.windows import (
    mean_of_next_days,
    next_non_null,
    previous_non_null,
    trailing_mean,
    with_run_start,
)
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.sources.tables import materialize

BASELINE_ROWS = 28


def is_promoted(threshold: int = 0) -> Column:
    """Return whether more than ``threshold`` of the family's items are on promotion, or null if unknown."""
    return F.col("onpromotion") > threshold


def with_baseline(sales: DataFrame, baseline_rows: int = BASELINE_ROWS) -> DataFrame:
    """Add ``baseline``, the series' mean sales over up to ``baseline_rows`` preceding rows, and its ``residual``.

    The baseline includes earlier promoted days.
    """
    baselines = sales.withColumn("baseline", trailing_mean("sales", baseline_rows))
    return baselines.withColumn("residual", F.col("sales") - F.col("baseline"))


def lift_events(baselines: DataFrame, promo_threshold: int = 0) -> DataFrame:
    """Compute relative ``lift`` for the promoted rows from ``with_baseline``, dropping rows where it is undefined."""
    events = baselines.filter(is_promoted(promo_threshold)).withColumn(
        "lift", relative_change("sales", "baseline")
    )
    return events.dropna(subset="lift").select(
        *ROW_KEY, "onpromotion", "sales", "baseline", "lift"
    )


def promo_lift(sales: DataFrame, baseline_rows: int = BASELINE_ROWS) -> DataFrame:
    """Compute each promoted series' daily lift over its trailing baseline."""
    return lift_events(with_baseline(sales, baseline_rows))


def compute_lift_by_depth(events: DataFrame) -> DataFrame:
    """Aggregate lift by family and number of items on promotion, including the exact median."""
    keys = ["family", "onpromotion"]
    incremental_units = (F.col("sales") - F.col("baseline")).alias("extra")
    events = materialize(
        events.select(*keys, "store_nbr", "lift", incremental_units), "lift-events"
    )
    totals = events.groupBy(*keys).agg(
        F.count_distinct("store_nbr").alias("n_stores"),
        F.sum("extra").alias("extra_units"),
    )
    lift_stats = describe_groups(events, "lift", keys, {"median_lift": 0.5})
    return lift_stats.join(totals, keys).select(
        *keys,
        F.col("n").alias("n_events"),
        "n_stores",
        F.col("mean").alias("mean_lift"),
        "median_lift",
        "extra_units"
    )


def find_promo_episodes(
    sales: DataFrame, baseline_rows: int = BASELINE_ROWS, after_days: int = 7
) -> DataFrame:
    """Return each run of consecutive promoted days, with lift during and after it over the pre-promotion baseline."""
    daily = with_run_start(sales, is_promoted()).withColumns(
        {
            "before": trailing_mean("sales", baseline_rows),
            "after": mean_of_next_days("sales", after_days),
        }
    )
    episodes = (
        daily.dropna(subset="start_date")
        .groupBy(*SERIES_KEY, "start_date")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.min_by("before", "date").alias("baseline"),
            F.avg("sales").alias("mean_sales"),
            F.max_by("after", "date").alias("after_mean_sales"),
        )
    )
    return episodes.withColumns(
        {
            "lift": relative_change("mean_sales", "baseline"),
            "after_lift": relative_change("after_mean_sales", "baseline"),
        }
    )


def with_promo_lifecycle(df: DataFrame, max_run_days: int = 14) -> DataFrame:
    """Add the current promotion's capped duration so far, and the days since the last and until the next one."""
    run_days = F.datediff("date", "start_date") + 1
    with_runs = with_run_start(
        df.withColumn("promo_day", F.when(is_promoted(), F.col("date"))), is_promoted()
    )
    return with_runs.withColumns(
        {
            "promo_run_days": F.when(
                is_promoted(), F.least(run_days, F.lit(max_run_days))
            ).otherwise(0),
            "days_since_last_promotion": F.datediff(
                "date", previous_non_null("promo_day")
            ),
            "days_to_next_promotion": F.datediff(next_non_null("promo_day"), "date"),
        }
    ).drop("promo_day", "start_date")
