"""Small test cases with hand-computed expected values, independent of the reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import dashboard
from shelfcast.operators.cannibalization import build_rival_features
from shelfcast.operators.cross_effects import compute_cross_promo_effects
from shelfcast.operators.encoding import with_location_means
from shelfcast.operators.inventory import compute_error_costs, compute_stock_quantities
from shelfcast.operators.promo_planning import compute_net_promo_profit
from shelfcast.operators.promotions import (
    lift_events,
    find_promo_episodes,
    with_baseline,
)
from shelfcast.sources.schemas import get_table_ddl
from shelfcast.sources.tables import create_local_dataframe
from tests.builders import column, day, make_sales_df, make_series_rows

PAIRS_DDL = "store_nbr bigint, family_i string, family_j string, r double"


@pytest.fixture
def margins(spark):
    """Return the price, promotion price, cost and salvage value for each family."""
    return create_local_dataframe(
        spark,
        [("TEA", 5, 4, 2, 1), ("COFFEE", 10, 8, 6, 0)],
        get_table_ddl("family_margins"),
    )


@pytest.fixture
def promoted_tea(spark):
    """Return sales with baselines for a two-day tea promotion.

    Relative to baseline, tea is +20 then +10 units, coffee is -12 then +4, and milk is -1 on the first promoted day.
    """
    tea = make_series_rows([10, 30, 30], [0, 1, 1])
    other_series = make_series_rows([20, 8, 18], family="COFFEE"), make_series_rows(
        [5, 4, 1], [0, 0, None], family="MILK"
    )
    return with_baseline(make_sales_df(spark, tea, *other_series))


@pytest.fixture
def two_months(spark):
    """Return 60 days of sales with a level shift after day 30.

    Tea rises from 1 to 2 units a day and sells 9 on the final, promoted day. Coffee drops from 8 to 4.
    """
    tea = make_series_rows([1] * 30 + [2] * 29 + [9], [0] * 59 + [3])
    return make_sales_df(
        spark, tea, make_series_rows([8] * 30 + [4] * 30, family="COFFEE")
    )


def test_net_profit_deducts_rival_shortfalls_and_ignores_rival_gains(
    spark, promoted_tea, margins
):
    pairs = create_local_dataframe(spark, [(1, "COFFEE", "TEA", -0.9)], PAIRS_DDL)
    profits = compute_net_promo_profit(
        lift_events(promoted_tea), promoted_tea, pairs, margins
    )
    assert [row[3:] for row in sorted(profits.collect())] == [
        (60, 30, 48, -18, True),
        (60, 60, 0, 0, True),
    ]


def test_cross_effects_count_only_days_known_to_be_unpromoted(promoted_tea):
    expected = [
        ("TEA", "COFFEE", 2, 1, 30, -8, 22, -8 / 34),
        ("TEA", "MILK", 1, 1, 20, -1, 19, -1 / 5),
    ]
    assert sorted(compute_cross_promo_effects(promoted_tea).collect()) == expected


def test_overstock_and_lost_sales_use_separate_unit_costs(spark, margins):
    scored = make_sales_df(spark, make_series_rows([4, 12, 15, None])).withColumn(
        "prediction", F.lit(10.0)
    )
    assert compute_error_costs(scored, margins).collect() == [
        ("TEA", 3, 6, 7, 6, 21, 27)
    ]


def test_safety_stock_equals_error_quantile_at_service_level(spark, margins):
    scored = make_sales_df(spark, make_series_rows([7, 9, 12, 20])).withColumn(
        "prediction", F.lit(10.0)
    )
    assert compute_stock_quantities(scored.limit(1), scored, margins).first()[3:] == (
        10,
        0.75,
        2,
        12,
    )


def test_rival_features_average_non_null_sales_lagged_one_week(spark):
    coffee = make_series_rows(
        [4, None, 0, 0, 0, 0, 0, 0, 0], [0] * 8 + [2], family="COFFEE"
    )
    sales = make_sales_df(
        spark,
        make_series_rows([1] * 9),
        coffee,
        make_series_rows([8, 3], family="MILK"),
    )
    rival_rows = [(1, "TEA", "COFFEE", 1), (1, "TEA", "MILK", 2)]
    rivals = create_local_dataframe(
        spark, rival_rows, "store_nbr bigint, family string, rival string, rank int"
    )
    tea_features = sorted(
        build_rival_features(sales, rivals).filter("family = 'TEA'").collect()
    )
    assert [row[3:] for row in tea_features[6:]] == [(2, None, 0), (2, 6, 0), (2, 3, 1)]


def test_promo_episode_uses_preceding_days_as_baseline(spark):
    episodes = find_promo_episodes(
        make_sales_df(
            spark, make_series_rows([8, 12, 20, 40, 4, 6], [0, 0, 1, 2, 0, 0])
        )
    )
    assert [row[2:] for row in episodes.collect()] == [
        (day(2), day(3), 2, 10, 30, 5, 2, -0.5)
    ]


def test_location_means_are_leave_one_out_and_exclude_holdout(spark):
    stores = create_local_dataframe(
        spark,
        [(1, "Alder", "North", "A", 1), (2, "Birch", "North", "A", 1)],
        get_table_ddl("stores"),
    )
    sales = make_sales_df(
        spark, make_series_rows([2, 4, 100]), make_series_rows([9], store=2)
    )
    encoded = with_location_means(sales, stores, F.col("date") < day(2))
    assert column(encoded, "city_mean_sales", ["store_nbr", "date"]) == [4, 2, 3, None]
    assert column(encoded, "state_mean_sales", ["store_nbr", "date"]) == [
        6.5,
        5.5,
        5,
        3,
    ]


def test_kpi_overview(two_months):
    squared_errors = (
        7 * math.log(3 / 2) ** 2 + math.log(10 / 3) ** 2 + 7 * math.log(9 / 5) ** 2
    )
    assert dashboard.kpi_overview(two_months).first() == pytest.approx(
        (187, 2, 1, math.sqrt(squared_errors / 60))
    )


def test_sales_trend_and_promo_impact_for_recent_days(two_months):
    trend = dashboard.sales_trend(two_months, {"short": 2})
    assert sorted(trend.collect()) == [
        ("short", "2017-02-28", 1, 6, 6),
        ("short", "2017-03-01", 2, 13, 6),
    ]
    assert sorted(dashboard.compute_promo_impact(two_months, 2).collect()) == [
        ("2017-02-28", 6, 0),
        ("2017-03-01", 6, 7),
    ]


def test_top_products_and_recommendations(spark, two_months):
    growth = dashboard.compute_family_growth(two_months)
    tea_growth = pytest.approx(100 * (53 - 30) / 30)
    coffee_growth = pytest.approx(100 * (148 - 240) / 240)
    ranked = dashboard.top_products(growth).select(
        "rank", "name", "sales", "forecast_growth"
    )
    assert sorted(ranked.collect()) == [
        (1, "COFFEE", 120, coffee_growth),
        (2, "TEA", 67, tea_growth),
    ]
    recommendations = dashboard.build_recommendations(
        growth, create_local_dataframe(spark, [(1, "MILK", "TEA", -0.5)], PAIRS_DDL)
    )
    expected = [
        ("COFFEE", "Low", coffee_growth),
        ("MILK", "Medium", -0.5),
        ("TEA", "High", tea_growth),
        ("TEA", "Medium", -0.5),
    ]
    assert (
        sorted(recommendations.select("family", "priority", "evidence").collect())
        == expected
    )
