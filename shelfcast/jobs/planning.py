"""Job that plans promotion cancellations and stock levels over the forecast horizon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.keys import ROW_KEY
from shelfcast.models.horizon import REQUESTED_BLOCK, block_features
from shelfcast.models.plan_demand import PlanDemand, with_rival_promotions
from shelfcast.operators.cannibalization import cannibal_pairs
from shelfcast.operators.inventory import service_level
from shelfcast.operators.promo_planning import compute_net_promo_profit
from shelfcast.operators.promotions import is_promoted, with_baseline
from shelfcast.session import map_concurrently
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import materialize, new_scratch_path, write_table


def plan_stock_and_promotions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cancel unprofitable planned promotions and compute profit-maximizing stock levels for the revised plan.

    Demand is forecast with all planned promotions and with none to estimate each promotion's profit net of
    cannibalization. Unprofitable promotions are cancelled in a single pass, then demand is forecast again.
    Writes the full ``plan`` table, plus ``cancellations`` and ``stock``.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "plan")
    residuals_df = with_baseline(inputs.series).withColumn(
        "residual", F.when(is_promoted(), F.col("residual"))
    )
    history_df = materialize(residuals_df.drop("id", "baseline"), "baselines")
    pairs = materialize(cannibal_pairs(history_df), "pairs")
    period_dfs = history_df.drop("residual"), inputs.future_days.drop("id")
    past_df, future_df = map_concurrently(
        spark, lambda df: with_rival_promotions(df, pairs), period_dfs
    )
    features = block_features(past_df, future_df, inputs.stores, inputs.holidays)
    model = PlanDemand.fit(features.dropna(subset="label"))

    horizon_df = features.filter(F.col("block") == REQUESTED_BLOCK).withColumn(
        "planned", F.col("onpromotion")
    )
    evaluated_df = materialize(
        _with_vetoes(horizon_df, model, pairs, inputs.margins), "judged-plan"
    )
    revised_df = evaluated_df.withColumn(
        "onpromotion", F.when(F.col("veto"), 0).otherwise(F.col("planned"))
    )
    target_level = service_level(
        F.when(is_promoted(), F.col("promo_price")).otherwise(F.col("unit_price"))
    )
    forecast_df = model.with_demand(
        with_rival_promotions(revised_df, pairs), "final_demand"
    )
    output_df = forecast_df.join(inputs.margins, "family", "left").select(
        *ROW_KEY,
        F.col("planned").alias("onpromotion"),
        *("base_demand", "planned_demand", "net_profit", "veto", "final_demand"),
        target_level.alias("service_level"),
        model.quantile(target_level).alias("quantity"),
    )

    plan = write_table(output_df, files.join_path(output_dir, "plan"))
    cancellations = plan.filter("veto").select(*ROW_KEY, "onpromotion", "net_profit")
    write_table(cancellations, files.join_path(output_dir, "cancellations"))
    write_table(
        plan.select(*ROW_KEY, "final_demand", "service_level", "quantity"),
        files.join_path(output_dir, "stock"),
    )
    return plan


def _with_vetoes(
    horizon_df: DataFrame, model: PlanDemand, pairs: DataFrame, margins: DataFrame
) -> DataFrame:
    planned_df = model.with_demand(horizon_df, "planned_demand")
    no_promo_df = planned_df.withColumns(
        {"onpromotion": F.lit(0), "rivals_promoted": F.lit(0.0)}
    )
    forecast_df = materialize(model.with_demand(no_promo_df, "base_demand"), "demands")
    column_renames = {
        "planned": "onpromotion",
        "planned_demand": "sales",
        "base_demand": "baseline",
    }
    demand_df = forecast_df.select(*ROW_KEY, *column_renames).withColumnsRenamed(
        column_renames
    )
    profits = compute_net_promo_profit(
        demand_df.filter(is_promoted()), demand_df, pairs, margins
    )
    return forecast_df.join(
        profits.select(*ROW_KEY, "net_profit", "veto"), ROW_KEY, "left"
    )
