"""Tests that the shuffle, storage and compute costs of expensive steps stay small relative to their input."""

import threading

from pyspark.sql import functions as F

from shelfcast.keys import ROW_KEY
from shelfcast.models.stages import to_training_examples
from shelfcast.operators.cannibalization import build_rival_features
from shelfcast.operators.corrections import get_report_upserts, to_merged_schema
from shelfcast.plans import exploration, features
from shelfcast.sources import incremental
from shelfcast.sources.tables import create_local_dataframe
from tests.builders import (
    read_input,
    make_sales_df,
    make_series_rows,
    measure_checkpoint_bytes,
    count_shuffled_rows,
)


def test_leakage_audit_materializes_sequentially_with_shuffle_cleanup(
    spark, odd_dir, monkeypatch
):
    def fake_materialize(df, name):
        cleanup_enabled = spark.conf.get(
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        )
        writes.append((threading.get_ident(), cleanup_enabled))
        return spark.createDataFrame([], df.schema)

    writes = []
    monkeypatch.setattr(features, "materialize", fake_materialize)
    features.feature_leakage_audit(spark, odd_dir)
    assert writes == [(threading.get_ident(), "true")] * 9


def test_training_examples_are_not_checkpointed(spark):
    df = spark.range(1000).selectExpr("double(id) AS x")
    assert (
        measure_checkpoint_bytes(
            spark, lambda: to_training_examples(df, ["x"], F.col("x")).count()
        )
        == 0
    )


def test_holiday_lift_shuffles_sales_once_without_auto_broadcast(
    spark, small_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lift = exploration.holiday_lift_by_family(spark, small_dir)
    assert count_shuffled_rows(spark, lift.collect) < 2 * len(read_input(small_dir))


def test_rival_features_shuffle_series_instead_of_daily_rows(spark):
    families = ["TEA", "JAM", "OIL"]
    sales = make_sales_df(
        spark, *[make_series_rows([2.0] * 500, family=name) for name in families]
    )
    pairs = [
        (1, name, rival, rank)
        for name in families
        for rank, rival in enumerate(sorted({*families} - {name}), 1)
    ]
    rivals = create_local_dataframe(
        spark, pairs, "store_nbr bigint, family string, rival string, rank int"
    )
    actual = []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(build_rival_features(sales, rivals).collect())
        )
        < 100
    )
    assert (
        len(actual) == 1500
        and sum(row.rival_sales_lag_7d == 2 for row in actual) == 3 * 493
    )


def test_upsert_shuffles_only_affected_rows(spark, tmp_path, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(incremental, "_FEW_CHANGES_BYTES", 0)
    initial_df = to_merged_schema(make_sales_df(spark, make_series_rows([1.0] * 2000)))
    metadata_columns = {
        "report_id": F.expr("1L"),
        "received_at": F.expr("timestamp_ntz '2023-01-01 00:00:00'"),
    }
    reports = make_sales_df(spark, make_series_rows([5.0] * 10)).withColumns(
        metadata_columns
    )
    table = incremental.KeyedTable(
        spark, str(tmp_path), ", ".join(map(" ".join, initial_df.dtypes)), ROW_KEY
    )
    table.replace(initial_df)
    assert (
        count_shuffled_rows(
            spark, lambda: table.upsert(get_report_upserts(table.read(), reports))
        )
        < 200
    )
    assert count_shuffled_rows(spark, table.read().collect) < 200
    assert table.read().agg(F.count("*"), F.sum("sales")).first() == (2000, 2040)


def test_histogram_avoids_hash_aggregate_on_row_key(spark, odd_dir, capsys):
    exploration.sales_histogram(spark, odd_dir).explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Aggregate" in line and "store_nbr" in line
    ]
