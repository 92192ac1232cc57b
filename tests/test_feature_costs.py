"""Tests that feature builds, refreshes and summaries keep shuffle and storage small relative to the sales data."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.functions import moments, quantiles, skew, windows
from shelfcast.jobs import preparation, preparation_sql, reports, staged
from shelfcast.operators.corrections import get_history_upserts, to_merged_schema
from shelfcast.operators.features import with_promotion_history
from shelfcast.plans import exploration, exploration_sql
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import write_table
from tests.builders import (
    copy_inputs_with_changes,
    day,
    make_sales_df,
    make_series_rows,
    count_shuffled_rows,
    capture_stages,
    write_input,
)
from tests.comparison import assert_matches_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
N_STORES, N_FAMILIES, N_DAYS = 20, 15, 50
N_SALES = N_STORES * N_FAMILIES * N_DAYS


@pytest.fixture(scope="module")
def chain_dir(odd_dir, tmp_path_factory):
    """Create an input folder with many equally sized stores."""
    folder = copy_inputs_with_changes(
        odd_dir, tmp_path_factory.mktemp("chain") / "inputs"
    )
    keys = product(
        map(day, range(N_DAYS)),
        range(N_STORES),
        [f"FAMILY {n}" for n in range(N_FAMILIES)],
    )
    write_input(
        folder,
        "daily_sales",
        [(n, *key, float(n * n % 7), n % 3) for n, key in enumerate(keys)],
    )
    return folder


def count_sales_shuffles(spark, action) -> int:
    """Count the stages of an action that shuffle at least as many rows as the ``chain_dir`` sales table has."""
    return sum(
        stage.shuffleWriteRecords() >= N_SALES
        for stage in capture_stages(spark, action)
    )


def test_refresh_shuffles_only_changed_series_once(spark, configure):
    configure(NO_BROADCAST_CONF)
    history = to_merged_schema(
        make_sales_df(
            spark, *[make_series_rows([1.0] * 1000, store=store) for store in (1, 2)]
        )
    )
    changes = to_merged_schema(
        make_sales_df(spark, make_series_rows([8.0]))
    ).withColumn("action", F.lit("updated"))
    actual = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(get_history_upserts(history, changes).collect()),
        )
        < 1100
    )
    actual.sort(key=lambda row: row.date)
    assert [row.sales for row in actual] == [8] + [1] * 28 and actual[
        7
    ].rolling_mean_7d == 2


def test_panel_and_features_take_one_shuffle_each(spark, chain_dir, configure):
    configure(NO_BROADCAST_CONF)
    assert (
        count_sales_shuffles(
            spark,
            lambda: staged.run_stages(spark, chain_dir, stage="build_feature_table"),
        )
        == 2
    )


def test_partitioning_by_store_preserves_results(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(Inputs, "store_tasks", 3)
    staged.run_stages(spark, odd_dir, str(tmp_path), "build_feature_table")
    for stage, sql in zip(
        staged.STAGES, [preparation_sql.SALES_PANEL, preparation_sql.FEATURE_TABLE]
    ):
        assert_matches_sql(spark.read.parquet(str(tmp_path / stage)), sql, odd_dir)


def test_skew_disables_partitioning_by_store(spark, chain_dir, tmp_path):
    def merge_stores(row: dict) -> dict:
        return (
            {"store_nbr": 0, "family": f"{row['family']}/{row['store_nbr']}"}
            if row["store_nbr"] < 5
            else {}
        )

    assert Inputs(spark, chain_dir).store_tasks
    assert not Inputs(
        spark,
        copy_inputs_with_changes(
            chain_dir, tmp_path / "inputs", daily_sales=merge_stores
        ),
    ).store_tasks


def test_moments_of_complete_rows_allocate_at_most_one_copy():
    values = np.random.default_rng(3).random((10_000, 40))
    batch = pa.record_batch(
        {"numbers": pa.FixedSizeListArray.from_arrays(values.ravel(), 40)}
    )
    tracemalloc.start()
    pairwise_moments = moments._summarize_batch(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * values.nbytes
    np.testing.assert_allclose(
        pairwise_moments.co / pairwise_moments.n,
        np.cov(values.T, bias=True),
        atol=1e-12,
    )


def test_eda_task_count_scales_with_row_count(spark, chain_dir, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", N_SALES // 7)
    stages = capture_stages(spark, lambda: reports.eda_report(spark, chain_dir))
    assert [
        stage.numTasks() for stage in stages if stage.outputRecords() == N_SALES
    ] == [8, 8]


def test_stored_model_features_contain_only_required_columns(odd_training_data):
    required_columns = {
        name.removesuffix("_code") for name in odd_training_data.matrix.columns
    }
    assert set(odd_training_data.features.columns) == required_columns - {"label"}


def test_group_summaries_shuffle_sales_once_regardless_of_group_count(
    spark, chain_dir, configure, monkeypatch
):
    def summarize():
        summaries = exploration.sales_group_summaries(spark, chain_dir)
        assert_matches_sql(summaries, exploration_sql.SALES_GROUP_SUMMARIES, chain_dir)

    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(quantiles, "_FEW_BANDS", 0)
    assert count_shuffled_rows(spark, summarize) < 2 * N_SALES


def size_ratio_to_default(spark, table_dir) -> float:
    """Return a table's compressed column size relative to the same files rewritten with default settings."""

    def get_compressed_size(folder) -> int:
        file_metadata = [
            pq.read_metadata(path).to_dict() for path in folder.rglob("part-*.parquet")
        ]
        row_groups = [
            row_group
            for metadata in file_metadata
            for row_group in metadata["row_groups"]
        ]
        return sum(
            column["total_compressed_size"]
            for row_group in row_groups
            for column in row_group["columns"]
        )

    baseline_dir = table_dir.with_name("usual")
    for i, path in enumerate(table_dir.glob("part-*.parquet")):
        write_table(spark.read.parquet(str(path)), str(baseline_dir / str(i)))
    return get_compressed_size(table_dir) / get_compressed_size(baseline_dir)


def test_standardized_table_compresses_better_than_default(spark, medium_dir, tmp_path):
    preparation.standardize_features(spark, medium_dir, str(tmp_path))
    assert size_ratio_to_default(spark, tmp_path / "standardized") < 0.95


def test_weekly_rolling_stats_match_sliding_aggregate_without_using_it(spark, capsys):
    sales = make_sales_df(
        spark,
        make_series_rows([None if n == 20 else n * n % 13 / 7 for n in range(60)]),
    )
    actual = windows.with_rolling_stats(sales, "sales", [7, 28])
    actual.explain()
    assert "var_pop" not in capsys.readouterr().out
    mean, variance = windows._sliding_moments("sales", 7)
    expected = sales.select("date", mean, F.sqrt(variance * 7 / 6))
    assert sorted(
        actual.select("date", "rolling_mean_7d", "rolling_std_7d").collect()
    ) == sorted(expected.collect())


def test_feature_table_compresses_better_than_default(spark, medium_dir, tmp_path):
    preparation.build_feature_table(spark, medium_dir, str(tmp_path))
    assert size_ratio_to_default(spark, tmp_path / "feature_table") < 0.95


def test_stored_model_features_have_column_indexes_only_for_date_and_store(
    odd_training_data,
):
    row_group = pq.read_metadata(
        max(odd_training_data.features.inputFiles())
    ).row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    assert {column.path_in_schema for column in columns if column.has_column_index} == {
        "date",
        "store_nbr",
    }


def test_compact_features_are_never_stored_as_doubles(spark, odd_dir, monkeypatch):
    def spy_materialize(df, name):
        seen_dtypes.update(dtype for _, dtype in df.dtypes)
        return original_materialize(df, name)

    seen_dtypes = set()
    original_materialize = preparation.materialize
    monkeypatch.setattr(preparation, "materialize", spy_materialize)
    assert not preparation.cache_model_features(spark, odd_dir).isEmpty()
    assert "float" in seen_dtypes and "double" not in seen_dtypes


def test_rolling_promotion_mean_matches_sliding_aggregate_without_using_it(
    spark, capsys
):
    sales = make_sales_df(
        spark,
        make_series_rows(
            [1.0] * 30, [None if n == 12 else 2**31 - 1 - n % 5 for n in range(30)]
        ),
    )
    actual = with_promotion_history(sales).select("date", "onpromotion_rolling_7d")
    actual.explain()
    assert "avg(" not in capsys.readouterr().out
    expected = sales.select(
        "date", windows.full_trailing_mean("onpromotion", 7, windows.series_window())
    )
    assert sorted(actual.collect()) == sorted(expected.collect())
