"""Tests for lookup table balance and stability, and for shard write/read round trips."""

import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from shelfcast.llm.sharding import (
    sort_by_shard,
    build_lookup_table,
    with_shard,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, values, with_clashing_columns


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(range(64))).values()) == {1024, 1025}
    assert build_lookup_table([7, 3, 3], size=5).count(3) == 3


def test_removing_shard_reassigns_few_slots_among_remaining_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {20})
    assert sum(
        old != new and old != 20 for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size",
    [([], 7), (range(8), 7), (range(2), 9), (range(1), 1), (range(2), 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_evenly_from_lookup_table_without_shuffle(spark, capsys):
    sharded_df = with_shard(
        spark.range(8000).selectExpr("id AS doc_id", "'same' AS text"),
        range(4),
        table_size=401,
    )
    lookup_table = build_lookup_table(range(4), 401)
    rows = sort_by_shard(sharded_df).collect()
    assert [row.shard for row in rows] == sorted(lookup_table[row.slot] for row in rows)
    assert (
        all(row.shard == lookup_table[row.slot] for row in rows) and len(rows) == 8000
    )
    assert all(
        1850 < count < 2150 for count in Counter(row.shard for row in rows).values()
    )
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "partitioning|Python|Arrow|Pandas|RDD", plan
    )


@pytest.mark.parametrize("common_id", ["7", "NULL"])
def test_skewed_id_maps_to_one_shard_but_spans_multiple_partitions(
    spark, configure, common_id
):
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    docs = spark.range(12_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {common_id}, id) AS doc_id", "'a' AS text"
    )
    sorted_df = sort_by_shard(with_shard(docs, range(4), table_size=401)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = sorted_df.collect()
    assert max(Counter(row.task for row in rows).values()) < 1500
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    ids = [*range(len(EDGE_CASE_TEXTS)), 0, *[None] * (len(EDGE_CASE_TEXTS) - 1)]
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids), "slot", "shard", "table_slot"
    )
    sharded_df = with_shard(docs, range(3), table_size=31)
    manifest = write_shards(sharded_df, str(tmp_path)).collect()

    columns = ["doc_id", "text", "shard", "table_slot", "odd.name"]
    assert values(spark.read.parquet(str(tmp_path / "shards")), *columns) == values(
        sharded_df, *columns
    )
    assert values(sharded_df, "doc_id", "text", "table_slot") == values(
        docs, "doc_id", "text", "table_slot"
    )
    assert len(set(values(sharded_df.where("doc_id = 0"), "shard"))) == 1
    assert {row.shard: row.n_docs for row in manifest} == Counter(
        row.shard for row in sharded_df.collect()
    )
    assert sum(row.n_bytes for row in manifest) == 2 * sum(
        len((text or "").encode()) for text in EDGE_CASE_TEXTS
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path))


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    assert (
        write_shards(
            with_shard(documents(spark, []), range(3), table_size=31), str(tmp_path)
        ).collect()
        == []
    )
