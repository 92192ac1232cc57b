"""Tests for the corpus pipeline: each stage on synthetic and edge-case rows, plus an end-to-end run."""

import random

import pytest

import corpus_pipeline
from shelfcast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    values,
    with_clashing_columns,
)

CLEAN = range(100)
JUNK = range(100, 140)
COPIES = range(140, 150)
LEAKS = range(150, 155)
REMOVED_BY = {
    "quality_classifier": JUNK,
    "jaccard_join": COPIES,
    "decontamination": LEAKS,
    "sharding": (),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    benchmark_items = [prose(rng, 40) for _ in LEAKS]
    texts = [prose(rng, 200) for _ in CLEAN] + [junk(rng, 200) for _ in JUNK]
    texts += [text + " edited" * (n % 2) for n, text in enumerate(texts[: len(COPIES)])]
    texts += [f"{prose(rng, 100)} {item} {prose(rng, 100)}" for item in benchmark_items]
    tables = {
        "documents": (
            [(n, text, "en", f"src{n % 5}", len(text)) for n, text in enumerate(texts)],
            DOCUMENTS_DDL,
        ),
        "labels": (
            [(n, int(n in CLEAN)) for n in (*CLEAN, *JUNK) if n % 4],
            "doc_id bigint, quality int",
        ),
        "benchmark": (enumerate(benchmark_items), "item_id bigint, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, (rows, ddl) in tables.items():
        create_local_dataframe(spark, rows, ddl).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_removes_only_expected_documents_with_edge_case_rows_present(
    spark, folder, name
):
    edge_rows = [
        (900 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_rows += [
        edge_rows[4],
        (None, None, None, None, None),
        (None, prose(random.Random(1), 30_000), "en", "src0", 0),
    ]
    docs = spark.read.parquet(f"{folder}/documents.parquet").union(
        create_local_dataframe(spark, edge_rows, DOCUMENTS_DDL)
    )
    docs = with_clashing_columns(
        docs, "score", "label", "digest", "winner", "leak", "epoch", "domain", "path"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)

    output_rows = values(result_df, "doc_id", "score", "epoch", "odd.name")
    retained_ids = [row[0] for row in output_rows if row[0] in range(LEAKS.stop)]
    assert {row[1:] for row in output_rows} == {("mine",) * 3}
    assert result_df.dtypes == docs.dtypes + [("slot", "int"), ("shard", "int")] * (
        name == "sharding"
    )
    if name in REMOVED_BY:
        assert retained_ids == [
            n for n in range(LEAKS.stop) if n not in REMOVED_BY[name]
        ]
    else:
        assert len(set(retained_ids)) == len(retained_ids) > 100


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_local_dataframe(spark, [], DOCUMENTS_DDL), folder
        ).collect()
        == []
    )


def test_full_pipeline_shards_about_80_percent_of_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in rows} < set(CLEAN) and 80 <= len(rows) <= 85
    assert len({row.shard for row in rows}) > 30
