"""Tests for the corpus queries on the sample tables."""

import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.llm import queries, queries_sql, recipe
from shelfcast.llm.vocabulary import load_model
from tests.builders import read_input
from tests.comparison import assert_same_rows


@pytest.fixture
def beside_documents(spark, medium_dir):
    """Return a helper that runs a query and joins its result one-to-one with the documents and their labels."""

    def run_query(query) -> pd.DataFrame:
        docs = read_input(medium_dir, "documents").merge(
            read_input(medium_dir, "labels"), how="left"
        )
        pdf = (
            query(spark, medium_dir)
            .toPandas()
            .merge(docs, on="doc_id", validate="1:1", suffixes=("", "_given"))
        )
        assert len(pdf) == len(docs)
        return pdf

    return run_query


def assign_folds(pdf: pd.DataFrame, n_folds: int) -> pd.Series:
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.line_dedup, queries_sql.KEPT_LINE_DIGESTS),
        (queries.jaccard_join, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["line_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(medium_dir, "documents.parquet"))).create_view(
            "documents"
        )
        assert_same_rows(query(spark, medium_dir), pa.table(connection.sql(sql)))


def test_decontamination_flags_benchmark_leaks_with_few_false_positives(
    beside_documents, medium_dir
):
    pdf = beside_documents(queries.decontamination)
    items = read_input(medium_dir, "benchmark").text.str.casefold()
    contains_item = pdf.text.str.casefold().map(
        lambda text: any(item in text for item in items)
    )
    assert contains_item.any() and pdf.contaminated[contains_item].all()
    assert pdf.contaminated[~contains_item].mean() < 0.003


def test_token_counts_match_reference_tokenizer(beside_documents):
    pdf = beside_documents(queries.token_counts)
    assert pdf.n_tokens.tolist() == list(
        map(len, load_model().encode(pdf.text.tolist()))
    )


def test_every_page_gets_a_verdict_and_rules_take_precedence(spark, medium_dir):
    pdf = queries.url_filter(spark, medium_dir).toPandas()
    assert sorted(pdf.page_id) == sorted(read_input(medium_dir, "pages").page_id)
    matched = pdf.dropna(subset="rule")
    assert set(zip(matched.rule, matched.verdict)) <= {
        (host + path, verdict) for host, path, verdict in recipe.URL_RULES
    }
    assert set(pdf.verdict[pdf.rule.isna()]) == {"allow", "block"}


def test_learned_rules_reject_low_quality_documents_that_pass_base_checks(
    beside_documents,
):
    pdf = beside_documents(queries.quality_rules)
    keep_rate = pdf[~pdf.base_failed].groupby("quality").kept.mean()
    assert (
        keep_rate[0] < 0.1
        and keep_rate[1] > 0.98
        and not pdf.kept[pdf.base_failed].any()
    )


def test_language_id_accuracy_on_held_out_documents(beside_documents):
    pdf = beside_documents(queries.language_id)
    assert pdf.held_out.equals(assign_folds(pdf, 4) == 2)
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98


def test_quality_classifier_accuracy_on_held_out_documents(beside_documents):
    pdf = beside_documents(queries.quality_classifier)
    assert pdf.held_out.equals(assign_folds(pdf, 3) == 1)
    acceptance_rate = pdf[pdf.held_out].groupby("quality").predicted.mean()
    assert acceptance_rate[0] < 0.2 and acceptance_rate[1] > 0.97


def test_source_mix_matches_domain_weights(spark, medium_dir):
    pdf = queries.source_mix(spark, medium_dir).toPandas()
    token_shares = pdf.groupby("domain").n_tokens.sum() / pdf.n_tokens.sum()
    assert token_shares.to_dict() == pytest.approx(
        {"web": 0.5, "books": 0.3, "encyclopedias": 0.2}, abs=0.03
    )
    assert set(pdf.epoch) == {0, 1} and not pdf.duplicated(["doc_id", "epoch"]).any()


def test_sharding_preserves_document_text(beside_documents):
    pdf = beside_documents(queries.sharding)
    assert pdf.text.equals(pdf.text_given) and set(pdf.shard) <= set(recipe.SHARDS)
