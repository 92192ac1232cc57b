"""Queries that run each corpus operator with its production settings on the full tables of an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import recipe
from shelfcast.llm.decontamination import find_benchmark_matches, with_contamination
from shelfcast.llm.frames import stored, sanitize_text, word_count
from shelfcast.llm.jaccard_join import near_duplicate_groups
from shelfcast.llm.language_id import LanguageModels, with_language
from shelfcast.llm.line_dedup import build_keep_bitmaps, with_kept_lines
from shelfcast.llm.mixing import mix_corpus
from shelfcast.llm.quality_classifier import CompressionClassifier, with_quality_score
from shelfcast.llm.quality_rules import DecisionList, with_rule_verdict
from shelfcast.llm.segmentation import count_words
from shelfcast.llm.sharding import sort_by_shard, with_shard
from shelfcast.llm.shingles import SimilarityConfig
from shelfcast.llm.tables import quality_labels, read_table
from shelfcast.llm.text_statistics import with_text_statistics
from shelfcast.llm.token_counts import with_token_counts
from shelfcast.llm.url_filter import with_verdict
from shelfcast.sources.tables import create_local_dataframe


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and strongest evidence."""
    docs = read_table(spark, data_dir, "documents")
    flagged = with_contamination(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "evidence", "lcs_share")


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    docs_with_counts = with_token_counts(
        read_table(spark, data_dir, "documents"), model_path
    )
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Names are segmented using word frequencies from the pages."""
    pages = read_table(spark, data_dir, "pages")
    word_counts = count_words(
        pages, F.regexp_replace(sanitize_text("html"), "<[^<>]*>", " ")
    )
    rules = create_local_dataframe(
        spark, recipe.URL_RULES, "host string, path string, verdict string"
    )
    classified = with_verdict(
        pages.select("page_id", "url"), rules, word_counts, recipe.SUSPECT_WORDS
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 digest of its deduplicated text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = with_kept_lines(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of the base filter and the learned quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = stored(with_text_statistics(docs).drop("text"), "text-statistics")
    classified = with_rule_verdict(
        statistics, DecisionList.fit(statistics, quality_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def language_id(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    models = LanguageModels.fit(docs.filter(~held_out), model_path)
    return with_language(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(
    spark: SparkSession, data_dir: str, corpus_share: float = 1.0, max_epochs: int = 2
) -> DataFrame:
    """Resample the corpus to the target weights, counting words as tokens. Returns one row per document and epoch."""
    docs = read_table(spark, data_dir, "documents")
    sizes = stored(
        docs.select(
            "doc_id", "lang", "source", word_count(sanitize_text()).alias("n_tokens")
        ),
        "word-counts",
    )
    mixed = mix_corpus(
        sizes, recipe.build_mixture_config(corpus_share, max_epochs), F.col("n_tokens")
    )
    return mixed.select(
        "doc_id", "epoch", recipe.domain().alias("domain"), "lang", "source", "n_tokens"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with their assigned slot and shard, sorted by shard."""
    return sort_by_shard(
        with_shard(read_table(spark, data_dir, "documents"), recipe.SHARDS)
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width, threshold)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. A third of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    classifier = CompressionClassifier.fit(
        docs, quality_labels(spark, data_dir).filter(~held_out)
    )
    return with_quality_score(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
