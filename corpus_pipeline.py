"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage consumes the full output of the previous stage and processes texts without truncation. All stages except
the last preserve the input schema, including arbitrary extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import recipe
from shelfcast.llm.decontamination import find_benchmark_matches, drop_contaminated
from shelfcast.llm.frames import stored, sanitize_text, word_count
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.mixing import mix_corpus
from shelfcast.llm.quality_classifier import CompressionClassifier, drop_low_quality
from shelfcast.llm.sharding import sort_by_shard, with_shard, write_shards
from shelfcast.llm.shingles import SimilarityConfig
from shelfcast.llm.tables import quality_labels, read_table
from shelfcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the quality labels in ``sf_dir``.

    Scores depend only on the text, so other columns may be null and duplicate rows are kept or dropped together.
    Null text is scored as empty text, and documents scoring exactly 0.5 are kept.
    """
    return drop_low_quality(
        docs, CompressionClassifier.fit(docs, quality_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest id in each group.

    Duplicate rows are kept once, and null ids sort last. Null and empty texts never match and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy, paraphrase or quote a benchmark item in ``sf_dir``, even if the id is null.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, without replacement, to best match the target weights.

    A null language forms its own group, and a null source is treated as web. Null and empty texts do not count
    toward the word budget. Within a source, rows with the same id (including null) are kept or dropped together.
    """
    return mix_corpus(
        docs,
        recipe.build_mixture_config(corpus_share=0.8, max_epochs=1),
        word_count(sanitize_text()),
        epoch_column=None,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns and sort the rows by shard.

    Rows with the same id go to the same shard regardless of text. Rows with a null id are assigned by text.
    """
    return sort_by_shard(with_shard(docs, recipe.SHARDS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline, write one directory per shard and print the manifest."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder or URI that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="new folder or URI for the shards and their manifest"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    args = parser.parse_args()
    write_shards(
        run(build_session(args.master), args.data_dir), args.output_dir
    ).orderBy("shard").show()


if __name__ == "__main__":
    main()
