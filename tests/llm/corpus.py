"""Helpers for building small test corpora. All words, texts and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import create_local_dataframe

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = {
    "en": "th er an in on ed st wh ly ing tion ble ea ou".split(),
    "de": "sch ung ein ach keit ber ge zu ä ü ß pf lich".split(),
    "fr": "eau aux ment é è ç elle oi que ier eux tre".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "Two WORDS",
    "12 + 30 = 42!",
    "a\x00b \u00a0 \u2028 \u0085 c",
    "İSTANBUL ÉCOLE Straße ſ K",
    "漢字だけの文章です。😀 \U0010ffff",
    "x" * 70_000,
]


def words(draw: random.Random, count: int, lang: str = "en") -> list[str]:
    """Generate random words of one to four syllables. Short words repeat most often."""
    return [
        "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4)))
        for _ in range(count)
    ]


def prose(draw: random.Random, count: int, lang: str = "en") -> str:
    """Generate ``count`` words as ten-word sentences, one per line."""
    tokens = words(draw, count, lang)
    return "\n".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def junk(draw: random.Random, count: int) -> str:
    """Generate low-quality text: symbols after each word, all caps, or a few repeated words."""
    tokens = words(draw, count)
    variants = [
        [word + draw.choice("#*$%") * 3 for word in tokens],
        [word.upper() + "!!" for word in tokens],
        tokens[:4] * 30,
    ]
    return " ".join(draw.choice(variants))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with multiple partitions. IDs default to a sequence starting at 0."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one with a dot in its name, all set to ``"mine"``."""
    return df.select("*", *[F.lit("mine").alias(name) for name in (*names, "odd.name")])


def values(df: DataFrame, *names: str) -> list[tuple]:
    """Collect the named columns as tuples, sorted so the order is independent of partitioning."""
    return sort_nulls_last(tuple(row[name] for name in names) for row in df.collect())


def sort_nulls_last(records: Iterable[tuple]) -> list[tuple]:
    """Sort records in ascending order with nulls last."""
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )
