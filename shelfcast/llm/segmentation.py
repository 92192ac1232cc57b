"""Unigram word segmentation for concatenated names such as ``cheapwatchesonline``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import stored

# Maximum lengths of a hostname label and of a candidate word within it.
MAX_NAME_CHARS = 63
MAX_WORD_CHARS = 24

# Per-letter penalty (negative log probability) for out-of-vocabulary words.
_UNSEEN_LETTER_COST = math.log(10)
# Maximum cost of a keyword, equivalent to a frequency of at least 1 in 10,000 words.
_KEYWORD_COST = math.log(10_000)


def count_words(texts: DataFrame, text: Column) -> DataFrame:
    """Materialize unigram counts ``(word, n)``, where a word is a lowercased run of letters."""
    words = texts.select(
        F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)).alias("word")
    )
    return stored(
        words.groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("n")),
        "word-counts",
    )


def extract_names(text: Column) -> Column:
    """Extract lowercased runs of letters, split every ``MAX_NAME_CHARS`` characters, and ``0`` for each number."""
    normalized_text = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    return F.regexp_extract_all(
        normalized_text, F.lit(rf"\p{{L}}{{1,{MAX_NAME_CHARS}}}|0"), 0
    )


def segment(
    names: DataFrame, word_counts: DataFrame, keywords: Sequence[str] = ()
) -> DataFrame:
    """Return ``(name, words)`` with the most probable unigram segmentation of each distinct non-empty ``name``.

    The vocabulary is never broadcast or truncated. Each name's substring costs are looked up with a join
    and passed to the Viterbi algorithm. Ties are broken alphabetically.
    ``keywords`` are treated as vocabulary words even if they do not occur in the corpus.
    """
    log_total = math.log((word_counts.agg(F.sum("n")).first()[0] or 0) + 2)
    name = F.col("name")
    end_positions = F.sequence(F.lit(1), F.length(name))

    def get_start_positions(end: Column) -> Column:
        return F.sequence(F.greatest(end - MAX_WORD_CHARS, F.lit(0)), end - 1)

    def get_substring(start: Column, end: Column) -> Column:
        return name.substr(start + 1, end - start)

    def viterbi_step(best_paths: Column, end: Column) -> Column:
        def build_candidate(start: Column) -> Column:
            word = get_substring(start, end)
            cost = F.coalesce(
                F.try_element_at("costs", word),
                log_total + _UNSEEN_LETTER_COST * (end - start),
            )
            cost = F.least(cost, F.when(word.isin(*keywords), _KEYWORD_COST))
            return _segmentation_struct(
                best_paths[start]["cost"] + cost,
                F.array_append(best_paths[start]["words"], word),
            )

        return F.array_append(
            best_paths,
            F.array_min(F.transform(get_start_positions(end), build_candidate)),
        )

    substrings = F.flatten(
        F.transform(
            end_positions,
            lambda end: F.transform(
                get_start_positions(end), lambda start: get_substring(start, end)
            ),
        )
    )
    distinct_names = names.select(name).filter(name != "").distinct()
    cost_entry = F.when(
        F.col("n").isNotNull(), F.struct("word", log_total - F.log("n"))
    )
    names_with_costs = (
        distinct_names.select(
            name, F.explode(F.array_distinct(substrings)).alias("word")
        )
        .join(word_counts, "word", "left")
        .groupBy(name)
        .agg(F.map_from_entries(F.collect_list(cost_entry)).alias("costs"))
    )
    initial_paths = F.array(
        _segmentation_struct(F.lit(0.0), F.array().cast("array<string>"))
    )
    return names_with_costs.select(
        name,
        F.element_at(F.aggregate(end_positions, initial_paths, viterbi_step), -1)[
            "words"
        ].alias("words"),
    )


def _segmentation_struct(cost: Column, words: Column) -> Column:
    return F.struct(cost.alias("cost"), words.alias("words"))
