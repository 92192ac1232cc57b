"""Classify URLs with allow/block rules, falling back to a model trained on the rule-labelled URLs.

Hosts and paths are tokenized into words, which are the features of a multinomial naive Bayes classifier.
The rules, vocabulary and model are all DataFrames, so none has to fit on a single machine.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    ascii_lower,
    stored,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from shelfcast.llm.segmentation import extract_names, segment

ALLOW, BLOCK = "allow", "block"
PARTS = ("host", "path")


def with_verdict(
    urls: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    suspect_words: Sequence[str] = (),
    block_threshold: float = 0.9,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to rows with a ``url``.

    ``rules`` has columns ``(host, path, verdict)``, and ``word_counts`` comes from ``count_words``. If no rule
    matches, a URL is blocked when ``block_score >= block_threshold``. A URL that is null, empty or missing ``://``
    gets an empty host and path and is scored with the prior. Long URLs are not truncated. Duplicate rows each count
    in training and get the same verdict, ids are ignored, and empty input produces empty output.
    """
    labelled = stored(with_rule(with_url_parts(urls), rules), "ruled-urls")
    predicted = F.when(F.col("block_score") >= block_threshold, BLOCK).otherwise(ALLOW)
    return with_block_score(labelled, word_counts, suspect_words).withColumn(
        "verdict", F.coalesce("verdict", predicted)
    )


def with_url_parts(urls: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` up to ``?`` or ``#``."""
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return urls.withColumns({"host": ascii_lower(host), "path": path})


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching each ``host`` and ``path``, and its ``verdict``; nulls if none matches.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties go to the rule
    with the longer host, then to the block rule. Rules containing a null are ignored.
    """
    length = F.length("host") + F.length("path")
    ranked = F.struct(
        length,
        F.length("host"),
        "verdict",
        "path",
        F.concat("host", "path").alias("rule"),
    )
    by_domain = rules.dropna(subset=[*PARTS, "verdict"]).select(
        F.col("host").alias("domain"), ranked.alias("rule")
    )
    max_depth = by_domain.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *[
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            ]
        )
    )
    hosts = (
        urls.select("host")
        .distinct()
        .select("host", F.explode(domains).alias("domain"))
    )
    by_host = stored(
        hosts.join(by_domain, "domain")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules")),
        "rules",
    )

    lookup_col = unique_column_name(urls, "host_rules")
    best_rule = F.array_max(
        F.filter(
            F.col(lookup_col)["rules"],
            lambda rule: F.col("path").startswith(rule["path"]),
        )
    )
    matched = with_lookup(urls, by_host, {"host": F.col("host")}, lookup_col)
    return with_struct_fields(matched, best_rule, ["rule", "verdict"]).drop(lookup_col)


def with_block_score(
    urls: DataFrame, word_counts: DataFrame, suspect_words: Sequence[str] = ()
) -> DataFrame:
    """Add ``block_score``, the block probability from a model trained on all rows with a non-null ``verdict``.

    Words unseen in training are ignored, except ``suspect_words``, which get one blocked pseudocount per training
    row. Every score is 0.5 unless both classes are present. ``urls`` is scanned several times, so materialize it
    first. Each distinct host and path is tokenized and scored once, regardless of its frequency.
    """
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    n_allowed, n_blocked = urls.agg(*verdict_counts).first()
    if not n_allowed or not n_blocked:
        return urls.withColumn("block_score", F.lit(0.5))

    parts = (
        urls.unpivot("verdict", list(PARTS), "kind", "value")
        .groupBy("kind", "value")
        .agg(*verdict_counts)
    )
    tokens = _tokenize_url_parts(parts, word_counts, suspect_words)
    block_pseudocount = F.when(
        F.col("word").isin(*suspect_words), n_allowed + n_blocked
    ).otherwise(0)
    weighted = tokens.join(_token_weights(tokens, block_pseudocount), ["kind", "word"])
    part_weights = stored(
        weighted.groupBy("part").agg(F.sum("weight").alias("weight")), "url-evidence"
    )

    lookup_cols = {kind: unique_column_name(urls, f"{kind}_evidence") for kind in PARTS}
    for kind, name in lookup_cols.items():
        urls = with_lookup(
            urls, part_weights, {"part": _part_key(F.lit(kind), F.col(kind))}, name
        )
    log_odds = sum(
        (F.zeroifnull(F.col(name)["weight"]) for name in lookup_cols.values()),
        math.log(n_blocked / n_allowed),
    )
    return urls.withColumn("block_score", 1 / (1 + F.exp(-log_odds))).drop(
        *lookup_cols.values()
    )


def _part_key(kind: Column, value: Column) -> Column:
    return F.unhex(F.md5(F.concat(kind, value)))


def _tokenize_url_parts(
    parts: DataFrame, word_counts: DataFrame, suspect_words: Sequence[str]
) -> DataFrame:
    """Return one row per token of each distinct host and path, with its allowed and blocked URL counts."""
    keyed = parts.withColumn("part", _part_key(F.col("kind"), F.col("value")))
    names = stored(
        keyed.withColumn("name", F.explode(extract_names(F.col("value")))).drop(
            "value"
        ),
        "url-names",
    )
    segmented = names.join(
        stored(segment(names, word_counts, suspect_words), "segmented-names"), "name"
    )
    return stored(
        segmented.select(
            "part", "kind", F.explode("words").alias("word"), ALLOW, BLOCK
        ),
        "url-tokens",
    )


def _token_weights(tokens: DataFrame, block_pseudocount: Column) -> DataFrame:
    """Compute the blocked-to-allowed log likelihood ratio of each host and path token, with add-one smoothing."""
    sums = [F.zeroifnull(F.sum(verdict)).alias(verdict) for verdict in (ALLOW, BLOCK)]
    counts = (
        tokens.filter(F.col(ALLOW) + F.col(BLOCK) + block_pseudocount > 0)
        .groupBy("kind", "word")
        .agg(*sums)
    )
    totals = counts.agg(
        *sums, F.greatest(F.count("*"), F.lit(1)).alias("n_tokens")
    ).first()
    p_allowed = (F.col(ALLOW) + 1) / (totals[ALLOW] + totals.n_tokens)
    p_blocked = (F.col(BLOCK) + 1 + block_pseudocount) / (
        totals[BLOCK] + totals.n_tokens
    )
    return stored(
        counts.select("kind", "word", F.log(p_blocked / p_allowed).alias("weight")),
        "token-weights",
    )
