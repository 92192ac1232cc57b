"""Interpretable quality rules, learned from labelled documents as a decision list.

Sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995) grows a conjunction of thresholds that matches bad
documents, prunes it on a holdout set, removes the covered rows and repeats. The list is applied as a single
``CASE WHEN`` over the columns of ``with_text_statistics``.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import labelled_sample

# Features available to rules, as (numerator column, optional denominator column).
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "n_words": ("n_words", None),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def feature(name: str) -> Column:
    """Return the column expression for one of ``FEATURES``. A ratio of 0/0 evaluates to 0."""
    numerator, denominator = FEATURES[name]
    return F.col(numerator) / (
        F.greatest(F.col(denominator), F.lit(1)) if denominator else 1
    )


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the predicate on a Spark column or NumPy array of feature values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A document that matches no rule is kept."""

    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        max_labelled: int = 100_000,
        max_conditions: int = 4,
        min_precision: float = 0.75,
        min_support: float = 0.0005,
        seed: int = 0,
    ) -> "DecisionList":
        """Train on a sample of at most ``max_labelled`` documents from ``labels(doc_id, label)``, where 0 is bad.

        Training stops at the first rule whose precision is below ``min_precision``, or that covers fewer bad rows
        than two or ``min_support`` of the sample, whichever is larger. Without bad examples the list is empty.
        Ties between conditions are broken by the order of ``FEATURES``.
        """
        label_df = F.broadcast(labelled_sample(statistics, labels, max_labelled, seed))
        features = F.struct(*[feature(name).alias(name) for name in FEATURES]).alias(
            "values"
        )
        labelled = statistics.select("doc_id", features).join(label_df, "doc_id")
        deduped = labelled.groupBy("doc_id", "label").agg(
            F.min("values").alias("values")
        )
        table = (
            deduped.select("doc_id", (F.col("label") == 0).alias("is_bad"), "values.*")
            .toArrow()
            .sort_by("doc_id")
        )
        sample = np.rec.fromarrays(
            [column.to_numpy() for column in table.columns], names=table.column_names
        )

        rng, rules = np.random.default_rng(seed), []
        min_true_positives = max(2, min_support * len(sample))
        while sample.is_bad.sum() >= min_true_positives:
            holdout_mask = _stratified_holdout_mask(sample.is_bad, rng)
            rule = _prune_rule(
                _grow_rule(sample[~holdout_mask], max_conditions), sample[holdout_mask]
            )
            covered = _coverage_mask(rule, sample)
            if not rule or sample.is_bad[covered].sum() < max(
                min_true_positives, min_precision * covered.sum()
            ):
                break
            rules.append(rule)
            sample = sample[~covered]
        return cls(tuple(rules))

    def first_fit(self) -> Column:
        """Return the description of the first rule that rejects a row, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(
                operator.and_,
                [condition.holds(feature(condition.feature)) for condition in rule],
            )
            case_expr = case_expr.when(matches, " and ".join(map(str, rule)))
        return case_expr


def with_rule_verdict(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, the learned ``rule`` that rejects the row if any, and ``kept``, true if both checks pass.

    The base filter rejects texts with fewer than ``MIN_WORDS`` words, including null and empty ones, and texts with
    over ``MAX_REPEAT_PERCENT`` of their words in repeats. Values equal to a limit pass. There is no maximum length
    unless a rule sets one. Only the counts are used, so null or duplicate ids and empty input are supported.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    rule = rules.first_fit()
    return statistics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & rule.isNull(), "rule": rule}
    )


def _stratified_holdout_mask(
    is_bad: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    mask = np.zeros(len(is_bad), np.bool_)
    mask[np.lexsort([rng.random(len(is_bad)), ~is_bad])[2::3]] = True
    return mask


def _coverage_mask(rule: Rule, sample: np.recarray) -> np.ndarray:
    masks = [condition.holds(sample[condition.feature]) for condition in rule]
    return reduce(operator.and_, masks, np.ones(len(sample), np.bool_))


def _grow_rule(sample: np.recarray, max_conditions: int) -> Rule:
    """Greedily add up to ``max_conditions`` conditions, until only bad rows are covered or no gain is positive."""
    rule: Rule = ()
    while len(rule) < max_conditions and 0 < sample.is_bad.sum() < len(sample):
        candidates = [
            _best_threshold(sample, name, above)
            for name in FEATURES
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule += (condition,)
        sample = sample[_coverage_mask(rule, sample)]
    return rule


def _best_threshold(
    sample: np.recarray, name: str, above: bool
) -> tuple[float, Condition | None]:
    """Find the split on one feature with the highest FOIL gain: true positives times the increase in log2 precision."""
    order = np.argsort(-sample[name] if above else sample[name])
    values = sample[name][order]
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return 0.0, None
    true_positives = np.cumsum(sample.is_bad[order])[splits]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (splits + 1) / sample.is_bad.mean()
    )
    best_split = splits[gains.argmax()]
    return gains.max(), Condition(
        name, above, _rounded_midpoint(*sorted(values[best_split : best_split + 2]))
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, holdout: np.recarray) -> Rule:
    """Return the shortest prefix of the rule that maximises true minus false positives on the holdout set."""

    def score_prefix(prefix: Rule) -> int:
        is_bad = holdout.is_bad[_coverage_mask(prefix, holdout)]
        return 2 * is_bad.sum() - len(is_bad)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
