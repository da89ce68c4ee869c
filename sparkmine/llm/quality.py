"""Quality rules with adaptive thresholds per language and source.

Signals are computed for every text and aggregated into quantile sketches per language and source. The quartiles of each
sketch are joined back to the documents and define outlier fences, set at a multiple of the spread beyond a quartile.
Unlike a fixed percentile cutoff, this rejects nothing from a source that has no outliers.

No signal has a hard-coded cutoff. Each is a ratio of counts and is compared on a square-root scale, which stabilizes
the variance of the counts. The spread combines the estimated interquartile range with the Poisson noise at the group's
upper-quartile text length, or at the text's own length if shorter. This leaves a margin even if the quartiles are equal.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    expr,
    greatest,
    hypot,
    least,
    lit,
    md5,
    size,
    sqrt,
    struct,
    try_divide,
    unhex,
    when,
)

from sparkmine.functions.reuse import with_pushdown_barrier
from sparkmine.llm import quantile_sketch
from sparkmine.llm.frames import attach, fields, split_by_key_filter, store
from sparkmine.llm.words import Words, lean_chunks, valid_utf8_text, text_or_empty
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.parallelism import spread

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8

# The interquartile range of the square root of a Poisson count.
_COUNTING_NOISE = 0.6745

# Counts computed for each text.
COUNT_COLUMNS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in n-grams that occur more than once in the text
    "n_lines",  # non-blank lines
    "n_capital_words",  # words whose letters are all uppercase
    "n_letterless_words",
    "n_top_word",  # occurrences of the most frequent word
    "n_echo_words",  # words that repeat the previous word
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. Only high values can be outliers unless ``two_sided`` is set."""

    part: str
    whole: str
    two_sided: bool = False

    def of(self, counts: Column) -> Column:
        """Compute the signal from a struct of counts. Returns null for a text with no words."""
        return try_divide(counts[self.part], counts[self.whole])


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words"),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines"),
    "capital_words": QualitySignal("n_capital_words", "n_words"),
    "letterless_words": QualitySignal("n_letterless_words", "n_words"),
    "top_word": QualitySignal("n_top_word", "n_words"),
    "echo_words": QualitySignal("n_echo_words", "n_words"),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for document quality filtering.

    A document fails the base rules if it has fewer than ``min_words`` words, or if over ``max_repeat_percent`` of them
    are in repeated n-grams. The remaining documents populate the sketches and are checked against outlier fences at
    ``fence_width`` times the spread. Each group's sketch is merged with a prior of ``prior_docs`` values distributed
    like its parent group, which is ``group_by`` without the last column. The smaller a group is, the more its
    thresholds shrink toward those of its parent.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence_width: float = 4.0
    prior_docs: int = 48
    group_by: tuple[str, ...] = ("lang", "source")
    signals: dict[str, QualitySignal] = field(default_factory=QUALITY_SIGNALS.copy)

    def group(self) -> Column:
        """Return a document's grouping key as an array. Null is treated as a regular language or source value."""
        return array(*(col(name).cast("string") for name in self.group_by)).cast(
            "array<string>"
        )

    def base_failed(self, counts: Column) -> Column:
        """Return whether a text fails the base rules by being too short or too repetitive."""
        too_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | too_repetitive


def text_counts(text: Column) -> Column:
    """Compute a struct of the ``COUNT_COLUMNS`` for a non-null text."""

    def count_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_text_counts(chunk) for chunk in lean_chunks(texts)]
        )

    return arrow_udf(
        count_texts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )(text)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` for each row of ``docs``.

    ``outliers`` lists the signals that fall outside their fences; a value exactly on a fence passes. Null and empty
    texts have all-zero counts and fail the base rules, and invalid UTF-8 bytes are treated as U+FFFD. Duplicate rows
    are counted separately, and ids do not affect the result.
    """
    return _evaluate_rules(docs, rules, col("doc_id")).select(
        "doc_id", "counts.*", "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``.

    Counts are computed once per text, and the results are joined back on a digest of the text. Prefiltering with
    ``split_by_key_filter`` lets most passing rows skip the shuffle.
    """
    digest = unhex(md5(text_or_empty()))
    assessed_df = _evaluate_rules(docs, rules, digest.alias("digest"))
    rejected_df = store(
        assessed_df.filter("NOT kept").select("digest", "group").distinct(),
        "rejected-texts",
    )
    keyed_df = docs.select(
        struct("*").alias("row"),
        rules.group().alias("group"),
        with_pushdown_barrier(digest).alias("digest"),
    )
    passed_df, maybe_rejected_df = split_by_key_filter(
        keyed_df, col("digest"), rejected_df.select("digest")
    )
    joined_df = lookup_join(
        maybe_rejected_df,
        materialize_lookup_table(rejected_df.withColumn("kept", lit(False))),
        ["digest", "group"],
        "left",
    )
    return passed_df.select("row.*").union(
        joined_df.filter("kept IS NULL").select("row.*")
    )


def compute_group_quartiles(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Aggregate ``group`` and ``counts`` rows into a per-group ``quartiles`` map for the signals and denominators."""
    counts = col("counts")
    keys = ["group", "signal"]
    metrics = {name: signal.of(counts) for name, signal in rules.signals.items()}
    metrics |= {signal.whole: counts[signal.whole] for signal in rules.signals.values()}
    metrics_df = counts_df.filter(~rules.base_failed(counts)).withColumns(metrics)
    unpivoted_df = metrics_df.unpivot("group", list(metrics), "signal", "value")
    sketches = store(
        quantile_sketch.sketch(unpivoted_df, keys, col("value")), "quality-sketches"
    )

    def merge_with_prior(depth: int) -> DataFrame:
        group_sketches = sketches.withColumn("group", F.slice("group", 1, depth))
        if depth:
            parent_priors = quantile_sketch.compact_sketches(
                merge_with_prior(depth - 1), keys, rules.prior_docs
            )
            child_groups = group_sketches.select(
                *keys, F.slice("group", 1, depth - 1).alias("wider")
            ).distinct()
            child_priors = lookup_join(
                child_groups,
                parent_priors.withColumnRenamed("group", "wider"),
                ["wider", "signal"],
            )
            group_sketches = group_sketches.unionByName(child_priors.drop("wider"))
        return quantile_sketch.merge(group_sketches, keys)

    return (
        quantile_sketch.estimate_quantiles(
            merge_with_prior(len(rules.group_by)), keys, {"lower": 0.25, "upper": 0.75}
        )
        .groupBy("group")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(signal, struct(lower, upper)))) AS quartiles"
            )
        )
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules, id_col: Column) -> DataFrame:
    texts_df = spread(
        docs.select("doc_id", "text", rules.group().alias("group")), "doc_id"
    )
    counts_df = store(
        texts_df.select(
            id_col, "group", text_counts(valid_utf8_text()).alias("counts")
        ),
        "text-counts",
    )
    quartiles = materialize_lookup_table(compute_group_quartiles(counts_df, rules))
    counts = col("counts")
    base_failed = rules.base_failed(col("counts"))
    return (
        attach(counts_df, quartiles, {"group": col("group")}, fields("quartiles"))
        .withColumn(
            "outliers",
            with_pushdown_barrier(_outlier_signals(counts, col("quartiles"), rules)),
        )
        .withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & (size("outliers") == 0)}
        )
    )


def _outlier_signals(counts: Column, quartiles: Column, rules: QualityRules) -> Column:
    def is_outlier(name: str, signal: QualitySignal) -> Column:
        value, lower, upper = map(
            sqrt,
            (signal.of(counts), quartiles[name]["lower"], quartiles[name]["upper"]),
        )
        length = least(counts[signal.whole], quartiles[signal.whole]["upper"])
        noise = try_divide(lit(_COUNTING_NOISE), sqrt(length))
        excess = (
            greatest(value - upper, lower - value)
            if signal.two_sided
            else value - upper
        )
        return excess > rules.fence_width * hypot(upper - lower, noise)

    return array_compact(
        array(*(when(is_outlier(*item), item[0]) for item in rules.signals.items()))
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    lines = Words.from_pieces(pc.split_pattern(texts, "\n"))

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return words.sum_per_text(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        )

    rows, _, occurrences = words.distinct_per_text()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, rows, occurrences)
    bigram_starts = words.window_starts(2)
    consecutive_repeats = bigram_starts[
        words.codes[bigram_starts] == words.codes[bigram_starts + 1]
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_over_words(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": lines.counts
        - np.bincount(lines.distinct_per_text()[0], minlength=len(texts)),
        "n_repeat_words": words.sum_per_text(_repeated_window_mask(words)),
        "n_lines": lines.counts,
        "n_capital_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.counts
        - sum_over_words(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "n_top_word": top_word_counts,
        "n_echo_words": np.bincount(
            words.rows[consecutive_repeats], minlength=len(texts)
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    # Add the row index so that identical n-grams in different texts get different keys.
    keys = words.window_hashes(starts, REPEAT_WINDOW_WORDS) + words.rows[starts].astype(
        np.uint64
    )
    _, window_ids, occurrences = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[occurrences[window_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        mask[repeated_starts + offset] = True
    return mask
