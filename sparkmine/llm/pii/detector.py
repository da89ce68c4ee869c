"""Training and inference for the PII detector.

Inference is a single projection of SQL functions. It runs no Python on the executors and needs no shuffle, so it also
works on streaming DataFrames.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from sparkmine.functions.literals import typed_literal
from sparkmine.functions.reuse import bind, with_pushdown_barrier
from sparkmine.llm.calibration import fit_logistic, sigmoid
from sparkmine.llm.pii.arrays import prefix_scan
from sparkmine.llm.pii.boosting import BoostedTrees
from sparkmine.llm.pii.candidates import PII_TYPES, candidates, features
from sparkmine.llm.words import text_or_empty
from sparkmine.workspace import materialize

_CALIBRATION_SHARE = 3
_THRESHOLDS = np.linspace(0.05, 0.95, 19)
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with a linear calibration of their log-odds and a probability threshold for each PII type."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a non-null text, ordered by ``start`` and then by descending length.

        Each span has a ``kind``, a ``start``, an exclusive ``end``, a ``probability`` and a ``certain`` flag. Spans
        marked ``certain`` are always kept. Any other span must meet its type's threshold and must not be contained in
        another selected span; among spans with identical offsets, the most probable one is kept.
        """
        thresholds = typed_literal(self.thresholds, "map<string, double>")
        scored = transform(candidates(text), self._ranked)
        selected = sort_array(
            F.filter(scored, lambda span: -span["doubt"] >= thresholds[span["kind"]])
        )

        def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            )

        return transform(
            bind(
                selected,
                lambda spans: bind(
                    _prefix_max_end(spans), partial(drop_nested_spans, spans)
                ),
            ),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end")),
                (-span["doubt"]).alias("probability"),
                span["certain"].alias("certain"),
            ),
        )

    def _ranked(self, candidate: Column) -> Column:
        log_odds = self.intercept + self.slope * self.trees.log_odds(
            features(candidate)
        )
        probability = when(candidate["certain"], 1.0).otherwise(
            1 / (1 + exp(-least(log_odds, lit(30.0))))
        )
        return struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("shortness"),
            (-probability).alias("doubt"),
            *(candidate[name].alias(name) for name in ("kind", "end", "certain")),
        )


def fit_detector(
    examples: DataFrame, max_candidates: int = 20_000, miss_cost: float = 3.0
) -> PiiDetector:
    """Fit a detector on rows of ``text`` and ``spans``, which lists the ``kind``, ``start`` and ``end`` of all its PII.

    A candidate is a positive if it exactly matches a labelled span. At most ``max_candidates`` are sampled by hash and
    collected to the driver. Candidates from two thirds of the texts train the trees. The rest are held out to calibrate
    the probabilities and select the minimum-cost threshold for each PII type, where a false negative costs
    ``miss_cost`` times as much as a false positive.
    """
    candidates_df = examples.select(
        "spans",
        text_or_empty().alias("text"),
        explode(candidates(text_or_empty())).alias("found"),
    )
    sample_df = materialize(
        candidates_df.filter(~col("found.certain"))
        .select(
            xxhash64("text", "found").alias("draw"),
            (xxhash64("text") % _CALIBRATION_SHARE == 0).alias("held_out"),
            "found.kind",
            features(col("found")).alias("features"),
            expr(
                "exists(spans, s -> (s.kind, s.start, s.end) = (found.kind, found.start, found.end)) AS right"
            ),
        )
        .fillna(False, "right")
        .orderBy("draw")
        .limit(max_candidates)
    )
    train_rows = sorted(
        sample_df.filter("NOT held_out").select("draw", "features", "right").collect()
    )
    if not train_rows:
        raise ValueError("The examples hold no candidate spans to learn from")
    trees = BoostedTrees.fit(
        np.array([row.features for row in train_rows]),
        np.array([row.right for row in train_rows]),
    )

    holdout_rows = sorted(
        sample_df.filter("held_out")
        .select("kind", trees.log_odds(col("features")), "right")
        .collect()
    )
    kinds, scores, labels = (
        np.array([row[i] for row in holdout_rows], dtype)
        for i, dtype in enumerate((str, float, bool))
    )
    intercept, slope = fit_logistic(scores, labels)
    probabilities = sigmoid(intercept + slope * scores)
    thresholds = {
        k: _select_min_cost_threshold(
            probabilities[kinds == k], labels[kinds == k], miss_cost
        )
        for k in PII_TYPES
    }
    return PiiDetector(trees, intercept, slope, thresholds)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` column of detected PII. Rows are scored independently, and null or empty texts have no spans."""
    return docs.withColumn(
        "spans", with_pushdown_barrier(detector.spans(text_or_empty()))
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each PII span in ``text`` with a type tag such as ``[EMAIL]``. Overlapping spans share the first's tag.

    All other content, including null texts, is unchanged. No columns are added.
    """
    text = col("text").cast("string")
    redacted = bind(
        detector.spans(text_or_empty()),
        lambda spans: when(size(spans) > 0, _redact_spans(text, spans)),
    )
    return docs.withColumn("text", with_pushdown_barrier(coalesce(redacted, text)))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with type tags. Slices in UTF-32, since UTF-8 would need a scan from the start for every span."""

    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte order mark, so prepend one to preserve any that is part of the text.
            with_bom = concat(
                lit(_UTF32_BOM),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return bind(
        encode(text, "UTF-32"),
        lambda utf32_bytes: bind(
            _prefix_max_end(spans), partial(replace_spans, utf32_bytes)
        ),
    )


def _prefix_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the preceding spans for each sorted span, followed by the overall maximum."""
    return bind(
        concat(array(lit(0)), spans["end"]), lambda ends: prefix_scan(ends, greatest)
    )


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
    predictions = probabilities >= _THRESHOLDS[:, None]
    costs = (predictions & ~labels).sum(axis=1) + miss_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        _THRESHOLDS[np.lexsort((np.abs(_THRESHOLDS - 1 / (1 + miss_cost)), costs))[0]]
    )
