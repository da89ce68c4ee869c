"""Detect toxic passages using maximal-scoring segment search.

Each word is scored by its log-odds of appearing in a toxic versus a clean document, smoothed by a Dirichlet prior,
minus a small penalty that makes the running total decrease on ordinary text. A single linear scan finds all
maximal-scoring segments (Ruzzo and Tompa, ISMB 1999). The top scores in clean text follow an extreme value distribution
(Karlin and Altschul, PNAS 1990 and 1993), which gives the significance of a document's passages adjusted for its
length. As a result, long texts neither dilute a single toxic passage nor accumulate a high score from harmless words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, explode, expr

from sparkmine.llm.calibration import fit_logistic, sigmoid
from sparkmine.llm.frames import with_derived_columns, fields, store, hash_uniform
from sparkmine.llm.words import Words, chunks, valid_utf8_text
from sparkmine.operators.joins import total_bytes
from sparkmine.parallelism import share, spread
from sparkmine.workspace import measure

_SHINGLE_WORDS = 5
_SKETCH_SIZE = 8
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_PREDICTION_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    At most ``max_examples`` labelled documents are sampled by ID hash. The prior adds a pseudocount of ``prior_docs``
    documents to each word, weighted by the class proportions in the corpus. A word is included in the lexicon if it
    reaches ``min_log_odds`` and a likelihood-ratio statistic of ``min_significance``. The only negative contribution
    is the ``word_cost`` penalty applied to every word, so friendly words cannot offset an insult. A lexicon larger
    than ``max_lexicon_bytes`` raises an error because it would be too large to broadcast.
    """

    max_examples: int = 200_000
    max_lexicon_bytes: int = 64 << 20
    prior_docs: float = 4.0
    min_log_odds: float = 1.0
    min_significance: float = 9.0
    word_cost: float = 0.05


class Segment(NamedTuple):
    """A word range ``[start, end)`` and its total score."""

    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Lexicon:
    """Maps ``tokens`` to their ``log_odds``. A token is a lowercased word with non-alphanumeric characters removed."""

    tokens: pa.Array
    log_odds: np.ndarray
    word_cost: float

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal-scoring segments of each text."""
        for chunk in chunks(texts):
            words = _tokenize(texts[chunk])
            lexicon_indices = (
                pc.index_in(words.vocabulary, self.tokens).fill_null(-1).to_numpy()
            )
            scores = (
                np.append(self.log_odds, 0.0)[lexicon_indices][words.codes]
                - self.word_cost
            )
            for start, end in pairwise(words.bounds.tolist()):
                yield end - start, find_maximal_segments(scores[start:end])


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: ``n`` words of clean text average ``n * exp(log_rate - decay * s)`` segments with score >= ``s``."""

    log_rate: float
    decay: float

    def p_value(self, score: float, n_words: int) -> float:
        """Return the Gumbel probability that the top segment in a clean text of this length reaches ``score``."""
        return -math.expm1(-math.exp(-self._normalized(score, n_words)))

    def evidence(self, scores: list[float], n_words: int) -> float:
        """Return the combined significance of a text's segments as ``log(1 + surprisal)``.

        Evaluates the sum of the top k scores for every k and uses the highest surprisal.
        """
        normalized_scores = [
            self._normalized(score, n_words) for score in sorted(scores, reverse=True)
        ]
        surprisal = 0.0
        for k, total in enumerate(accumulate(normalized_scores), 1):
            total += math.lgamma(k + 1)
            if k == 1:
                surprisal = max(
                    total, -math.log(-math.expm1(-math.exp(-min(total, 50))))
                )
            elif total > k:
                # Tail probability of the sum statistic, doubled per extra segment to correct for multiple testing.
                surprisal = max(
                    surprisal, total - (k - 1) * math.log(2 * total) + math.lgamma(k)
                )
        return math.log1p(surprisal)

    def _normalized(self, score: float, n_words: int) -> float:
        return self.decay * score - self.log_rate - math.log(n_words)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its score distribution on clean text, and a linear calibration from evidence to toxicity log-odds."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 0 or 1.

    Null labels and IDs are ignored, and an ID with conflicting labels is treated as toxic. Near-duplicates of an
    earlier text with the same label are dropped; otherwise, rare words in a heavily duplicated text would appear toxic.
    Document rows that share an ID are separate examples with the same label.
    Calibration uses leave-one-out scores. With no training examples, every text scores 0.5.
    """
    examples_df = _deduplicate_examples(docs, labels, settings.max_examples)
    word_log_odds = _compute_word_log_odds(examples_df, settings)
    tokens = word_log_odds["token"].combine_chunks()
    lexicon, *leave_one_out_lexicons = (
        Lexicon(tokens, word_log_odds[name].to_numpy(), settings.word_cost)
        for name in ("log_odds", "less_clean", "less_toxic")
    )
    broadcast_lexicons = share(docs.sparkSession, leave_one_out_lexicons)

    def score_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_texts_by_label(batches):
            word_counts, segments_per_text = zip(
                *broadcast_lexicons.value[label].scan(texts)
            )
            scores = pa.array(
                [
                    [segment.score for segment in segments]
                    for segments in segments_per_text
                ],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {
                    "toxic": [label] * len(texts),
                    "n_words": word_counts,
                    "scores": scores,
                }
            )

    scores_df = store(
        examples_df.mapInArrow(
            score_segments, "toxic bigint, n_words bigint, scores array<double>"
        ),
        "segments",
    )
    null_distribution = _fit_extreme_value_distribution(
        scores_df.filter("toxic = 0"), settings.min_log_odds - settings.word_cost
    )

    @arrow_udf("double")
    def compute_evidence(scores: pa.Array, n_words: pa.Array) -> pa.Array:
        return pa.array(
            map(null_distribution.evidence, scores.to_pylist(), n_words.to_pylist()),
            pa.float64(),
        )

    calibration_data = scores_df.select(
        compute_evidence("scores", "n_words").alias("evidence"), "toxic"
    ).toArrow()
    calibration_data = calibration_data.sort_by(
        [("evidence", "ascending"), ("toxic", "ascending")]
    )
    return ToxicityModel(
        lexicon,
        null_distribution,
        *fit_logistic(
            calibration_data["evidence"].to_numpy(),
            calibration_data["toxic"].to_numpy(),
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add a ``score`` column with each text's toxicity probability and a ``passages`` column with its toxic spans.

    Passages are the maximal segments whose ``p_value`` is at most ``significance``, with word offsets ``start`` and
    ``end`` (exclusive). Only the text column is read. Null and empty texts score the same as texts with no toxic words,
    and invalid UTF-8 is treated as U+FFFD. Rows are scored independently, so duplicates get identical scores.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        evidence = []
        passages = []
        for n_words, segments in model.lexicon.scan(texts):
            evidence.append(
                model.law.evidence([segment.score for segment in segments], n_words)
            )
            candidates = [
                (*segment, model.law.p_value(segment.score, n_words))
                for segment in segments
            ]
            passages.append(
                [passage for passage in candidates if passage[-1] <= significance]
            )
        scores = sigmoid(model.intercept + model.slope * np.array(evidence))
        return pa.StructArray.from_arrays(
            [scores, pa.array(passages, pa.list_(_PASSAGE_TYPE))], ["score", "passages"]
        )

    return with_derived_columns(
        docs,
        arrow_udf(predict, _PREDICTION_SCHEMA)(valid_utf8_text()),
        fields("score", "passages"),
    )


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal positive-scoring segments: the best one and, recursively, the best to its left and right.

    Ties are broken in favour of the shorter segment. Each candidate stores a pointer to the nearest earlier candidate
    that starts at a lower prefix sum. Following only those pointers keeps the scan linear.
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    candidates: list[tuple[int, int, int]] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start, end, prev_index = position, position + 1, len(candidates) - 1
        while prev_index >= 0:
            prev_start, prev_end, back_pointer = candidates[prev_index]
            if prefix_sums[prev_start] < prefix_sums[start]:
                if prefix_sums[prev_end] >= prefix_sums[end]:
                    break
                start = prev_start
                del candidates[prev_index:]
            prev_index = back_pointer
        candidates.append((start, end, prev_index))
    return [
        Segment(start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in candidates
    ]


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    ).dictionary_encode()
    return Words(
        normalized.dictionary,
        normalized.indices.to_numpy()[words.codes],
        words.rows,
        words.bounds,
    )


def _iter_texts_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label in batch["toxic"].unique().to_pylist():
            yield label, batch["text"].filter(pc.equal(batch["toxic"], label))


def _deduplicate_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled examples, drop near-duplicates, and return the ``text`` and ``toxic`` columns.

    An example is kept if it has the lowest ``doc_id`` within its label for at least half of its MinHash values.
    """
    toxic = F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    labels_df, metrics = measure(
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(toxic),
        n=count("*"),
    )
    # Pre-filter keys far above the sampling cutoff so that the single-task limit processes few rows.
    sample_key = hash_uniform(col("doc_id"))
    sample_df = (
        labels_df.filter(sample_key * metrics["n"] < 2 * max_examples + 100)
        .orderBy(sample_key)
        .limit(max_examples)
    )
    labelled_df = spread(
        docs.select("doc_id", valid_utf8_text().alias("text")), "doc_id"
    ).join(broadcast(sample_df), "doc_id")
    sketch = arrow_udf(_compute_minhash_sketches, "array<bigint>")("text")
    sketches_df = store(labelled_df.withColumn("sketch", sketch), "toxicity-examples")
    canonical_df = (
        sketches_df.select(
            "toxic",
            expr("struct(doc_id, size(sketch) AS size) AS owner"),
            explode("sketch"),
        )
        .groupBy("toxic", "col")
        .agg(F.min("owner").alias("owner"))
        .groupBy("owner")
        .count()
        .filter("2 * count >= owner.size")
    )
    return sketches_df.join(
        broadcast(canonical_df.select("owner.doc_id")), "doc_id", "semi"
    ).select("text", "toxic")


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    sketches = []
    for chunk in chunks(texts):
        # Pad so that texts shorter than the shingle size still produce a shingle.
        words = Words.of(
            pc.binary_join_element_wise(texts[chunk], " ." * (_SHINGLE_WORDS - 1), "")
        )
        starts = words.window_starts(_SHINGLE_WORDS)
        hashes = words.window_hashes(starts, _SHINGLE_WORDS).view(np.int64)
        hashes_per_text = np.split(hashes, starts.searchsorted(words.bounds[1:-1]))
        sketches += [
            np.unique(text_hashes, return_counts=True)[0][:_SKETCH_SIZE].tolist()
            for text_hashes in hashes_per_text
        ]
    return pa.array(sketches, pa.list_(pa.int64()))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, texts in _iter_texts_by_label(batches):
        for chunk in chunks(texts):
            words = _tokenize(texts[chunk])
            doc_freqs = np.bincount(
                words.distinct_per_text()[1], minlength=len(words.vocabulary)
            )
            yield pa.record_batch(
                {
                    "token": words.vocabulary,
                    "toxic": doc_freqs * label,
                    "clean": doc_freqs * (1 - label),
                }
            )


def _compute_word_log_odds(
    examples_df: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Return each toxic ``token`` with its ``log_odds`` and the leave-one-out log-odds for each class."""
    counts_df = store(
        examples_df.mapInArrow(
            _count_tokens, "token string, toxic bigint, clean bigint"
        )
        .filter("token <> ''")
        .groupBy("token")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "token-counts",
    )
    toxic_fraction = counts_df.selectExpr(
        "(nvl(sum(toxic), 0) + 1) / (nvl(sum(toxic + clean), 0) + 2)"
    ).first()[0]
    prior = settings.prior_docs

    def build_log_odds_sql(toxic: str, clean: str) -> str:
        scaled_toxic = f"({toxic}) / {toxic_fraction}D"
        scaled_clean = f"({clean}) / {1 - toxic_fraction}D"
        log_odds = f"ln(try_divide({scaled_toxic} + {prior}, {scaled_clean} + {prior}))"
        terms = [
            f"nvl(({n}) * ln({scaled}), 0)"
            for n, scaled in ((toxic, scaled_toxic), (clean, scaled_clean))
        ]
        g_statistic = (
            f"2 * ({' + '.join(terms)} - ({toxic} + {clean}) * ln({toxic} + {clean}))"
        )
        is_toxic = f"{clean} >= 0 AND {log_odds} >= {settings.min_log_odds} AND {g_statistic} >= {settings.min_significance}"
        return f"if({is_toxic}, {log_odds}, 0)"

    lexicon_df = counts_df.selectExpr(
        "token",
        f"{build_log_odds_sql('toxic', 'clean')} AS log_odds",
        f"{build_log_odds_sql('toxic', 'clean - 1')} AS less_clean",
        f"{build_log_odds_sql('toxic - 1', 'clean')} AS less_toxic",
    )
    lexicon_df, metrics = measure(
        lexicon_df.filter("log_odds > 0 OR less_clean > 0"),
        bytes=total_bytes(lexicon_df),
    )
    if metrics["bytes"] > settings.max_lexicon_bytes:
        raise ValueError(
            f"The lexicon takes {metrics['bytes']} bytes; raise min_significance or max_lexicon_bytes"
        )
    return lexicon_df.toArrow()


def _fit_extreme_value_distribution(
    clean_df: DataFrame, min_score: float
) -> ExtremeValueDistribution:
    """Fit the exponential tail above the minimum possible score, smoothed by one pseudo-observation with excess 1."""
    # Sum as decimals so that the total does not depend on aggregation order.
    text_score_sql = "cast(aggregate(scores, 0D, (total, score) -> total + score) AS decimal(28, 12))"
    sums = clean_df.selectExpr(
        "sum(n_words)", "sum(size(scores))", f"sum({text_score_sql})"
    ).first()
    n_words, n_segments, total_score = (float(value or 0) for value in sums)
    decay = (n_segments + 1) / (total_score - n_segments * min_score + 1)
    return ExtremeValueDistribution(
        math.log((n_segments + 1) / (n_words + 1)) + decay * min_score, decay
    )
