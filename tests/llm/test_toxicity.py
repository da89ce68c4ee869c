"""Tests for toxicity scoring: the maximal segment scan against brute force, and the model on held-out documents."""

import itertools
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sparkmine.llm import queries
from sparkmine.llm.toxicity import (
    ExtremeValueDistribution,
    ToxicitySettings,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    documents,
    generated,
    numbered,
    prose,
    with_invalid_utf8,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up words that stand in for insults.
TOXIC_WORDS = ["zxqy", "wqzk", "jxpv", "kqyw"]


def reference_segments(scores, offset=0):
    spans = itertools.combinations(range(len(scores) + 1), 2)
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_segments(scores[:start], offset),
        best,
        *reference_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_scan_finds_all_maximal_segments_with_ties(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


def test_evidence_increases_with_passages_and_decreases_with_length():
    distribution = ExtremeValueDistribution(log_rate=-5.0, decay=1.0)
    assert distribution.p_value(5.0, 100) == pytest.approx(
        1 - np.exp(-100 * np.exp(-10))
    )
    evidence = [
        distribution.evidence(*case)
        for case in (([], 0), ([5], 9_000), ([5], 90), ([5, 5], 90), ([5_000], 90))
    ]
    assert evidence[0] == 0 and all(a < b for a, b in itertools.pairwise(evidence))


def test_each_additional_high_scoring_passage_increases_evidence():
    distribution = ExtremeValueDistribution(log_rate=-5.0, decay=1.0)
    evidence = [
        distribution.evidence([12.0] * num_passages, 5_000)
        for num_passages in (1, 10, 11, 50, 200)
    ]
    assert all(a < b for a, b in itertools.pairwise(evidence))


def test_precision_and_recall_on_held_out_documents(spark):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, data_dir("sf0.1")))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows_by_id.values()
    )
    pairs = [
        (label["toxic"], rows_by_id[label["doc_id"]])
        for label in generated("labels", "sf0.1")
    ]
    actual, predicted = np.array(
        [(toxic, row.predicted) for toxic, row in pairs if row.held_out], bool
    ).T
    assert predicted[actual].mean() > 0.88 and actual[predicted].mean() > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    labels = generated("labels")
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{data_dir('sf0.01')}/documents.parquet", tmp_path)
    flipped, original = (
        collect_by_id(queries.toxicity_scores(spark, input_dir))
        for input_dir in (str(tmp_path), data_dir("sf0.01"))
    )
    assert flipped == original


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels: one text in five is toxic, and one toxic text has 100 near-duplicates containing ``puppy``."""
    rng = random.Random(9)
    texts = [
        " ".join(
            [
                prose(n, 60),
                *rng.sample(TOXIC_WORDS, 2 * (n % 5 == 0)),
                prose(n + 999, 60),
            ]
        )
        for n in range(400)
    ]
    texts += [f"{texts[0]} puppy {n}" for n in range(100)] + [None, "", "short"]
    labels = [
        (n, int(any(word in (text or "") for word in TOXIC_WORDS)))
        for n, text in enumerate(texts)
    ]
    labels += [(None, 1), (1, None), (5, 0), (5, 1), (10**9, 1)]
    return with_conflicting_columns(documents(spark, numbered(texts))), create_df(
        spark, labels, LABELS_SCHEMA
    )


def test_finds_all_toxic_passages_in_long_text_and_does_not_flag_clean_texts(
    spark, training
):
    passage = "ZXQY, you w.q.z.k! jxpv kqyw"
    toxic_texts = [
        f"{prose(1_001, 50)} {passage} {LONG_TEXT} {passage}",
        f"{prose(1_002, 30)} zxqy",
    ]
    clean_texts = [*EDGE_CASE_TEXTS, "my puppy and your puppy", prose(1_003)]
    docs = with_conflicting_columns(
        documents(
            spark, numbered(toxic_texts + clean_texts) + [(None, None, None, None)]
        ),
        "score",
    )
    scored_df = score_toxicity(docs, fit_toxicity(*training))
    rows_by_id = collect_by_id(scored_df)
    assert {doc_id for doc_id, row in rows_by_id.items() if row.score >= 0.5} == {0, 1}
    assert [passage[:2] for passage in rows_by_id[0].passages] == [
        (50, 55),
        (120_055, 120_060),
    ]
    assert 0 < rows_by_id[None].score == rows_by_id[3].score < 0.1
    assert_conflicting_columns_unchanged(scored_df)


def test_log_odds_and_scores_match_reference(spark):
    rng = random.Random(3)
    texts = [
        " ".join(
            [prose(n, 20), *rng.sample(TOXIC_WORDS, 2 * (n % 4 == 0) + (n % 50 == 1))]
        )
        for n in range(200)
    ]
    labels = create_df(
        spark, [(n, int(n % 4 == 0)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity(with_invalid_utf8(documents(spark, numbered(texts))), labels)

    doc_freqs = Counter(
        (word, n % 4 == 0) for n, text in enumerate(texts) for word in set(text.split())
    )
    toxic_prior = (
        sum(count for (_, toxic), count in doc_freqs.items() if toxic) + 1
    ) / (doc_freqs.total() + 2)
    log_odds = {}
    for word in {word for word, toxic in doc_freqs if toxic}:
        observed, priors = np.array(
            [doc_freqs[word, True], doc_freqs[word, False]]
        ), np.array([toxic_prior, 1 - toxic_prior])
        g_statistic = 2 * sum(
            n * np.log(n / expected)
            for n, expected in zip(observed, observed.sum() * priors)
            if n
        )
        if (
            g_statistic >= 9
            and (word_log_odds := np.log(np.divide(*(observed / priors + 4)))) >= 1
        ):
            log_odds[word] = word_log_odds
    assert log_odds.keys() >= set(TOXIC_WORDS)
    lexicon = dict(zip(model.lexicon.tokens.to_pylist(), model.lexicon.log_odds))
    assert {word: value for word, value in lexicon.items() if value} == pytest.approx(
        log_odds
    )

    test_texts = [
        "zxqy",
        "a wqzk b c jxpv d",
        "kqyw " + "word " * 90 + "zxqy zxqy",
        "nothing here",
    ]
    scored_df = score_toxicity(
        with_invalid_utf8(documents(spark, numbered(test_texts) * 2)),
        model,
        significance=1,
    )
    for doc_id, score, passages in collect_sorted_rows(
        scored_df, "doc_id", "score", "passages"
    ):
        scores = [
            log_odds.get(word, 0) - 0.05
            for word in [*test_texts[doc_id].split(), "broken"]
        ]
        segments = reference_segments(scores)
        assert [passage[:3] for passage in passages] == list(
            map(pytest.approx, segments)
        )
        evidence = model.law.evidence([segment[2] for segment in segments], len(scores))
        assert score == pytest.approx(
            1 / (1 + np.exp(-model.intercept - model.slope * evidence))
        )
    assert scored_df.count() == 2 * len(test_texts)


def test_enforces_lexicon_size_and_example_limits(training):
    with pytest.raises(ValueError, match="lexicon takes"):
        fit_toxicity(*training, ToxicitySettings(max_lexicon_bytes=100))
    assert (
        len(fit_toxicity(*training, ToxicitySettings(max_examples=3)).lexicon.tokens)
        == 0
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(1, 0), (2, 0)], 0, 0.2), ([(5, 1), (10, 1)], 0.8, 1)],
)
def test_missing_classes_fall_back_to_prior(spark, training, labels, low, high):
    model = fit_toxicity(training[0], create_df(spark, labels, LABELS_SCHEMA))
    assert low <= score_toxicity(training[0], model).first().score <= high
