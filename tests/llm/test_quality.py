"""Tests for quality rules: counts against brute force, sketches against exact quantiles, filtering against labels."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from sparkmine.llm import quantile_sketch, queries
from sparkmine.llm.quality import (
    QUALITY_SIGNALS,
    QualityRules,
    assess_quality,
    drop_low_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    documents,
    generated,
    numbered,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir, create_df, collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_generated_documents_match_reference_counts_and_labels(spark):
    rows_by_id = collect_by_id(queries.quality_rules(spark, data_dir("sf0.01")))
    expected = {
        doc["doc_id"]: reference_counts(doc["text"]) for doc in generated("documents")
    }
    assert {
        doc_id: tuple(row[name] for name in BASE_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == expected
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]]) for label in generated("labels")
    ]
    for quality, min_rate, max_rate in ((1, 0.99, 1), (0, 0, 0.1)):
        assert (
            min_rate
            <= np.mean(
                [
                    row.kept
                    for label, row in labeled_rows
                    if label == quality and not row.base_failed
                ]
            )
            <= max_rate
        )


def exact_quartiles(values: pd.Series, assessed_pdf: pd.DataFrame) -> np.ndarray:
    """Return the lower and upper quartiles of each document's (lang, source) group.

    Each group's values are pooled with a prior from its language, which in turn uses a corpus-wide prior.
    """

    def quantiles(samples, prior, probabilities=(np.arange(48) + 0.5) / 48):
        return np.quantile(
            np.append(samples, prior), probabilities, method="inverted_cdf"
        )

    lang_priors = {
        lang: quantiles(samples, quantiles(values, []))
        for lang, samples in values.groupby(assessed_pdf.lang)
    }
    groups = values.groupby([assessed_pdf.lang, assessed_pdf.source])
    group_quartiles = {
        group: quantiles(samples, lang_priors[group[0]], [0.25, 0.75])
        for group, samples in groups
    }
    return np.array(
        [
            group_quartiles[group]
            for group in zip(assessed_pdf.lang, assessed_pdf.source)
        ]
    ).T


@pytest.mark.parametrize("width", [4.0, 1.0])
def test_filter_decisions_match_exact_quantiles(spark, width):
    docs = queries.read_documents(spark, data_dir("sf0.01"))
    assessed_pdf = (
        assess_quality(docs, QualityRules(fence_width=width))
        .where("NOT base_failed")
        .toPandas()
    )
    assessed_pdf = assessed_pdf.merge(pd.DataFrame(generated("documents")))
    must_keep = np.ones(len(assessed_pdf), bool)
    must_reject = np.zeros(len(assessed_pdf), bool)
    for signal in QUALITY_SIGNALS.values():
        ratios = assessed_pdf[signal.part] / assessed_pdf[signal.whole]
        denominators = assessed_pdf[signal.whole]
        sqrt_ratios, (lower, upper) = np.sqrt(ratios.to_numpy()), np.sqrt(
            exact_quartiles(ratios, assessed_pdf)
        )
        noise = 0.6745 / np.sqrt(
            np.minimum(
                denominators.to_numpy(), exact_quartiles(denominators, assessed_pdf)[1]
            )
        )
        excess = (
            np.maximum(sqrt_ratios - upper, lower - sqrt_ratios)
            if signal.two_sided
            else sqrt_ratios - upper
        )
        outlier_margin = excess - width * np.hypot(upper - lower, noise)
        sketch_error = (
            quantile_sketch.RELATIVE_ERROR
            / 2
            * (upper + width * (upper + lower + noise))
        )
        must_keep &= outlier_margin < -sketch_error
        must_reject |= outlier_margin > sketch_error
    assert (
        assessed_pdf.kept[must_keep].all() and not assessed_pdf.kept[must_reject].any()
    )
    assert must_reject.sum() > 30 and np.mean(must_keep | must_reject) > 0.85


def test_keeps_value_equal_to_outlier_threshold(spark):
    rules = QualityRules(
        fence_width=0, signals={"symbols": QUALITY_SIGNALS["symbols"]}, group_by=()
    )
    docs = documents(spark, numbered([*map(prose, range(9)), f"{prose(9)} #"]))
    assert collect_sorted_rows(
        assess_quality(docs, rules).where("NOT kept"), "doc_id"
    ) == [(9,)]


def test_handles_edge_case_texts_and_boundary_values(spark):
    passage = prose(1, 15)
    boundary_texts = [
        prose(2, 19),
        prose(2, 20),
        *(f"{passage} {prose(3, n)} {passage}" for n in (69, 70)),
    ]
    rows = numbered([*boundary_texts, *EDGE_CASE_TEXTS]) * 2 + [
        (None, "#*$%&|<>", None, None)
    ]
    result_df = assess_quality(
        with_conflicting_columns(documents(spark, rows), "n_words")
    )
    assert Counter(collect_sorted_rows(result_df, "doc_id", *BASE_COLUMNS)) == Counter(
        (r[0], *reference_counts(r[1])) for r in rows
    )
    assert [
        row[0]
        for row in collect_sorted_rows(result_df.where("kept").distinct(), "doc_id")
    ] == [1, 3, len(rows) // 2 - 1]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_thresholds_adapt_per_source_and_small_groups_use_language_prior(spark):
    def make_table_text(seed):
        return prose(seed).replace(" ", "| ")

    rows = [(n, prose(n), "en", "news") for n in range(300)] + [
        (n, make_table_text(n), "en", None) for n in range(300, 360)
    ]
    rows += [(n, make_table_text(n), None, f"site{n}") for n in range(400, 460)]
    # Tables make up a sixth of the English documents but over a quarter of the corpus, the prior for the few German ones.
    rows += [
        (901, make_table_text(901), "en", "news"),
        (902, make_table_text(902), "en", "blog"),
        (903, make_table_text(903), "de", "news"),
    ]
    rows += [
        (904, prose(904).upper(), "en", "news"),
        (905, prose(905), "de", "blog"),
        (906, None, "en", "news"),
    ]
    rows += [
        (
            907,
            " ".join(word for word in split_words(prose(907)) for _ in range(3)),
            "en",
            "news",
        )
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert {row[0] for row in rows} - collect_by_id(filtered_df).keys() == {
        901,
        902,
        904,
        906,
        907,
    }
    assert_conflicting_columns_unchanged(filtered_df, "kept")
    rejected_df = assess_quality(docs).where("NOT kept AND doc_id > 901")
    expected_outliers = {
        902: ["symbols"],
        904: ["capital_words"],
        906: [],
        907: ["echo_words"],
    }
    assert (
        dict(collect_sorted_rows(rejected_df, "doc_id", "outliers"))
        == expected_outliers
    )


def test_merged_sketches_match_single_sketch_and_exact_quantiles(spark):
    values = np.append(np.random.default_rng(6).lognormal(0, 3, 4_000), np.zeros(1_000))
    df = create_df(
        spark,
        [(0, i % 7, value) for i, value in enumerate([*values, None])],
        "whole int, part int, v double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["whole", "part"], col("v")), ["whole"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantile_sketch.sketch(df, ["whole"], col("v"))
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["whole"], probabilities
    ).first()
    assert estimates["count"] == len(values)
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            np.quantile(values, probability, method="inverted_cdf"), rel=0.0101
        )
