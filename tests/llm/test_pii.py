"""Tests for PII detection: rule-based spans against reference regexes, model spans on held-out text, and redaction.

All addresses, numbers and credentials in this file are fictitious.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from sparkmine.llm import queries
from sparkmine.llm.pii import candidates
from sparkmine.llm.pii.candidates import PII_TYPES
from sparkmine.llm.pii.detector import detect_pii, fit_detector, redact
from sparkmine.llm.pii.examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generated,
    numbered,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan, collect_sorted_rows


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum([*digits[::2], *(sum(divmod(2 * d, 10)) for d in digits[1::2])]) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts):
    return [
        text
        for _, text in collect_sorted_rows(
            redact(documents(spark, numbered(texts)), detector), "doc_id", "text"
        )
    ]


def test_generated_documents_match_reference_spans(spark):
    rows_by_id = collect_by_id(queries.personal_data(spark, data_dir("sf0.01")))
    for doc in generated("documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        labels = ["{}:{}:{}".format(*span) for span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert all(
            row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_RULES
        )
        for pii_type, pattern in (
            ("card", r"\b\d{16}\b"),
            ("secret", r'(?i)(?<=token = ")\w{40}'),
        ):
            labels += [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, doc["text"])
            ]
        sort_keys = {
            label: (int(label.split(":")[1]), PII_TYPES.index(label.split(":")[0]))
            for label in labels
        }
        assert row.spans == ",".join(sorted(sort_keys, key=sort_keys.get))


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(7)
    fragments = [
        *"@.-+ ()_%\n\x01é😀",
        "a",
        "x.y",
        "0",
        "25",
        "255",
        "256",
        "007",
        "1.2",
        ".3.4",
    ]
    fragments += ["4111 1111 ", "4111111111111111"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1_500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 40 + ".1.1.1",
        "+1 (555) 010-0000 1.2.3.4",
        None,
    ]
    rows_by_id = collect_by_id(detect_pii(documents(spark, numbered(texts)), detector))
    assert {
        pii_type for text in texts for pii_type, *_ in reference_spans(text)
    } == REFERENCE_RULES.keys()
    for doc_id, text in enumerate(texts):
        assert sorted(
            span[:3] for span in rows_by_id[doc_id].spans if span.certain
        ) == sorted(reference_spans(text)), text


def test_precision_and_recall_on_held_out_examples(spark, detector):
    holdout_df = generate_synthetic_examples(spark, 2_000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(holdout_df, detector).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.truth}
    detected = {
        (i, *span[:3]): span.certain for i, row in enumerate(rows) for span in row.spans
    }
    model_spans = {
        span for span, is_rule_based in detected.items() if not is_rule_based
    }
    assert len(expected & detected.keys()) / len(expected) > 0.97
    assert len(model_spans & expected) / len(model_spans) > 0.97
    assert len(model_spans) > len(expected) / 2


def test_detection_uses_format_and_context(spark, detector):
    cases = {
        "Please call me on 5550100199 tonight.": "Please call me on [PHONE] tonight.",
        "Call 5550100199, 5550100198 or 5550100197.": "Call [PHONE], [PHONE] or [PHONE].",
        "host dead:beef::cafe is up": "host [IP] is up",
        "Reach us at (555) 010-0199 or +1 (555) 010-0198.": "Reach us at [PHONE] or [PHONE].",
        "She paid with 1234 5678 9012 3456 online.": "She paid with [CARD] online.",
        "Write to jane [at] example [dot] org or josé@example.org!": "Write to [EMAIL] or [EMAIL]!",
        "SSN 000-12-3456, IBAN: DE00 1234 5678 9012 3456 78.": "SSN [SSN], IBAN: [IBAN].",
        "The client 2001:db8:85a3::7334 and 192.0.2.1": "The client [IP] and [IP]",
        'token = "0123abcd4567ef890123abcd4567ef8901234567"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "Your order 5550100199 has shipped, tracking: 1234567890123456.",
        "On 2024-03-17 at 12:30:05 it cost $1234.56, up 3.5% since 1990-2020.",
        "Fixed in commit 0123abcd4567ef890123abcd4567ef8901234567, version 2.10.1.",
        "Results: 2019 2020 2021 2022",
        "The scores were 10 20 30 40 50 as in doi:10.1145/3292500.3330701.",
        "Call us about your order 5550100199.",
        "ISBN 9780000000002 has 1 250 000 readers.",
    ]
    assert redact_texts(spark, detector, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


# Written by hand, independently of the templates used to train the detector. Braces mark the PII spans.
HANDWRITTEN_SAMPLES = """
If the boiler fails, phone the caretaker ({020 7946 0958}) before anyone else.
My grandmother still answers on {555-010-4477}, mostly after lunch.
Rückfragen bitte per Handy an {0171 5550123}.
Vous pouvez joindre Camille au {01 99 00 12 34} jusqu'à midi.
WhatsApp is easiest: {07700900123}.
Front desk {(555) 010-3321}; night porter {(555) 010-3322}.
The kiosk rejected my Mastercard {5555 5555 5555 4440} twice.
Refund sent to {4000-0012-3456-7890} on Tuesday.
Applicant's social security no. is {000-45-6789}, per the form.
Please wire the deposit to {FR76 3000 6000 0112 3456 7890 189} by Friday.
Konto: {NL00ABNA0417164300}
Drop a line to {m.okafor (at) example (dot) net} if you are stuck.
Her new address is {zoë.müller@example.de}, apparently.
The laptop got {2001:db8::8a2e:370:7334} from the router.
export DEPLOY_TOKEN={xk_9fQ2mVb7Lp0Zr4Tn8Wc1Yd6Hs3Ja5Ue}
Authorization: Bearer {7hG2kLm9Qw4Rt6Yp1Zx8Cv3Bn5Md0Fs}
The festival ran in 1998 2002 2006 2010 and then folded.
Lottery draw: 12 19 23 38 44, bonus ball 7.
The city grew from 482 000 to 1 204 500 inhabitants.
See Smith et al., 10.1038/s41586-020-2649-2, for the method.
Parcel 00340434161094 left the depot at 06:42:10.
Kernel 5.15.0-1034 fixed it on 2023-11-04.
Pi begins 3.14159265358979 and never ends.
We shipped 1048576 rows in 86400 seconds.
The md5 of the archive is 9e107d9d372bb6826bd81d3542a419d6.
Quote invoice 2024-001873 in all letters.
The war of 1914-1918 is covered on pages 220-247.
Photos are in archive/holidays/2019/lisbon-day-two on the share.
Use std::vector or install left-pad@1.3.0 instead.
The summit lies at 46.558056, 7.835278.
""".strip().splitlines()


def test_precision_and_recall_on_handwritten_sentences(spark, detector):
    texts = [re.sub("[{}]", "", line) for line in HANDWRITTEN_SAMPLES]
    expected = {
        (i, value)
        for i, line in enumerate(HANDWRITTEN_SAMPLES)
        for value in re.findall("{(.*?)}", line)
    }
    rows = detect_pii(documents(spark, numbered(texts)), detector).collect()
    detected = {
        (row.doc_id, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
    }
    assert len(expected & detected) >= 0.85 * max(len(expected), len(detected)), (
        expected - detected,
        detected - expected,
    )


def test_candidates_have_full_context_and_are_not_dropped_by_prefilter(
    spark, monkeypatch
):
    rng = random.Random(8)
    fragments = [*" :.,é", "::", "dead", "a", "[AT]", "(dot)", "x" * 70] * 4 + [
        "@",
        "5550100",
        "DE00",
    ]
    docs = documents(
        spark,
        numbered(
            ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
        ),
    )
    docs = docs.union(documents(spark, numbered(["::a " * 40], 600), 1))
    prefiltered_rows = collect_sorted_rows(
        docs.select("doc_id", "text", candidates.candidates(col("text")))
    )
    monkeypatch.setattr(candidates, "_ANY_TRIGGER", "")
    assert (
        collect_sorted_rows(
            docs.select("doc_id", "text", candidates.candidates(col("text")))
        )
        == prefiltered_rows
    )
    model_candidates = [
        (text, span)
        for _, text, spans in prefiltered_rows
        for span in spans
        if not span.certain
    ]
    width = candidates.CONTEXT_CHARS
    assert len(model_candidates) > 100
    assert all(
        (s.before, s.after) == (text[: s.start][-width:], text[s.end :][:width])
        for text, s in model_candidates
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, detector):
    cases = {
        "\ufeff😀 a@example.org\ufeff é\x01 b@example.org": "\ufeff😀 [EMAIL]\ufeff é\x01 [EMAIL]",
        "root@192.0.2.1 +4111 1111 1111 1111": "[EMAIL] +[CARD]",
        "a@example.org " * 20_000: "[EMAIL] " * 20_000,
    }
    unchanged = [*EDGE_CASE_TEXTS, "1 " * 100_000, "a." * 100_000 + "@", "@" * 100_000]
    assert redact_texts(spark, detector, [*cases, *unchanged]) == [
        *cases.values(),
        *unchanged,
    ]


def test_long_regex_matches_do_not_overflow_stack(spark, detector):
    texts = [
        "1" * 200_000,
        "+" + "1-" * 100_000,
        "a@" + "b." * 100_000 + "c",
        "a:1" * 50_000,
    ]
    rows_by_id = collect_by_id(detect_pii(documents(spark, numbered(texts)), detector))
    rule_based_spans = [
        [span[:3] for span in rows_by_id[i].spans if span.certain] for i in range(4)
    ]
    assert rule_based_spans == [[], [], [("email", 0, 200_003)], []]


def test_redaction_runs_per_row_without_shuffle_or_python_udfs(spark, detector):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a@example.org", None, None)] * 2), "spans"
    )
    assert (
        collect_sorted_rows(redact(docs, detector), "doc_id", "text")
        == [(None, "[EMAIL]")] * 2
    )
    assert_conflicting_columns_unchanged(redact(docs, detector), "spans")
    plan = get_physical_plan(
        redact(queries.read_documents(spark, data_dir("sf0.001")), detector)
    )
    assert_no_python_udfs(plan)
    assert "Exchange" not in plan


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no candidate"):
        fit_detector(generate_synthetic_examples(spark, 0))
