"""Candidate PII span generation and feature extraction.

Strict generators accept a match only if it passes validation, and mark the span as certain. Loose generators optimize
for recall: their matches can overlap and include dates, order numbers and checksums. All patterns run in linear time,
and their unbounded groups are possessive, so no input can cause a stack overflow in Java's regex engine.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    flatten,
    forall,
    greatest,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from sparkmine.functions.reuse import bind
from sparkmine.llm.pii.arrays import prefix_scan

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 64
KEYWORD_WINDOW_WORDS = 5

# Context keywords for each PII type, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|client|address|adresse|server",
    "card": "card|visa|mastercard|amex|credit|debit|kreditkarte|karte|carte|tarjeta",
    "phone": "tel|phone|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|tél|téléphone|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|secret|password|passwd|key|bearer|credentials?|passwort|mot de passe|contraseña",
}
# Keywords that indicate a non-personal number or identifier.
NON_PII_KEYWORDS = (
    "order|invoice|tracking|parcel|isbn|ean|sku|part|serial|ticket|ref|version|build|commit|sha1?|sha256|md5|checksum|"
    "uuid|timestamp|date|pages|total|doi|scores?|results?|years?|bestellung|rechnung|commande|facture|pedido|factura"
)

# Prefilter: every generator requires one of these, so other texts are skipped after a single scan.
_ANY_TRIGGER = r"[0-9@]|[\[(](?i:at)[\])]|:\p{XDigit}{0,4}+:"
# Match delimiter. Existing occurrences in the text are replaced with another character that no pattern matches.
_MARK, _STAND_IN = "\x01", "\x02"
# A scored match has at least three characters, so this many matches and gaps cover the context window.
_CONTEXT_PIECES = 2 * (CONTEXT_CHARS // 3 + 1)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of a pattern. Strict if ``is_valid`` is set."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 if the last digit is a valid check digit."""
    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    digits = extract_digits(value)
    return when(length(digits).between(14, 19), luhn_remainder(digits) == 0).otherwise(
        False
    )


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?[\[(](?i:at)[\])] ?)"
        r"[\p{L}0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\p{L}0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?!\w)"
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\w\d)(?:\d{12,18}|\d{3}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\)[ .-]?)?"
        r"(?:\d{1,5}([ ./-])\d{2,8}(?:\1\d{2,5}){0,3}|\d{6,12})(?!\w)",
    ),
    CandidateGenerator("ssn", r"\d(?<![\w-]\d)\d\d([ -]?)\d\d\1\d{4}(?!-?\w)"),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{0,2}\d)?(?!\w)",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+\d[\w+/-]*+=*+"
    ),
)


def candidates(text: Column) -> Column:
    """Return an array of all candidate spans in a non-null text.

    Each candidate has a ``kind``, a ``start`` and exclusive ``end`` offset in code points, the matched ``value``, the
    context ``before`` and ``after`` it, and a ``certain`` flag.
    """

    def generate_candidates(sanitized_text: Column) -> Column:
        split_texts = array(
            *(
                split(
                    regexp_replace(sanitized_text, g.pattern, f"{_MARK}$0{_MARK}"),
                    _MARK,
                )
                for g in CANDIDATE_GENERATORS
            )
        )
        return bind(transform(split_texts, _locate_matches), validate_and_concat)

    def validate_and_concat(matches: Column) -> Column:
        return concat(
            *(
                _validate_matches(generator, matches[i])
                for i, generator in enumerate(CANDIDATE_GENERATORS)
            )
        )

    prefiltered = F.filter(array(text), lambda x: x.rlike(_ANY_TRIGGER))
    sanitized = transform(prefiltered, lambda x: replace(x, lit(_MARK), lit(_STAND_IN)))
    return flatten(transform(sanitized, generate_candidates))


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def has_preceding_keyword(keywords: str, competing_keywords: str) -> Column:
        """Check for a keyword in the last few words, ignoring numbers, with no competing keyword after it."""
        keyword, competing = (
            rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})"
            for words in (keywords, competing_keywords)
        )
        return before.rlike(
            rf"(?iu){keyword}\P{{L}}*+(?:(?!{competing})\p{{L}}++\P{{L}}*+){{0,{KEYWORD_WINDOW_WORDS}}}+\z"
        )

    def apply_to_kind_keywords(feature_fn: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(kind == name, feature_fn(CONTEXT_KEYWORDS[name]))
                for name in PII_TYPES
            )
        )

    format_features = [
        *(kind == name for name in PII_TYPES),
        length(value),
        length(extract_digits(value)),
        count_matches("[A-Z]") / length(value),
        count_matches(r"\d[A-Za-z]|[A-Za-z]\d|[a-z][A-Z]") / length(value),
        *map(count_matches, (" ", "-", r"\.", "[/_]", ":", r"\(")),
        when(kind == "card", luhn_remainder(extract_digits(value)) == 0).otherwise(
            False
        ),
        value.startswith("+"),
        value.startswith("0"),
        value.rlike(r"^\p{XDigit}++$"),
        value.rlike(r"::|\p{XDigit}{4}:"),
        value.rlike(r"\p{L}{2}$"),
        value.rlike(
            r"^(?:(?:19|20)\d\d\D[01]\d\D[0-3]\d|[0-3]?\d\D[0-3]\d\D(?:19|20)?\d\d)$"
        ),
        value.rlike(r"^\d{1,3}(?:[ .]\d{3})++$"),
        value.rlike(r"^(?:(?:1[5-9]|20)\d\d(?:\D|$))++$"),
    ]
    context_features = [
        apply_to_kind_keywords(
            lambda keywords: has_preceding_keyword(keywords, NON_PII_KEYWORDS)
        ),
        apply_to_kind_keywords(
            lambda keywords: has_preceding_keyword(NON_PII_KEYWORDS, keywords)
        ),
        before.rlike(r"""[=:] ?["']$"""),
        before.rlike(r"(?:(?<![#$])[#$€£] ?|\d[.,:/-])$"),
        after.rlike(r"^(?:[.,:/-]\d| ?(?:€|(?:EUR|USD|km|kg|bytes)\b))"),
    ]
    return array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _locate_matches(pieces: Column) -> Column:
    """Build match structs from a text split into alternating gaps and matches, using cumulative lengths as offsets."""
    match_indices = F.filter(sequence(lit(0), size(pieces) - 1), lambda i: i % 2 == 1)

    def extract_context(
        truncate: Callable[[Column, Column], Column], start: Column, stop: Column
    ) -> Column:
        width = lit(CONTEXT_CHARS)
        context_pieces = transform(
            F.slice(pieces, start + 1, stop - start),
            lambda piece: truncate(piece, width),
        )
        return truncate(array_join(context_pieces, ""), width)

    def build_match(end_offsets: Column, index: Column) -> Column:
        return struct(
            end_offsets[index - 1].alias("start"),
            end_offsets[index].alias("end"),
            pieces[index].alias("value"),
            extract_context(
                right, greatest(index - _CONTEXT_PIECES, lit(0)), index
            ).alias("before"),
            extract_context(left, index + 1, index + 1 + _CONTEXT_PIECES).alias(
                "after"
            ),
        )

    end_offsets = bind(
        transform(pieces, lambda piece: length(piece)),
        lambda lengths: prefix_scan(lengths, operator.add),
    )
    return bind(
        end_offsets,
        lambda offsets: transform(match_indices, lambda i: build_match(offsets, i)),
    )


def _validate_matches(generator: CandidateGenerator, matches: Column) -> Column:
    is_strict = generator.is_valid is not None
    if is_strict:
        matches = F.filter(matches, lambda match: generator.is_valid(match["value"]))
    return transform(
        matches,
        lambda match: match.withField("kind", lit(generator.kind)).withField(
            "certain", lit(is_strict)
        ),
    )
