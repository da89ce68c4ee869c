"""Synthetic labelled sentences for training a PII detector when no annotated text is available.

Every value is randomly generated from a format, so no real personal data is used. Formats listed as both PII and
non-PII differ only in their prefix, which trains the trees to use context.
"""

import string
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    replace,
    size,
    split,
    transform,
    xxhash64,
)

from sparkmine.functions.literals import typed_literal
from sparkmine.functions.reuse import with_pushdown_barrier
from sparkmine.llm.pii.candidates import extract_digits, luhn_remainder

# The characters that can replace each placeholder in a format or prefix. A trailing "!" is a Luhn check digit.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.hexdigits[:16],
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}


@dataclass(frozen=True)
class ExampleTemplate:
    """Value ``formats`` and the prefixes (``leads``) that can precede them. ``kind`` is null for non-PII values."""

    kind: str | None
    formats: tuple[str, ...]
    leads: tuple[str, ...]


_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "see ",
    "it was. ",
    "und die ",
    "pour le ",
    "de la ",
    "| ",
    "(",
    "as follows: ",
)
_SUFFIXES = ("", " and so on", ". Then", ", which", ") or", "\nNext", " | ", '"', "!")
_REFERENCE_PREFIXES = (
    "order ",
    "Invoice no. ",
    "tracking: ",
    "serial ",
    "ticket ",
    "Bestellung ",
    "facture ",
    "pedido ",
    "Ref: ",
)
_PHONE_PREFIXES = (
    "Tel. ",
    "call me on ",
    "Phone: ",
    "mobile ",
    "Telefon: ",
    "téléphone : ",
    "móvil ",
    "fax ####### or ",
)
_NUMBER_LIST_PREFIXES = ("years ", "Score: ", "1 2 3 ")
_SECRET_PREFIXES = (
    'token = "',
    "password: ",
    "API_KEY=",
    "Bearer ",
    "secret: '",
    "the key is ",
)

_CARD_FORMATS = (
    "4##############!",
    "5### #### #### ###!",
    "####-####-####-###!",
    "37## ###### ####!",
    "####.####.####.###!",
)
_INVALID_CARD_FORMATS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
)
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0###/#######",
)
_INTERNATIONAL_PHONE_FORMATS = (
    "+1 (###) ###-####",
    "+49 ## #######",
    "+33 # ## ## ## ##",
    "+34 ### ### ###",
    "+44##########",
)
_BARE_NUMBER_FORMATS = (
    "##########",
    "#########",
    "###-####",
    "6## ### ###",
    "########",
)
_DIGEST_FORMATS = ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%")

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        ("~~~~é~@~~~~~.org", "~~ü~.~~~@~~ö~~.de", "~~~~~.##@~~~~#.~~~~~.com"),
        (*_NEUTRAL_PREFIXES, "Contact: "),
    ),
    ExampleTemplate(
        "email",
        ("~~~~~ [at] ~~~~~~ [dot] com", "~~~.~~~~(at)~~~~~.net"),
        (*_NEUTRAL_PREFIXES, "e-mail "),
    ),
    ExampleTemplate(
        "ip",
        ("2001:db8:%%%%::%%%#", "fe80::%%%%:%%%:%%%%", ":".join(["%%%%"] * 8)),
        (*_NEUTRAL_PREFIXES, "client ", "IP "),
    ),
    ExampleTemplate(
        "card",
        _CARD_FORMATS,
        (*_NEUTRAL_PREFIXES, "Visa ", "card number: ", "tarjeta "),
    ),
    ExampleTemplate(
        "card", _INVALID_CARD_FORMATS, (*_NEUTRAL_PREFIXES, "Kreditkarte ", "carte ")
    ),
    ExampleTemplate(
        "card", (*_CARD_FORMATS[1:3], _INVALID_CARD_FORMATS[1]), ("+", "or +")
    ),
    ExampleTemplate("phone", _PHONE_FORMATS, _NEUTRAL_PREFIXES + _PHONE_PREFIXES),
    ExampleTemplate(
        "phone", _INTERNATIONAL_PHONE_FORMATS, _NEUTRAL_PREFIXES + _PHONE_PREFIXES
    ),
    ExampleTemplate("phone", _BARE_NUMBER_FORMATS, _PHONE_PREFIXES),
    ExampleTemplate("ssn", ("###-##-####",), (*_NEUTRAL_PREFIXES, "SSN ")),
    ExampleTemplate(
        "ssn", ("#########", "### ## ####"), ("SSN: ", "social security number ")
    ),
    ExampleTemplate(
        "iban",
        ("DE## #### #### #### #### ##", "GB##^^^^##############", "ES" + "#" * 22),
        (*_NEUTRAL_PREFIXES, "IBAN: "),
    ),
    ExampleTemplate(
        "secret",
        (*_DIGEST_FORMATS, "#" + "*" * 23, "%" * 16 + "^" * 24),
        _SECRET_PREFIXES,
    ),
    ExampleTemplate(
        "secret",
        ("~~_#" + "*" * 31, "~~~~-#" + "*" * 39, "^^^^^#" + "^" * 14),
        _NEUTRAL_PREFIXES + _SECRET_PREFIXES,
    ),
    ExampleTemplate(
        None, _INVALID_CARD_FORMATS + _CARD_FORMATS[:1], _REFERENCE_PREFIXES
    ),
    ExampleTemplate(
        None,
        (*_PHONE_FORMATS[1:], "###-##-####", "~~##" + "^" * 18),
        _REFERENCE_PREFIXES,
    ),
    ExampleTemplate(
        None, _BARE_NUMBER_FORMATS, _NEUTRAL_PREFIXES + _REFERENCE_PREFIXES
    ),
    ExampleTemplate(
        None,
        ("1############", "978##########", "#" * 18, "978-#-####-####-#"),
        (*_NEUTRAL_PREFIXES, "ISBN ", "timestamp "),
    ),
    ExampleTemplate(
        None,
        ("20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##", "##-###", "######"),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        None,
        ("##.##", "#.########", "0.################", "# ### ###", "##.###.###.###"),
        (*_NEUTRAL_PREFIXES, "$", "€ "),
    ),
    ExampleTemplate(
        None,
        ("1##.##.2#.##", "##.1##.1##.1##", "#.##.####", "## ## ##"),
        (*_NEUTRAL_PREFIXES, "version "),
    ),
    ExampleTemplate(
        None,
        ("201# 201# 202# 202#", "19##-19##-20##-20##", "19## 19## 20##", "20##/20##"),
        _NEUTRAL_PREFIXES + _NUMBER_LIST_PREFIXES,
    ),
    ExampleTemplate(
        None,
        ("1# ## ## ## ##", "4# ## ## ##", "7 ## ## ### ###", "9# ### ## ###"),
        _NEUTRAL_PREFIXES + _NUMBER_LIST_PREFIXES,
    ),
    ExampleTemplate(
        None,
        ("#######.#######", "######", "####-####", "0##-#####"),
        ("doi:10.####/", "10.####/", "v#.#.", "p#-"),
    ),
    ExampleTemplate(
        None, ("1#:3#:0#", "#:##:##", "~~~~~@#.#.##", "~~~~@#.##"), _NEUTRAL_PREFIXES
    ),
    ExampleTemplate(
        None,
        _DIGEST_FORMATS,
        (*_NEUTRAL_PREFIXES, "commit ", "sha256: ", 'uuid = "', "checksum="),
    ),
    ExampleTemplate(
        None,
        (
            "~~~/~~~~~/20##/~~~~~~-~~~~",
            "~~~~~~_~~~~~~~_~~~~~~_v#",
            "~~~~~~~~~~~~~~~~~~~~~##",
        ),
        _NEUTRAL_PREFIXES,
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 5_000, seed: int = 42
) -> DataFrame:
    """Generate sentences as ``text``, each labelled with its PII ``spans`` (``kind``, ``start``, ``end``)."""

    def random_choice(options: Column, *salts: Column | str) -> Column:
        row_hash = xxhash64(lit(seed), "id", *map(lit, salts))
        return options[pmod(row_hash, size(options)).cast("int")]

    templates = typed_literal(
        list(map(asdict, EXAMPLE_TEMPLATES)),
        "array<struct<kind: string, formats: array<string>, leads: array<string>>>",
    )
    alphabets = typed_literal(
        {
            placeholder: list(chars)
            for placeholder, chars in PLACEHOLDER_ALPHABETS.items()
        },
        "map<string, array<string>>",
    )

    def render_template(field: str) -> Column:
        chars = split(random_choice(col("recipe")[field], field), "")
        return array_join(
            transform(
                chars,
                lambda char, i: coalesce(
                    random_choice(alphabets[char], field, i), char
                ),
            ),
            "",
        )

    check_digit = pmod(
        -luhn_remainder(concat(extract_digits(col("drawn")), lit("0"))), lit(10)
    )
    span_expr = "struct(recipe.kind, length(lead) AS start, length(lead) + length(value) AS end)"
    return (
        spark.range(count)
        .withColumn("recipe", with_pushdown_barrier(random_choice(templates, "recipe")))
        .withColumn("drawn", with_pushdown_barrier(render_template("formats")))
        .withColumn("lead", with_pushdown_barrier(render_template("leads")))
        .withColumn("value", replace("drawn", lit("!"), check_digit.cast("string")))
        .select(
            concat(
                "lead", "value", random_choice(lit(list(_SUFFIXES)), "ending")
            ).alias("text"),
            expr(f"filter(array({span_expr}), span -> span.kind IS NOT NULL) AS spans"),
        )
    )
