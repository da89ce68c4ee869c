"""Column expressions for tokenizing text and parsing CSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substring,
    when,
)

# Matches a comma and one CSV field, anchored to the end of the previous match. The field is either quoted, with ""
# as an escaped quote, or unquoted. Possessive quantifiers keep matching linear on long fields.
CSV_FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"|(?!")[^,]*+)(?=,|\z)'

# Matches zero or more complete fields followed by a field with an unclosed quote.
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def tokenize(text: Column) -> Column:
    """Split on single spaces, without case folding, stemming or stop word removal.

    Leading and consecutive spaces produce empty tokens, while trailing spaces are ignored. An empty string yields
    one empty token, and a string of only spaces yields no tokens.
    """
    trimmed = rtrim(text)
    only_spaces = (trimmed == "") & (text != "")
    return when(only_spaces, array()).otherwise(split(trimmed, " "))


def raw_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields with their quotes preserved, stopping at the first field with malformed quoting."""
    return regexp_extract_all(concat(lit(","), line), lit(CSV_FIELD_PATTERN), 1)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a CSV line ends inside a quoted field."""
    return line.contains('"') & line.rlike(UNCLOSED_QUOTE_PATTERN)


def is_fully_parsed(raw_fields: Column, line: Column) -> Column:
    """Check whether ``raw_csv_fields`` consumed the entire line, meaning its quoting is valid."""
    return array_join(raw_fields, ",") == line


def unquote(raw_field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by ``raw_csv_fields`` and unescape its doubled quotes."""
    inner = substring(raw_field, lit(2), length(raw_field) - 2)
    return when(
        raw_field.startswith('"'), replace(inner, lit('""'), lit('"'))
    ).otherwise(raw_field)
