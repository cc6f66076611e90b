"""Text matching, cleaning and formatting."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def non_empty(text: ColumnOrName) -> Column:
    """Return a filter condition that matches text that is neither null nor ``''``."""
    return as_column(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    return F.when(non_empty(text), as_column(text))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def contains_whole_word(text: ColumnOrName, word: ColumnOrName) -> Column:
    """Check whether ``word`` occurs literally in ``text`` with no adjacent letter or digit."""
    escaped_word = F.regexp_replace(word, r"\p{Punct}", r"\\$0")
    pattern = f"(?:\\A|[^{LETTER_OR_DIGIT}])%s(?!{LETTER_OR_DIGIT})"
    return F.rlike(text, F.format_string(pattern, escaped_word))


def upper_words(text: ColumnOrName) -> Column:
    """Split ``text`` into uppercase alphanumeric tokens, preserving accents."""
    return F.regexp_extract_all(F.upper(text), F.lit(f"{LETTER_OR_DIGIT}+"), 0)


def lower_words(text: ColumnOrName, min_letters: int = 1) -> Column:
    """Return the distinct lowercased alphabetic tokens with at least ``min_letters`` letters."""
    tokens = F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{{min_letters},}}"), 0
    )
    return F.array_distinct(tokens)


def form_encode(text: ColumnOrName) -> Column:
    """URL-encode a query parameter per RFC 3986; Java's encoder differs on ``*`` and ``~``."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def fill_template(template: str, fields: Mapping[str, ColumnOrName]) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with its field; nulls become ``''``."""
    parts = []
    for literal, name, format_spec, conversion in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in fields or format_spec or conversion:
            raise ValueError(
                f"Cannot fill {name!r}: use one of {sorted(fields)}, with no format"
            )
        parts.append(as_column(fields[name]).cast("string"))
    return F.concat_ws("", *parts)
