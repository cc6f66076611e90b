"""Single-pass multi-keyword matching in the JVM.

The keywords are merged into a trie, which is compiled to a regular expression. At each position in
the text, the search follows a single path whose length does not grow with the number of keywords.
"""

import json
import operator
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbyledger.functions import ColumnOrName
from lobbyledger.functions.text import null_to_empty

# Maximum word length in a trie. Limits the nesting of the regex, which Java parses recursively.
MAX_TREE_DEPTH = 64
# Up to this many keywords, a substring search for each is faster than the regex.
_SMALL_KEYWORD_LIMIT = 32
# Java tries alternatives sequentially, so larger sets are bisected with a one-character lookahead.
_MAX_ALTERNATIVES = 4


def _escape_literal(text: str) -> str:
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text
    )


def _build_alternation(branches: Sequence[tuple[str, str]]) -> str:
    """Build a regex alternation from ``(first_char, pattern)`` pairs sorted by first character."""
    if len(branches) <= _MAX_ALTERNATIVES:
        return "|".join(pattern for _, pattern in branches)
    halves = branches[: len(branches) // 2], branches[len(branches) // 2 :]
    char_ranges = [
        f"[{_escape_literal(half[0][0])}-{_escape_literal(half[-1][0])}]"
        for half in halves
    ]
    return "|".join(
        f"(?={char_range})(?:{_build_alternation(half)})"
        for char_range, half in zip(char_ranges, halves)
    )


def _build_subtree_pattern(words: Sequence[str]) -> str:
    prefix = commonprefix(words)
    if len(words) == 1:
        return _escape_literal(prefix)
    suffixes = [word[len(prefix) :] for word in words if word != prefix]
    by_first_char = groupby(suffixes, operator.itemgetter(0))
    branches = [
        (char, _build_subtree_pattern(list(group))) for char, group in by_first_char
    ]
    return f"{_escape_literal(prefix)}(?:{_build_alternation(branches)}{'|' if words[0] == prefix else ''})"


def build_trie_pattern(words: Collection[str]) -> str:
    """Build a Java regex that matches the longest of the literal ``words`` at a position."""
    return _build_subtree_pattern(sorted(set(words))) if words else "(?!)"


def longest_matches(text: ColumnOrName, words: Collection[str]) -> Column:
    """Return the longest matching word at each position, deduplicated. Matches may overlap.

    The other ``words`` that occur in the text are exactly those that are prefixes of these matches.
    """
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?=({build_trie_pattern(words)}))"), 1)
    )


def contains_any_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether ``text`` contains any keyword as a case-insensitive substring; never null."""
    lowered = {keyword.lower() for keyword in keywords if keyword}

    def contains_keyword(candidate: Column) -> Column:
        if len(lowered) <= _SMALL_KEYWORD_LIMIT:
            # A keyword that contains another keyword is redundant.
            minimal_keywords = sorted(
                k for k in lowered if not any(other in k for other in lowered - {k})
            )
            return reduce(
                operator.or_, map(candidate.contains, minimal_keywords), F.lit(False)
            )
        long_keywords = {
            keyword for keyword in lowered if len(keyword) > MAX_TREE_DEPTH
        }
        long_keywords_col = F.from_json(
            F.lit(json.dumps(sorted(long_keywords))), "array<string>"
        )
        matches_trie = candidate.rlike(build_trie_pattern(lowered - long_keywords))
        return matches_trie | F.exists(
            long_keywords_col, lambda keyword: candidate.contains(keyword)
        )

    # Wrap in a single-element array to lowercase the text once instead of once per keyword.
    return F.exists(F.array(F.lower(null_to_empty(text))), contains_keyword)
