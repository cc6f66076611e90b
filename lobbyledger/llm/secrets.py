"""Credential detection and redaction, including secrets inside nested encodings."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lobbyledger.llm.frames import (
    Batches,
    select_id_and_text,
    map_batches,
    text_or_empty,
)
from lobbyledger.llm.unwrapping import Layer, unwrap
from lobbyledger.session import enable_pickle_by_value


class Rule(NamedTuple):
    """A secret detection rule.

    The secret is the pattern's last capture group, or the whole match if there are no groups, and
    must be at least ``min_length`` long. A finding spans only the secret unless ``whole_match`` is
    set, in which case it also includes the name the secret is assigned to.
    """

    kind: str
    pattern: re.Pattern
    min_length: int = 1
    whole_match: bool = False


class Finding(NamedTuple):
    """A secret's code point span in the original text and its ``encodings``, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


# Match assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
DEFAULT_RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        min_length=6,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), min_length=20),
    Rule("hex", re.compile(r"[0-9a-f]{24,}")),
)

_FINDINGS = pa.list_(
    pa.struct(
        zip(
            Finding._fields,
            [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())],
        )
    )
)


def _scan_layer(layer: Layer, rules: Sequence[Rule]) -> Iterator[tuple[int, Finding]]:
    for rule_index, rule in enumerate(rules):
        for match in rule.pattern.finditer(layer.text):
            start, end = match.span(rule.pattern.groups)
            if end - start >= rule.min_length:
                span = match.span() if rule.whole_match else (start, end)
                yield rule_index, Finding(rule.kind, *layer.trace(*span))


def find_secrets(text: str, rules: Sequence[Rule] = DEFAULT_RULES) -> list[Finding]:
    """Return the findings in ``text``, sorted by start offset and then by order in ``rules``.

    Each layer is scanned and its nested layers are decoded until no new ones remain. Identical
    content at the same source span is scanned only once, which prevents cycles. Decoding is
    unbounded, but the traversal is depth-first, so only one window per level is in memory at a time.
    """
    findings: dict[tuple[int, int, int], Finding] = {}
    stack, seen = [iter([Layer(text)])], set()
    while stack:
        if (layer := next(stack[-1], None)) is None:
            stack.pop()
            continue
        start, end, _ = layer.trace(0, len(layer.text))
        layer_key = start, end, xxhash.xxh3_128_intdigest(layer.text.encode())
        if layer_key in seen:
            continue
        seen.add(layer_key)
        for rule_index, finding in _scan_layer(layer, rules):
            findings.setdefault((finding.start, rule_index, finding.end), finding)
        stack.append(unwrap(layer))
    return [findings[key] for key in sorted(findings)]


def _redact_text(text: str, rules: Sequence[Rule], marker: str) -> str | None:
    """Return ``text`` with its secrets replaced by ``marker``, or None if it has no secrets."""
    parts, cursor = [], 0
    for finding in find_secrets(text, rules):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], marker]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:] if parts else None


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Scan the full ``text`` of each document for secrets, without a shuffle.

    Null or empty text has no findings. The output has one row per input row, even for null or
    duplicate ``doc_id`` values, so empty input returns no rows. Findings of different kinds may
    overlap. Other columns are ignored. Each task holds one full text at a time, plus one megabyte
    per decompressed layer, so a decompression bomb costs time but no additional memory.

    Returns:
        ``doc_id`` and ``findings``, a list of `Finding`. Plaintext findings have no encodings.
    """

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            findings = [find_secrets(text.as_py(), rules) for text in batch["text"]]
            yield batch.select(["doc_id"]).append_column(
                "findings", pa.array(findings, _FINDINGS)
            )

    schema = f"doc_id long, findings {from_arrow_type(_FINDINGS).simpleString()}"
    return map_batches(select_id_and_text(documents), scan_batches, schema)


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each finding in ``text`` with ``marker``. Overlapping findings share one marker.

    ``length_column`` is updated for rows whose text changes. Everything else passes through
    unchanged, including null text, duplicate rows, other columns and empty input.
    """
    enable_pickle_by_value()

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py(), rules, marker) for text in texts], pa.string()
        )

    redacted = redact_or_null(text_or_empty())
    columns = {"text": F.coalesce(redacted, "text")}
    if length_column:
        columns[length_column] = F.coalesce(F.length(redacted), length_column)
    return documents.withColumns(columns)
