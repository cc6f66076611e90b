import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import tracemalloc
import zlib
from itertools import permutations
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from lobbyledger.llm import inflating, queries, secrets
from lobbyledger.llm.secrets import find_secrets, redact_secrets
from lobbyledger.llm.unwrapping import Layer
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    save_tables,
)

# All credentials in this file are fake test values.
ASSIGNMENT = 'password = "made-up.Value1"'
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef" * 2

ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02x}" for byte in text.encode()),
    "backslash": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "entity": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "full width": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if " " < c <= "~" else c for c in text
    ),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "gzip": lambda text: base64.b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "bzip2": lambda text: base64.encodebytes(bz2.compress(text.encode())).decode(),
    "xz": lambda text: quote(lzma.compress(text.encode())),
    "zstd": lambda text: base64.b64encode(zstandard.compress(text.encode())).decode(),
}


def find_plaintext_spans(text, group=2):
    patterns = [
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        "()(AKIA[A-Z0-9]+)",
        "()([0-9a-f]+)",
    ]
    spans = [
        (match.start(group), rank, match.end(group))
        for rank, (pattern, min_length) in enumerate(zip(patterns, [6, 20, 24]))
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return [
        f"{['assign', 'access', 'hex'][rank]}:{a}:{b}" for a, rank, b in sorted(spans)
    ]


def test_plaintext_secrets_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *" =:\"'é\N{GRINNING FACE}",
        "ToKeN",
        "api_key",
        "to\N{KELVIN SIGN}en",
        "abcde",
    ]
    parts += [
        "AKIA",
        "secret=",
        ASSIGNMENT,
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        HEX_KEY,
        HEX_KEY[:23],
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=12))) for n in range(500)
    ] + make_edge_case_rows()
    rows.append((500, ENCODERS["gzip"](ASSIGNMENT)))
    expected = []
    for doc_id, text in rows:
        spans_csv = ",".join(find_plaintext_spans(text, group=0))
        counts = [spans_csv.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans_csv.encode()).hexdigest())
        )
    actual = queries.secret_spans(
        spark, save_tables(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    spans = {row.doc_id: row.spans for row in actual}
    assert all(
        set(find_plaintext_spans(text, group=0)) <= set(spans[n].split(","))
        for n, text in rows
    )
    assert spans[500].startswith("assign:0:") and spans[900] == spans[906] == ""


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, f'é token = "{HEX_KEY}"'),
        (2, "password = short"),
        (3, "a token%3Dabcdef"),
    ]
    actual_df = queries.secret_spans(
        spark, save_tables(tmp_path, documents=documents(spark, rows))
    )
    spans_csv = "assign:2:43,hex:11:43"
    spans_hash, empty_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (spans_csv, "")
    )
    assert sort_rows(actual_df.collect()) == [
        (1, 1, 0, 1, spans_hash, spans_csv),
        (2, 0, 0, 0, empty_hash, ""),
        (3, 0, 0, 0, empty_hash, "assign:2:16"),
    ]


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_detects_secrets_in_nested_encodings(depth):
    for names in list(permutations(ENCODERS, depth))[:: depth**2 // 2 or 1]:
        encoded = ASSIGNMENT
        for name in names:
            encoded = ENCODERS[name](encoded)
        findings = [
            f for f in find_secrets(f"é before {encoded} after") if f.kind == "assign"
        ]
        assert findings and all(f.encodings for f in findings), names
        assert all(9 <= f.start < f.end <= 9 + len(encoded) for f in findings), names


@pytest.mark.parametrize(
    "text, source, encodings",
    [
        (f"?q={quote_plus(ASSIGNMENT)}&x=1", "made-up.Value1", ["url"]),
        ("token%25253Dabc%2Bdef%20x", "abc%2Bdef", ["url"]),
        ('{"a": "{\\"token\\": \\"abcdef\\"}"}', "abcdef", ["unicode"]),
        (
            "sec\N{ZERO WIDTH SPACE}ret=&quot;abcde&#102;&quot;",
            "abcde&#102;",
            ["unicode"],
        ),
        (
            "example.org/a/" + ENCODERS["base64"]("token=abcdef ok"),
            "YWJjZGVm",
            ["base64"],
        ),
        ("dG9r%5AW49YWJjZGVmZw%3D%3D", "YWJjZGVmZw%3D%3D", ["url", "base64"]),
    ],
)
def test_spans_map_to_encoded_secret(text, source, encodings):
    (finding,) = find_secrets(text)
    assert (text[finding.start : finding.end], finding.encodings) == (source, encodings)


def test_no_false_positives_on_benign_encoded_data():
    text = prose(1, 50)
    assert not any(
        find_secrets(f"100% {encode(text)} \\ &x; &#0;") for encode in ENCODERS.values()
    )
    assert not find_secrets(
        base64.b64encode(random.Random(1).randbytes(200_000)).decode()
    )


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse_layer(layer):
        yield Layer(
            layer.text[::-1], layer, "reversed", lambda *_: (0, len(layer.text))
        )

    monkeypatch.setattr(secrets, "unwrap", reverse_layer)
    assert find_secrets(ACCESS_KEY[::-1]) == [("access", 0, 20, ["reversed"])]


def decode_layers(text, source_spans):
    """Yield naively decoded layers, each with the source span of every character."""
    escape_pattern = r"%([0-9a-f]{2})|\\u([0-9a-f]{4})|&#([0-9]+);|(?s:.)"
    matches = list(re.finditer(escape_pattern, text))
    if len(matches) < len(text):
        code_points = [
            int(m[1] or m[2], 16) if m[1] or m[2] else int(m[3] or ord(m[0]))
            for m in matches
        ]
        spans = [
            (source_spans[m.start()][0], source_spans[m.end() - 1][1]) for m in matches
        ]
        yield "".join(map(chr, code_points)), spans
    for run in re.finditer("(?:[A-Za-z0-9+/]{4}){4,}(?:[A-Za-z0-9+/=]{4})?", text):
        data, run_spans = (
            base64.b64decode(run[0]),
            source_spans[run.start() : run.end()],
        )
        end_indices = [(8 * n + 7) // 6 for n in range(len(data) - 1)] + [-1]
        yield data.decode("latin-1"), [
            (run_spans[8 * n // 6][0], run_spans[e][1])
            for n, e in enumerate(end_indices)
        ]
    if text.startswith("\x1f\x8b"):
        decompressed = gzip.decompress(text.encode("latin-1")).decode("latin-1")
        yield decompressed, [(source_spans[0][0], source_spans[-1][1])] * len(
            decompressed
        )


def naive_spans(text, source_spans):
    parsed = (span.split(":") for span in find_plaintext_spans(text))
    spans = {
        (kind, source_spans[int(start)][0], source_spans[int(end) - 1][1])
        for kind, start, end in parsed
    }
    return spans.union(
        *(naive_spans(*layer) for layer in decode_layers(text, source_spans))
    )


def test_decoded_spans_match_naive_decoder():
    rng = random.Random(1)

    def make_nested_text(depth):
        if not depth:
            return rng.choice(
                [ASSIGNMENT, ACCESS_KEY, f"key {HEX_KEY}", "nothing to see here"]
            )
        encode = ENCODERS[rng.choice(["url", "backslash", "entity", "base64", "gzip"])]
        return f"so {encode(make_nested_text(depth - 1))} and {make_nested_text(rng.randrange(depth))}"

    for text in (make_nested_text(rng.randint(1, 3)) for _ in range(150)):
        expected = naive_spans(text, [(n, n + 1) for n in range(len(text))])
        assert {finding[:3] for finding in find_secrets(text)} == expected


def test_fully_scans_large_compressed_payload_with_bounded_memory(spark):
    payload = ENCODERS["gzip"]("GET /index 200 0.001s\n" * 1_000_000 + ASSIGNMENT)
    text = f"A log, 100%2525 whole: {payload} End."
    tracemalloc.start()
    findings = find_secrets(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(f.kind, text[f.start : f.end]) for f in findings] == [("assign", payload)]
    assert peak_bytes < 10 << 20
    redacted = redact_secrets(documents(spark, [(1, text)])).first().text
    assert redacted == text.replace(payload, "[REDACTED]")


@pytest.mark.parametrize("inner", ["gzip", "bzip2", "xz", "zstd"])
def test_fully_scans_nested_stream_across_window_boundaries(monkeypatch, inner):
    monkeypatch.setattr(inflating, "WINDOW_BYTES", 1001)
    monkeypatch.setattr(inflating, "OVERLAP_BYTES", 100)
    payload = ENCODERS[inner](f"{prose(1, 3000)} {ASSIGNMENT}")
    assert len(payload) > 5000
    for prefix_length in range(860, 1010, 7):
        findings = find_secrets(ENCODERS["gzip"](" " * prefix_length + payload))
        assert [finding.kind for finding in findings] == ["assign"]
        assert find_secrets(ENCODERS[inner](" " * prefix_length + ASSIGNMENT))


def test_scans_corrupt_and_unencoded_streams():
    # Deliberately corrupt the stream in two ways: an invalid checksum and truncation.
    valid_stream = gzip.compress(f"{ASSIGNMENT} {prose(1, 20)}".encode(), mtime=0)
    for stream in (valid_stream, valid_stream[:-8] + bytes(8), valid_stream[:-15]):
        for text in (base64.b64encode(stream).decode(), stream.decode("latin-1")):
            assert [finding[:2] for finding in find_secrets(f"x {text}")] == [
                ("assign", 2)
            ]


def test_redaction_preserves_non_secret_data(spark):
    original = f"é token={HEX_KEY} and {ACCESS_KEY}, {quote(ASSIGNMENT)}."
    redacted = "é token=[REDACTED] and [REDACTED], password%20%3D%20%22[REDACTED]%22."
    actual_df = redact_secrets(
        documents(spark, [(1, original), *make_edge_case_rows()]),
        length_column="n_chars",
    )
    expected_df = documents(spark, [(1, redacted), *make_edge_case_rows()])
    assert actual_df.dtypes == expected_df.dtypes
    assert sort_rows(actual_df.collect()) == sort_rows(expected_df.collect())
    assert not find_secrets(redacted)


@pytest.mark.parametrize("byte_order", ["le", "be"])
def test_utf16_secret_maps_to_source_offsets(byte_order):
    utf16_bytes = "$token = 'made-up-value'; run".encode(f"utf-16-{byte_order}")
    (raw_finding,) = find_secrets(utf16_bytes.decode())
    assert utf16_bytes[raw_finding.start : raw_finding.end : 2] == b"made-up-value"
    (base64_finding,) = find_secrets(
        f"shell -enc {base64.b64encode(utf16_bytes).decode()}"
    )
    assert (base64_finding.kind, base64_finding.encodings) == (
        "assign",
        ["base64", "utf16"],
    )
