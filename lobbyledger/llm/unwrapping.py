"""Decode URL, Unicode, base64 and compression layers in a text, and map spans back to the source."""

import binascii
import html.entities
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from lobbyledger.llm.inflating import CompressedStream, Reader, find_streams, in_pieces

Span = tuple[int, int]

# Full-width ASCII variants and zero-width characters.
_OBFUSCATION_CHARS = (
    r"\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}\N{IDEOGRAPHIC SPACE}"
    r"\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)
# Nested escapes such as %252541 and &amp;amp;lt; are decoded in a single pass.
_ESCAPE_PATTERNS = {
    "url": r"%(?:25)*(?:[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4})",
    "form_space": r"(?<!\+)\+++(?=%3[ADad])|(?<=%3[ADad])\++",
    "backslash": r"(?<!\\)\\++(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}"
    r"""|u\{[0-9A-Fa-f]{1,6}\}|["'/nrt])""",
    "entity": r"&(?:amp;)*(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});",
    "disguise": f"[{_OBFUSCATION_CHARS}]",
    "disguise_bytes": r"\xEF[\xBB-\xBD][\x80-\xBF]|[\xE2\xE3][\x80\x81][\x80-\xBF]",
}
_ESCAPE = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _ESCAPE_PATTERNS.items())
)
_ESCAPE_PREFILTER = re.compile(rf"[%;\\\x80\x81\xBB-\xBD{_OBFUSCATION_CHARS}]")
_SHORT_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", '"': '"', "'": "'", "/": "/"}

# The shortest secret assignment encodes to 16 characters. MIME and PEM line-wrap long runs.
_BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{16,}+(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]++)*={0,2}"
)
_BASE64_CONTINUATION = re.compile(r"[A-Za-z0-9+/_\r\n-]*")
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "\r\n=")

_PRINTABLE_RUN = re.compile(r"(?:[\t-\r -~]|[\xC2-\xEF][\x80-\xBF]{1,2}){12}")
# ASCII text in UTF-16 of either byte order, as used in encoded Windows shell commands.
_UTF16_RUN = re.compile(r"(?:[\t-\r -~]\x00){11,}+[\t-\r -~]?")


@dataclass(frozen=True)
class Layer:
    """The source text, or a decoded section of an ``outer`` layer. Bytes are stored as Latin-1.

    If a decompression window truncates the layer, ``read_on`` can read past the end of ``text``.
    """

    text: str
    outer: "Layer | None" = None
    encoding: str = ""
    to_outer: Callable[[int, int], Span] | None = None
    read_on: Reader | None = None

    def trace(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Return a span's offsets in the source text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.outer:
            start, end = layer.to_outer(start, end)
            encodings.append(layer.encoding)
            layer = layer.outer
        return start, end, encodings[::-1]


def _decode_code_point(digits: str, base: int = 16) -> str:
    code_point = int(digits, base)
    is_valid = code_point <= 0x10FFFF and not 0xD800 <= code_point <= 0xDFFF
    return chr(code_point) if is_valid else "\N{REPLACEMENT CHARACTER}"


def _unescape(kind: str, escape: str) -> str:
    match kind:
        case "url":
            return _decode_code_point(escape[-4:] if "u" in escape else escape[-2:])
        case "form_space":
            return " "
        case "backslash":
            body = escape.lstrip("\\")
            return _SHORT_ESCAPES.get(body) or _decode_code_point(body[1:].strip("{}"))
        case "entity":
            name = escape[1:-1].rpartition(";")[2]
            if name.startswith("#"):
                return (
                    _decode_code_point(name[2:])
                    if name[1] in "xX"
                    else _decode_code_point(name[1:], 10)
                )
            return html.entities.html5.get(f"{name};", escape)
        case "disguise_bytes":
            return escape.encode("latin-1").decode()
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _read_unescaped(
    outer: Reader, to_outer: Callable[..., Span], start: int
) -> Iterator[str]:
    def unescape_all(text: str) -> str:
        return _ESCAPE.sub(lambda match: _unescape(match.lastgroup, match[0]), text)

    buffer = ""
    for chunk in outer(to_outer(start, start + 1)[0]):
        buffer += chunk
        # Keep the tail buffered, since an escape sequence may continue in the next chunk.
        limit = max(len(buffer) - 32, 0)
        split_index = min(
            [limit, *(m.start() for m in _ESCAPE.finditer(buffer) if m.end() > limit)]
        )
        yield unescape_all(buffer[:split_index])
        buffer = buffer[split_index:]
    yield unescape_all(buffer)


def _decode_escape_layers(layer: Layer) -> Iterator[Layer]:
    """Decode all escape types into a single layer, since one secret may mix several of them."""
    text = layer.text
    if not _ESCAPE_PREFILTER.search(text):
        return
    # Segments alternate between literal text and decoded escapes; the offsets mark their boundaries.
    segments, inner_offsets, outer_offsets, encodings = [], [0], [0], set()
    for match in _ESCAPE.finditer(text):
        if (decoded := _unescape(match.lastgroup, match[0])) != match[0]:
            literal = text[outer_offsets[-1] : match.start()]
            segments += [literal, decoded]
            inner_offsets += [
                inner_offsets[-1] + len(literal),
                inner_offsets[-1] + len(literal) + len(decoded),
            ]
            outer_offsets += match.span()
            encodings.add(
                "url" if match.lastgroup in ("url", "form_space") else "unicode"
            )

    def to_outer(start: int, end: int) -> Span:
        first = bisect_right(inner_offsets, start) - 1
        last = bisect_left(inner_offsets, end) - 1
        return (
            (
                outer_offsets[first]
                if first % 2
                else outer_offsets[first] + start - inner_offsets[first]
            ),
            (
                outer_offsets[last + 1]
                if last % 2
                else outer_offsets[last] + end - inner_offsets[last]
            ),
        )

    if segments and (decoded := "".join(segments) + text[outer_offsets[-1] :]):
        reader = layer.read_on and partial(_read_unescaped, layer.read_on, to_outer)
        yield Layer(decoded, layer, "+".join(sorted(encodings)), to_outer, reader)


def _decode_utf16_layers(layer: Layer) -> Iterator[Layer]:
    def make_span_mapper(origin: int) -> Callable[[int, int], Span]:
        return lambda start, end: (origin + 2 * start, origin + 2 * end - 1)

    if "\0" in layer.text:
        for match in _UTF16_RUN.finditer(layer.text):
            yield Layer(match[0][::2], layer, "utf16", make_span_mapper(match.start()))


def _make_base64_span_mapper(
    match: re.Match, offset: int, n_bytes: int
) -> Callable[[int, int], Span]:
    is_multiline = "\n" in match[0]
    origin = match.start() + offset

    def to_outer(start: int, end: int) -> Span:
        if is_multiline:
            return match.span()
        return origin + start * 4 // 3, (
            match.end() if end == n_bytes else origin - (-end * 4 // 3)
        )

    return to_outer


def _decode_base64(encoded: str) -> str:
    trimmed = encoded[: len(encoded) - (len(encoded) % 4 == 1)]
    return binascii.a2b_base64(trimmed + "==").decode("latin-1")


def _read_base64(outer: Reader, origin: int, start: int) -> Iterator[str]:
    buffer = ""
    for chunk in outer(origin):
        encoded = _BASE64_CONTINUATION.match(chunk)[0]
        buffer += encoded.translate(_STANDARD_ALPHABET)
        aligned_length = len(buffer) // 4 * 4
        yield _decode_base64(buffer[:aligned_length])[start:]
        buffer = buffer[aligned_length:]
        start = max(start - aligned_length // 4 * 3, 0)
        if len(encoded) < len(chunk):
            break
    yield _decode_base64(buffer)[start:]


def _decode_base64_layers(layer: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(layer.text):
        is_word = match[0].isalpha() and (match[0][1:].islower() or match[0].isupper())
        if is_word:
            continue
        encoded = match[0].translate(_STANDARD_ALPHABET)
        # Try every alignment: the match may start with unrelated text, such as the end of a URL path.
        for offset in range(4):
            decoded = _decode_base64(encoded[offset:])
            if (
                _PRINTABLE_RUN.search(decoded)
                or _UTF16_RUN.search(decoded)
                or any(find_streams(decoded))
            ):
                origin = match.start() + offset
                to_outer = _make_base64_span_mapper(match, offset, len(decoded))
                reader = layer.read_on and partial(_read_base64, layer.read_on, origin)
                yield Layer(decoded, layer, "base64", to_outer, reader)


def _decompress_layers(layer: Layer) -> Iterator[Layer]:
    for magic in find_streams(layer.text):
        reader = layer.read_on or partial(in_pieces, layer.text)
        stream = CompressedStream(magic.lastgroup, partial(reader, magic.start()))
        # The zlib header "x^" is also common in formulas, which would decompress to garbage.
        if stream.is_complete or magic[0] != "x^":
            span = magic.start(), min(magic.start() + stream.size, len(layer.text))
            for text, window_reader in stream.windows():
                yield Layer(
                    text,
                    layer,
                    magic.lastgroup,
                    lambda *_, stream_span=span: stream_span,
                    window_reader,
                )


def unwrap(layer: Layer) -> Iterator[Layer]:
    """Yield every layer nested directly in ``layer``. Long compressed streams yield one per window.

    Spans map back to the exact escape sequences or base64 characters that encode them. For
    compressed streams and multiline base64, they map to the entire encoded section.
    """
    yield from _decode_escape_layers(layer)
    yield from _decode_utf16_layers(layer)
    yield from _decode_base64_layers(layer)
    yield from _decompress_layers(layer)
