"""Decompress streams of any size in bounded memory. Bytes are represented as Latin-1 strings."""

import bz2
import lzma
import math
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from typing import NamedTuple

import zstandard

# Decompressed text is yielded in overlapping windows of about this size.
WINDOW_BYTES = 1 << 20
OVERLAP_BYTES = 1 << 16

# Magic bytes for each compression format, and a rare byte from each to use as a prefilter.
_MAGIC = re.compile(
    r"(?P<gzip>\x1F\x8B\x08)|(?P<zlib>\x78[\x01\x5E\x9C\xDA])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xFD7zXZ\x00)|(?P<zstd>\x28\xB5\x2F\xFD)"
)
_MAGIC_SIGNS = "\x8b\x01^\x9c\xda&\xfd"
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_DAMAGE = OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError
# Keep input chunks small, since even this many bytes can decompress to 8 MB.
_FEED_BYTES = 256

# Takes an offset and yields the text from that offset onward in chunks.
Reader = Callable[[int], Iterator[str]]


class DecompressedWindow(NamedTuple):
    """A window of decompressed text. ``read_on`` reads past its end, or is None if it is last."""

    text: str
    read_on: Reader | None


def find_streams(text: str) -> Iterator[re.Match]:
    """Find candidate compressed streams by magic bytes; ``lastgroup`` names each one's format."""
    return _MAGIC.finditer(
        text if any(marker in text for marker in _MAGIC_SIGNS) else ""
    )


def in_pieces(text: str, start: int) -> Iterator[str]:
    return (text[offset : offset + 4096] for offset in range(start, len(text), 4096))


class CompressedStream:
    """A compressed stream at the start of ``source``, read up to any corruption or truncation.

    Attributes:
        size: Compressed size in bytes.
        is_complete: Whether the stream terminates correctly for its format.
    """

    def __init__(self, kind: str, source: Callable[[], Iterator[str]]):
        self._kind = kind
        self._source = source
        self._damage_from = math.inf
        self.size = 0
        self.is_complete = False
        self._n_inflated = 0
        try:
            self._measure()
        except _DAMAGE:
            # A failed call discards its output, so retry byte by byte near the corruption.
            self._damage_from = self.size - _FEED_BYTES
            with suppress(*_DAMAGE):
                self._measure()

    def _measure(self) -> None:
        self._n_inflated = 0
        for decompressed, self.size, self.is_complete in self._inflate():
            self._n_inflated += len(decompressed)

    def _inflate(self) -> Iterator[tuple[bytes, int, bool]]:
        """Yield (decompressed chunk, total input bytes consumed, end-of-stream flag) tuples."""
        decompressor = _DECOMPRESSORS[self._kind]()
        bytes_read = 0
        is_buffered = hasattr(decompressor, "needs_input")
        for text in self._source():
            data = memoryview(text.encode("latin-1", "replace"))
            while data:
                before_corruption = bytes_read < self._damage_from
                chunk = data[: _FEED_BYTES if before_corruption else 1]
                data = data[len(chunk) :]
                bytes_read = bytes_read + len(chunk)
                limit_args = (
                    [WINDOW_BYTES if before_corruption else 16] if is_buffered else []
                )
                decompressed = decompressor.decompress(chunk, *limit_args)
                while is_buffered and decompressed and not decompressor.eof:
                    yield decompressed, bytes_read, False
                    decompressed = decompressor.decompress(b"", *limit_args)
                yield decompressed, bytes_read - len(
                    decompressor.unused_data
                ), decompressor.eof
                if decompressor.eof:
                    return

    def _chunks(self) -> Iterator[str]:
        buffer = bytearray()
        with suppress(*_DAMAGE):
            for decompressed, *_ in self._inflate():
                buffer += decompressed
                while len(buffer) >= WINDOW_BYTES:
                    yield buffer[:WINDOW_BYTES].decode("latin-1")
                    del buffer[:WINDOW_BYTES]
        if buffer:
            yield buffer.decode("latin-1")

    def _read_on(self, text: str, n_chunks: int, start: int) -> Iterator[str]:
        yield from in_pieces(text, start)
        # Reads that start in the second half of the overlap are handled by the next window.
        if start < len(text) - OVERLAP_BYTES // 2:
            yield from islice(self._chunks(), n_chunks, None)

    def windows(self) -> Iterator[DecompressedWindow]:
        text = ""
        for n_chunks, chunk in enumerate(self._chunks(), 1):
            text = text[-OVERLAP_BYTES:] + chunk
            is_last = n_chunks * WINDOW_BYTES >= self._n_inflated
            yield DecompressedWindow(
                text, None if is_last else partial(self._read_on, text, n_chunks)
            )
