"""Parse one split of a CSV file into records, independently of the preceding splits.

A well-formed record has an even number of quotes, so a multi-line record starts at a line with an
odd quote count and ends at the next such line. Those lines are merged only if the result is well
formed. Otherwise the first line becomes a malformed record and parsing resumes at the next line.

The only unknown for a split is therefore whether it *continues* a record from the previous split.
It is parsed speculatively for both start states, which converge quickly, and produces a
`SplitSummary`. A scan over the summaries then resolves the actual start state of each split.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FIELD = r'(?:(?:"[^"]*")+|[^,"\r\n]*)'


class EvenQuoteRun(NamedTuple):
    """Consecutive lines with even quote counts, evaluated as the middle of a multi-line record.

    Attributes:
        fits_inside: Whether every line is well formed when it starts and ends inside a quoted
            field, and the surrounding odd-quote lines can open and close a record. If false, the
            other attributes are undefined.
        n_commas: Number of field delimiters under that interpretation.
        holds_record: Whether any line is a complete record on its own.
    """

    fits_inside: bool
    n_commas: int
    holds_record: bool


class SplitSummary(NamedTuple):
    """The quote state of a split. Pairs are indexed by start state: (new record, continuation).

    Attributes:
        has_odd_line: Whether any line has an odd number of quotes.
        head: The run before the first odd-quote line, or the whole split if there is none.
        closing: Field count of the first odd-quote line as the end of a record; 0 if invalid.
        opening: Field count of the last odd-quote line as the start of a record; 0 if invalid.
        tail: The run after the last odd-quote line.
        open_place: Position of the record starting at the last odd-quote line; 0 if there is none.
        n_records: Number of records starting in this split, assuming none extends into the next.
    """

    has_odd_line: bool
    head: EvenQuoteRun
    closing: int
    opening: int
    tail: EvenQuoteRun
    open_place: Sequence[int]
    n_records: Sequence[int]


class ParsedSplit(NamedTuple):
    """The candidate records of a split. Lines at either boundary are not yet merged.

    Attributes:
        texts: Text of each candidate, including any carriage return on its last line.
        lines: Index of each candidate's first line.
        places: 1-based position of each candidate, with one row per start state. -1 means it is not
            a record in that state, and 0 means it is a line of the continued record.
        is_loose: Whether each candidate may be a fragment of a record that crosses splits.
    """

    texts: pa.Array
    lines: np.ndarray
    places: np.ndarray
    is_loose: np.ndarray
    summary: SplitSummary


class ResolvedSplit(NamedTuple):
    """Whether records cross a split's start and end boundaries, and how many start in it."""

    continues: bool
    is_continued: bool
    n_records: int


def _flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each element."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, int)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _n_fields(lines: pa.Array, before: bytes = b"", after: bytes = b"") -> np.ndarray:
    """Count the fields of each line wrapped in ``before`` and ``after``; 0 if it is malformed."""
    before, after, empty = (
        pa.scalar(part, lines.type) for part in (before, after, b"")
    )
    texts = pc.binary_join_element_wise(before, lines, after, empty)
    is_valid = pc.match_substring_regex(texts, rf"\A{_FIELD}(?:,{_FIELD})*\r?\z")
    # Quotes are balanced in valid texts, so a delimiter always follows an even number of quotes.
    data, bounds = _flatten(texts.filter(is_valid))
    quotes = np.flatnonzero(data == ord('"'))
    commas = np.flatnonzero(data == ord(","))
    separators = commas[np.searchsorted(quotes, commas) % 2 == 0]
    n_fields = np.zeros(len(lines), int)
    n_fields[np.flatnonzero(is_valid)] = (
        np.diff(np.searchsorted(separators, bounds)) + 1
    )
    return n_fields


def _iter_undecided_rows(
    rows: np.ndarray, run_ids: np.ndarray, is_undecided: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield growing batches of each run's ``rows`` until the caller clears its undecided flag."""
    positions = np.arange(len(rows)) - np.searchsorted(run_ids[rows], run_ids[rows])
    n_checked = 0
    while (is_pending := (positions >= n_checked) & is_undecided[run_ids[rows]]).any():
        n_checked = 8 * n_checked + 2
        yield rows[is_pending & (positions < n_checked)]


def _analyze_runs(
    lines: pa.Array,
    quote_counts: np.ndarray,
    run_ids: np.ndarray,
    may_fit: np.ndarray,
    width: int,
) -> EvenQuoteRun:
    """Analyze all even-quote runs. One line usually rules out a run, so most are never parsed."""
    even_rows = np.flatnonzero(quote_counts % 2 == 0)
    fits_inside = may_fit.copy()
    n_commas = np.zeros(len(may_fit), int)
    for rows in _iter_undecided_rows(
        even_rows[quote_counts[even_rows] > 0], run_ids, fits_inside
    ):
        field_counts = _n_fields(lines.take(rows), b'"', b'"')
        fits_inside[run_ids[rows[field_counts == 0]]] = False
        np.add.at(n_commas, run_ids[rows], field_counts - 1)
    lacks_record = fits_inside.copy()
    for rows in _iter_undecided_rows(even_rows, run_ids, lacks_record):
        lacks_record[run_ids[rows[_n_fields(lines.take(rows)) == width]]] = False
    return EvenQuoteRun(fits_inside, n_commas, fits_inside & ~lacks_record)


def _is_record(
    opening: np.ndarray, middle: EvenQuoteRun, closing: np.ndarray, width: int
) -> np.ndarray:
    # A span with the wrong field count is one malformed record, unless it contains valid records.
    n_fields = opening + middle.n_commas + closing - 1
    can_merge = (n_fields == width) | np.logical_not(middle.holds_record)
    return (opening > 0) & middle.fits_inside & (closing > 0) & can_merge


def _select_non_overlapping(is_record: np.ndarray) -> np.ndarray:
    """Select every other consecutive span, earliest first, since adjacent spans share a line."""
    indices = np.arange(len(is_record))
    last_invalid = np.maximum.accumulate(np.where(is_record, -1, indices))
    return (indices - last_invalid) % 2 == 1


def parse_split(lines: pa.Array, width: int) -> ParsedSplit:
    """Parse one or more binary ``lines`` into candidate records, expecting ``width`` fields."""
    n_lines, (data, line_bounds) = len(lines), _flatten(lines)
    quote_counts = np.diff(
        np.searchsorted(np.flatnonzero(data == ord('"')), line_bounds)
    )
    odd_rows = np.flatnonzero(quote_counts % 2)
    opening = _n_fields(lines.take(odd_rows), after=b'"')
    closing = _n_fields(lines.take(odd_rows), b'"')

    # Run k precedes odd-quote line k; the final run follows the last odd-quote line.
    run_ids = np.cumsum(quote_counts % 2) - quote_counts % 2
    may_fit = np.append(True, opening > 0) & np.append(closing > 0, True)
    runs = _analyze_runs(lines, quote_counts, run_ids, may_fit, width)
    middle = EvenQuoteRun(*(values[1:-1] for values in runs))
    is_record = _is_record(opening[:-1], middle, closing[1:], width)

    parses, open_positions = [], []
    for continues in (False, True):
        is_continuation = _select_non_overlapping(
            np.concatenate([[continues], is_record, [False]])
        )[run_ids]
        record_positions = np.cumsum(~is_continuation)
        starts = np.flatnonzero(~is_continuation | (record_positions == 0))
        parses.append(
            (
                starts * (n_lines + 1) + np.append(starts[1:], n_lines),
                record_positions[starts],
            )
        )
        open_positions.append(
            int((record_positions * ~is_continuation)[odd_rows[-1:]].sum())
        )

    spans = np.union1d(*[parse_spans for parse_spans, _ in parses])
    positions = np.full((2, len(spans)), -1)
    for row, (parse_spans, parse_positions) in zip(positions, parses):
        row[np.searchsorted(spans, parse_spans)] = parse_positions
    starts, ends = np.divmod(spans, n_lines + 1)
    bounds = np.append(0, np.cumsum(ends - starts))
    span_lines = lines.take(
        np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])
    )
    lines_by_span = pa.LargeListArray.from_arrays(bounds, span_lines)

    head, tail = (
        EvenQuoteRun(*(values[end].item() for values in runs)) for end in (0, -1)
    )
    in_tail = starts >= odd_rows.max(initial=0)
    boundary_field_counts = int(closing[:1].sum()), int(opening[-1:].sum())
    return ParsedSplit(
        pc.binary_join(lines_by_span, pa.scalar(b"\n", lines.type)),
        starts,
        positions,
        (positions[1] == 0) & head.fits_inside | in_tail & tail.fits_inside,
        SplitSummary(
            len(odd_rows) > 0,
            head,
            *boundary_field_counts,
            tail,
            open_positions,
            positions.max(1).tolist(),
        ),
    )


def resolve_split_boundaries(
    splits: Sequence[SplitSummary], width: int
) -> list[ResolvedSplit]:
    """Scan one file's split summaries in order to find the records that cross split boundaries."""
    continues, open_idx = [False] * (len(splits) + 1), None
    for idx, split in enumerate(splits):
        if not split.has_odd_line:
            continue
        if open_idx is not None:
            runs = [
                splits[open_idx].tail,
                *(s.head for s in splits[open_idx + 1 : idx + 1]),
            ]
            fits_inside, n_commas, holds_record = zip(*runs)
            middle = EvenQuoteRun(all(fits_inside), sum(n_commas), any(holds_record))
            if _is_record(splits[open_idx].opening, middle, split.closing, width):
                continues[open_idx + 1 : idx + 1] = [True] * (idx - open_idx)
        open_idx = idx if split.open_place[continues[idx]] else None
    return [
        ResolvedSplit(
            crosses_start,
            crosses_end,
            (split.open_place if crosses_end else split.n_records)[crosses_start],
        )
        for split, crosses_start, crosses_end in zip(splits, continues, continues[1:])
    ]
