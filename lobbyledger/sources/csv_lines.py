"""Parallel reader for CSV files whose fields may contain line breaks.

Spark's multi-line reader assigns a whole file to one task, and a single unclosed quote corrupts the
records after it. Here each task finds the record boundaries in its own splits (`csv_splits`), then
parses and materializes the records. A prefix scan over the per-split summaries assigns record
numbers. Only the lines of records that cross a split boundary are shuffled.
"""

import itertools
import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyledger.functions import with_columns_no_pushdown
from lobbyledger.functions.text import empty_to_null
from lobbyledger.operators.joins import broadcasts_allowed, skew_join
from lobbyledger.session import enable_pickle_by_value
from lobbyledger.sources.csv_splits import (
    SplitSummary,
    parse_split,
    resolve_split_boundaries,
)
from lobbyledger.staging import materialize_table

Batches = Iterator[pa.RecordBatch]

# Bytes a task parses at once, using about 10x as much memory. Larger splits are treated as several.
MAX_SPLIT_BYTES = 4 << 20
# Fixed overhead counted per line, so that chunks of empty lines are also bounded in size.
_LINE_BYTES = 8
# Broadcasting the offsets of this many splits (about 8 TB of input) takes roughly 100 MB.
_MAX_BROADCAST_SPLITS = 2_000_000

# A field is either fully quoted with inner quotes doubled, or has no commas, quotes or line breaks.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"\r\n]*+'

_CANDIDATES_SCHEMA = """split_id long, layout long, line long, if_afresh long, if_continuing long,
    is_loose boolean, raw binary, summary struct<file: long, start: long, state: string>"""
_RESOLVED_SPLITS_SCHEMA = """split_id long, split_no long, n_before long,
    continues boolean, is_continued boolean, n_records long"""


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(text: Column) -> Column:
    """Split a record into fields, or null if malformed (``from_csv`` would repair stray quotes)."""
    terminated = F.concat(text, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),"), 1)
    return F.transform(
        F.when(terminated.rlike(rf"\A(?:(?:{_FIELD}),)++\z"), fields), _unquote
    )


def extract_named_fields(
    records: DataFrame, names: Sequence[str], header: Column
) -> DataFrame:
    """Replace ``csv_text`` with the ``header`` fields in ``names``, plus ``malformed_text``."""
    matches_header = F.array_size("fields") == F.array_size(header)

    def get_field(name: str) -> Column:
        position = F.array_position(header, name).cast("int")
        return F.when(
            matches_header, empty_to_null(F.get("fields", position - 1))
        ).alias(name)

    return with_columns_no_pushdown(
        records, fields=split_fields(F.col("csv_text"))
    ).select(
        *records.drop("csv_text").columns,
        *map(get_field, names),
        F.when(~matches_header.eqNullSafe(True), F.col("csv_text")).alias(
            "malformed_text"
        ),
    )


def _group_by_split(
    batches: Batches,
) -> Iterator[tuple[tuple[str, int], Iterator[pa.Array]]]:
    """Yield the (file, start offset) key and the chunks of lines for each split a task reads."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], pa.Array]]:
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[key]).run_ends.tolist()
                for key in ("file", "start")
            ]
            for first, end in itertools.pairwise(sorted({0}.union(*run_ends))):
                split_key = batch["file"][first].as_py(), batch["start"][first].as_py()
                yield split_key, batch["line"][first:end]

    for split_key, group in itertools.groupby(iter_chunks(), itemgetter(0)):
        yield split_key, map(itemgetter(1), group)


def _extract_first_lines(batches: Batches) -> Batches:
    for (file, _), chunks in _group_by_split(batches):
        yield pa.record_batch({"file": [file], "line": next(chunks)[:1]})


def _read_headers(
    lines: DataFrame, required: Sequence[str]
) -> dict[str, tuple[str, ...]]:
    """Collect each file's header, sorted by path. Spark already lists every file to plan a scan."""
    first_lines = lines.where(F.col("start") == 0).mapInArrow(
        _extract_first_lines, "file string, line binary"
    )
    headers_df = first_lines.select(
        "file", split_fields(_decode_record(F.col("line"))).alias("names")
    )
    headers = {}
    for file, names in sorted(headers_df.collect()):
        if missing := [name for name in required if name not in (names or [])]:
            raise ValueError(f"The header of {file} lacks {', '.join(missing)}")
        headers[file] = tuple(names)
    return headers


def _rechunk_by_bytes(chunks: Iterator[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Regroup lines into chunks of at most ``max_bytes`` plus one line, for any input chunking."""
    buffer, remaining_bytes = [], max_bytes
    for chunk in chunks:
        while len(chunk):
            end_offsets = np.cumsum(pc.binary_length(chunk).to_numpy() + _LINE_BYTES)
            n_lines = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, len(chunk)
            )
            buffer.append(chunk[:n_lines])
            chunk = chunk[n_lines:]
            remaining_bytes = remaining_bytes - end_offsets[n_lines - 1]
            if remaining_bytes <= 0:
                lines = pa.concat_arrays(buffer)
                buffer = []
                remaining_bytes = max_bytes
                yield lines
    if buffer:
        yield pa.concat_arrays(buffer)


def _parse_splits(
    batches: Batches,
    files: Mapping[str, tuple[int, int]],
    widths: Sequence[int],
    max_bytes: int,
) -> Batches:
    split_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for (file, start), chunks in _group_by_split(batches):
        file_no, layout = files[file]
        if start == 0:
            chunks = itertools.chain([next(chunks)[1:]], chunks)
        for lines, split_id in zip(_rechunk_by_bytes(chunks, max_bytes), split_ids):
            parsed = parse_split(lines, widths[layout])
            n_rows = len(parsed.texts)
            state = json.dumps(parsed.summary)
            summary = pa.array([{"file": file_no, "start": start, "state": state}])
            yield pa.record_batch(
                {
                    "split_id": pa.repeat(split_id, n_rows),
                    "layout": pa.repeat(layout, n_rows),
                    "line": parsed.lines,
                    "if_afresh": parsed.places[0],
                    "if_continuing": parsed.places[1],
                    "is_loose": parsed.is_loose,
                    "raw": parsed.texts,
                    "summary": pa.concat_arrays(
                        [summary, pa.nulls(n_rows - 1, summary.type)]
                    ),
                }
            )


def _scan_summaries(batches: Batches, widths: Sequence[int]) -> Batches:
    summaries = itertools.chain.from_iterable(map(pa.RecordBatch.to_pylist, batches))
    n_before = 0
    for (_, layout), group in itertools.groupby(
        summaries, itemgetter("file", "layout")
    ):
        states = {
            row["split_id"]: SplitSummary(*json.loads(row["state"])) for row in group
        }
        rows = []
        for split_id, resolved in zip(
            states, resolve_split_boundaries(list(states.values()), widths[layout])
        ):
            location = {
                "split_id": split_id,
                "split_no": len(rows),
                "n_before": n_before,
            }
            rows.append(location | resolved._asdict())
            n_before += resolved.n_records
        yield pa.RecordBatch.from_pylist(rows)


def _decode_record(raw: Column) -> Column:
    text = raw.cast("string")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def read_fields(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    max_split_bytes: int = MAX_SPLIT_BYTES,
) -> DataFrame:
    """Read the CSV files under ``path`` into ``record_no`` and the `extract_named_fields` columns.

    Records are numbered from 1 in file name order. Lines may end with LF or CRLF. The result is
    independent of the split boundaries.

    Raises:
        ValueError: If a file's header is missing any of ``names``.
    """
    enable_pickle_by_value()
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"),
    )
    headers = _read_headers(lines, names)
    layouts = sorted({tuple(names), *headers.values()})
    files = {
        file: (n, layouts.index(header))
        for n, (file, header) in enumerate(headers.items())
    }
    widths = list(map(len, layouts))

    def parse_records(df: DataFrame) -> DataFrame:
        layouts_col = F.from_json(F.lit(json.dumps(layouts)), "array<array<string>>")
        records = df.withColumn("csv_text", _decode_record(F.col("raw"))).drop("raw")
        return extract_named_fields(
            records, names, F.get(layouts_col, F.col("layout").cast("int"))
        )

    parse_partition = partial(
        _parse_splits, files=files, widths=widths, max_bytes=max_split_bytes
    )
    fragment = F.when(F.col("is_loose"), F.col("raw").cast("string"))
    candidates = materialize_table(
        parse_records(
            lines.mapInArrow(parse_partition, _CANDIDATES_SCHEMA).withColumn(
                "loose", fragment
            )
        )
    )

    summaries = candidates.select("summary.*", "split_id", "layout").where(
        F.col("file").isNotNull()
    )
    sorted_summaries = summaries.repartition(1).sortWithinPartitions(
        "file", "start", "split_id"
    )
    scan = partial(_scan_summaries, widths=widths)
    splits = materialize_table(
        sorted_summaries.mapInArrow(scan, _RESOLVED_SPLITS_SCHEMA)
    )
    n_splits, has_cross_split_records = (
        splits.coalesce(1).agg(F.count("*"), F.bool_or("continues")).first()
    )
    if broadcasts_allowed(spark) and n_splits <= _MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)

    position = F.when(F.col("continues"), F.col("if_continuing")).otherwise(
        F.col("if_afresh")
    )
    crosses_boundary = (position == 0) | (
        F.col("is_continued") & (position >= F.col("n_records"))
    )
    numbered = skew_join(candidates, splits, "split_id").where(position >= 0)
    numbered = numbered.withColumn(
        "record_no", F.col("n_before") + F.least(position, "n_records")
    )
    columns = ["record_no", *names, "malformed_text"]
    complete_records = numbered.where(~crosses_boundary).select(columns)
    if not has_cross_split_records:
        return complete_records
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split_no", "line", "loose"))
    )["loose"]
    reassembled = numbered.where(crosses_boundary).groupBy("record_no", "layout")
    reassembled = reassembled.agg(F.array_join(sorted_fragments, "\n").alias("raw"))
    return complete_records.union(
        materialize_table(parse_records(reassembled).select(columns))
    )
