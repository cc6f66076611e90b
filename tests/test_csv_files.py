"""Tests that CSV parsing yields the same records regardless of split boundaries.

All input lines are synthetic, and many are deliberately malformed.
"""

import csv
import gzip
import itertools
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from lobbyledger.sources import csv_lines, csv_splits
from lobbyledger.sources.csv_lines import read_fields
from lobbyledger.sources.csv_splits import parse_split, resolve_split_boundaries
from tests.plans import get_operator_input_columns, measure
from tests.rows import collect_sorted_tuples

NAMES = ["a", "b"]
LINES = [
    "x,y",
    "x",
    "",
    '"',
    '"",""',
    'x,"y',
    'x",y',
    '",x,"',
    '","',
    'y"',
    '"x","y"',
    'é"y"',
]


def parse_reference_fields(record):
    field_pattern = r'("([^"]|"")*"|[^,"\r\n]*)'
    if re.fullmatch(f"{field_pattern}(,{field_pattern})*", record):
        return next(csv.reader([record])) or [""]
    return []


def read_sequentially(lines):
    """Group a file's lines into records sequentially, as a reference for the split reader."""
    records, start = [], 0
    while start < len(lines):
        unbalanced = [n for n in range(start, len(lines)) if lines[n].count('"') % 2]
        end = start
        if len(unbalanced) > 1 and unbalanced[0] == start:
            n_fields = len(
                parse_reference_fields(
                    "\n".join(lines[start : unbalanced[1] + 1]).removesuffix("\r")
                )
            )
            inner_field_counts = [
                len(parse_reference_fields(line.removesuffix("\r")))
                for line in lines[start + 1 : unbalanced[1]]
            ]
            if n_fields == len(NAMES) or (
                n_fields and len(NAMES) not in inner_field_counts
            ):
                end = unbalanced[1]
        records.append("\n".join(lines[start : end + 1]).removesuffix("\r"))
        start = end + 1
    return records


def random_lines(rng, n_lines):
    line_pool = rng.sample(LINES, rng.randint(2, len(LINES)))
    return [
        line + rng.choice(["", "", "\r"]) for line in rng.choices(line_pool, k=n_lines)
    ]


def test_resolved_splits_match_sequential_reader():
    rng = random.Random(1)
    for _ in range(1000):
        lines = random_lines(rng, 14)
        boundaries = [
            0,
            *sorted(rng.sample(range(1, 14), rng.choice([0, 1, 3, 9]))),
            14,
        ]
        splits = [
            pa.array(lines[a:b], pa.binary()) for a, b in itertools.pairwise(boundaries)
        ]
        parsed_splits, records = [
            parse_split(split, len(NAMES)) for split in splits
        ], []
        for parsed, resolved in zip(
            parsed_splits,
            resolve_split_boundaries(
                [parsed.summary for parsed in parsed_splits], len(NAMES)
            ),
        ):
            positions = parsed.places[int(resolved.continues)]
            for text, position, is_fragment in zip(
                parsed.texts.to_pylist(), positions, parsed.is_loose
            ):
                if 0 < position <= resolved.n_records:
                    records.append(text)
                elif position >= 0:
                    assert is_fragment
                    records[-1] += b"\n" + text
        assert [
            text.decode().removesuffix("\r") for text in records
        ] == read_sequentially(lines)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_split_and_compressed_files_match_sequential_reader(
    spark, tmp_path, configure, broadcast_limit
):
    rng, expected = random.Random(broadcast_limit), []
    long_field = ['x,"', *["a line of its own"] * 30, '"']
    for name, header in {"1.csv": "a,b", "2.csv.gz": "b,a", "3.csv": '"a",b\r'}.items():
        lines = [*random_lines(rng, 40), '"x","y"', *long_field, *random_lines(rng, 40)]
        data = "\n".join([header, *lines, ""]).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
        for record in read_sequentially(lines):
            fields = [field or None for field in parse_reference_fields(record)]
            fields = fields[::-1] if header == "b,a" else fields
            expected.append(
                (*fields, None) if len(fields) == 2 else (None, None, record)
            )
    (tmp_path / "0.csv").touch()
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "120",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        }
    )
    actual = read_fields(spark, str(tmp_path), NAMES, max_split_bytes=80)
    assert collect_sorted_tuples(actual) == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


def test_single_line_records_are_not_shuffled(spark, tmp_path, configure, stored_plans):
    (tmp_path / "pull.csv").write_text(
        "a,b\n" + "".join(f'{n},"x, y"\n' for n in range(1, 2001))
    )
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    actual = read_fields(spark, str(tmp_path), NAMES)
    assert collect_sorted_tuples(actual) == [
        (n, str(n), "x, y", None) for n in range(1, 2001)
    ]
    assert get_operator_input_columns("Exchange", stored_plans) == [
        {"file", "start", "state", "split_id", "layout"}
    ]
    assert measure(actual, "shuffleRecordsWritten") == 0


@pytest.mark.parametrize("line", ['1,"x, y"', "1,x"])
def test_record_boundary_detection_parses_few_lines(monkeypatch, line):
    line_counts = []
    original_n_fields = csv_splits._n_fields

    def spy_n_fields(lines, *args, **kwargs):
        line_counts.append(len(lines))
        return original_n_fields(lines, *args, **kwargs)

    monkeypatch.setattr(csv_splits, "_n_fields", spy_n_fields)
    lines = [*[line] * 1000, 'x,"one', 'field"', *[line] * 1000]
    assert (
        parse_split(pa.array(lines, pa.binary()), len(NAMES)).summary.n_records[0]
        == 2001
    )
    assert sum(line_counts) <= 10


@pytest.mark.parametrize("late_line", ["more", 'a ""quote""', '"x"y', "x,y"])
def test_last_line_of_long_field_affects_record_boundaries(late_line):
    lines = ['x,y,"', *['say ""it""', "plain"] * 200, late_line, '"']
    parsed = parse_split(pa.array(lines, pa.binary()), len(NAMES))
    records = parsed.texts.filter(parsed.places[0] > 0).cast(pa.string())
    assert records.to_pylist() == read_sequentially(lines)


@pytest.mark.parametrize("n_portions", [1, 40])
def test_large_split_is_parsed_in_bounded_memory(n_portions):
    record = ['x,"' + "word, " * 60, "word, " * 60 + '"']
    batch = pa.array(record * (80_000 // n_portions), pa.binary())
    tracemalloc.start()
    chunks = csv_lines._rechunk_by_bytes(
        iter([batch] * n_portions), csv_lines.MAX_SPLIT_BYTES
    )
    summaries = [parse_split(lines, len(NAMES)).summary for lines in chunks]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        sum(
            split.n_records for split in resolve_split_boundaries(summaries, len(NAMES))
        )
        == 80_000
    )
    assert peak < 32 << 20


def test_empty_directory_and_header_only_file_return_no_rows(spark, tmp_path):
    assert read_fields(spark, str(tmp_path), NAMES).collect() == []
    (tmp_path / "pull.csv").write_text("a,b\n")
    assert read_fields(spark, str(tmp_path), NAMES).collect() == []
