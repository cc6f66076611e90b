"""Small synthetic corpora for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key node root block words fingerprint text_hash length count score doc offset".split()


def prose(seed, n_words, syllables="ka lo mi ren tus vä bo ne shi dar"):
    """Generate sentences of random words with one to three syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)]
    return " ".join(
        word.title() + "." if rng.random() < 0.1 else word for word in words
    )


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows covering nulls, blanks, very long text, ties and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, "1234 ... 56"),
        (904, "One"),
        (905, "ÄÖ İ ß\N{NO-BREAK SPACE}x \N{GRINNING FACE} 漢字 nul\0byte"),
        (906, prose("long", 30_000)),
        (907, "z" * 5000),
        (908, prose("twice", 60)),
        (908, prose("twice", 60)),
        (909, prose("one id", 50)),
        (909, prose("two texts", 50)),
        (None, prose("no id", 40)),
        (None, None),
        (-5, prose("negative", 30)),
    ]


def documents(spark, rows, partitions=3):
    """Build a document table from ``(doc_id, text[, lang])`` rows, adding the conflicting columns."""
    padded_rows = [
        (*row, None)[:3] + (None, row[1] and len(row[1]) or None) for row in rows
    ]
    df = spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(partitions)
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS])


def save_tables(output_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
