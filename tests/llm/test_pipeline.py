import base64

import pytest

import corpus_pipeline
from lobbyledger.llm import queries
from lobbyledger.llm.frames import store
from tests.llm.corpora import documents, make_edge_case_rows, prose, save_tables

QUERIES = [
    queries.packed_pieces,
    queries.suffix_tree_scores,
    queries.archived_pages,
    queries.page_texts,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.document_languages,
    queries.secret_spans,
    queries.benchmark_overlap,
    queries.embedding_groups,
    corpus_pipeline.run,
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    # Fake credential for testing.
    secret = base64.b64encode(b"token=made-up-value").decode()
    benchmark_text = prose("leak", 30)
    rows = [(n, prose(n, 1500), "xx") for n in range(30)] + make_edge_case_rows()
    rows += [
        (100, "это совсем другой язык " * 9, None),
        (101, prose(3, 1500), "xx"),
        (102, prose(4, 1500) + " ka", "xx"),
        (103, f"{prose(103, 200)} {benchmark_text}", "xx"),
        (104, f"{prose(104, 900)} {secret}", "xx"),
    ]
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    input_dir = save_tables(
        tmp_path, documents=documents(spark, rows), benchmark=benchmark_df
    )

    docs_df = queries.read_table(spark, input_dir, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, input_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids.append({row.doc_id for row in removed_df.collect()})
        docs_df = output_df
    assert removed_ids[0] - {904} == {100, 900, 901, 902, 903, 905, 907, None}
    assert removed_ids[1:] == [{101, 102, 908}, {103}, set()]
    redacted = docs_df.where("doc_id = 104").first()
    assert redacted.text.endswith("[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    assert pieces_df.where("start = 0").count() == docs_df.count()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
