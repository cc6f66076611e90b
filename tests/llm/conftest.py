import pytest

from tests.llm.corpora import documents, make_edge_case_rows, save_tables


@pytest.fixture(scope="session")
def sample_rows(spark, data_root):
    """Return ``(doc_id, text)`` rows from the smallest sample corpus, plus the edge-case rows."""
    df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    return [*map(tuple, df.select("doc_id", "text").collect()), *make_edge_case_rows()]


@pytest.fixture(scope="session")
def sample_dir(spark, data_root, sample_rows, tmp_path_factory):
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return save_tables(
        corpus_dir, documents=documents(spark, sample_rows), benchmark=benchmark
    )


@pytest.fixture(scope="session")
def no_rows_dir(spark, data_root, tmp_path_factory):
    names = ["documents", "benchmark", "pages", "embeddings", "labels"]
    tables = {
        n: spark.read.parquet(f"{data_root}/sf0.001/{n}.parquet").limit(0)
        for n in names
    }
    return save_tables(tmp_path_factory.mktemp("no_rows"), **tables)
