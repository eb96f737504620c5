import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return corpora.edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    corpora.documents(spark, odd_rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpora.documents(
        spark, [], "doc_id bigint, text string, lang string, source string"
    )
