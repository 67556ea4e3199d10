import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm import corpora

# Column names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "target shard part copies size greatest count spans score lang_pred matches n_words n_hit removed kept ids offset "
    "component_id n_shingles digest bucket term word whole place draw rank signatures start open a b a.b"
).split()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd"), corpora.EDGE_CASE_TEXTS, corpora.BENCHMARK
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write_corpus(tmp_path_factory.mktemp("none"), {}, [])


@pytest.fixture(params=["sample_folder", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tidy_texts():
    """Return the texts of `untidy_documents` after dropping null IDs and deduplicating by `doc_id`."""
    return {
        1: corpora.random_text(90, 1),
        2: "zz " + corpora.random_text(90, 1),
        3: None,
        4: corpora.random_text(60, 2, "fr"),
    }


@pytest.fixture(scope="session")
def untidy_documents(spark, tidy_texts):
    """Return documents with a null ID, duplicate rows, an ID with multiple texts, and conflicting column names."""
    rows = [
        *tidy_texts.items(),
        (1, tidy_texts[1]),
        (2, "aa"),
        (2, None),
        (3, None),
        (None, tidy_texts[4]),
    ]
    labelled_rows = [
        (doc_id, text, {1: "en", 4: "fr"}.get(doc_id), None, None)
        for doc_id, text in rows
    ]
    extra_columns = {
        name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(labelled_rows, corpora.DOCUMENTS).withColumns(
        extra_columns
    )
