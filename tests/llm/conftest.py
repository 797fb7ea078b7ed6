from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import CONFLICTING_COLUMNS, Doc
from touchline.llm.queries import read_documents

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], pa.string())
)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> Callable[[Sequence[Doc]], str]:
    """Write documents to two Parquet files, adding columns that collide with the operators' internal column names."""

    def write_corpus(docs: Sequence[Doc]) -> str:
        table_dir = tmp_path_factory.mktemp("corpus") / "documents.parquet"
        table_dir.mkdir()
        defaults = dict.fromkeys(_SCHEMA.names, "extra")
        rows = [
            defaults
            | doc._asdict()
            | {"n_chars": None if doc.text is None else len(doc.text)}
            for doc in docs
        ]
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], _SCHEMA),
                table_dir / f"{part}.parquet",
            )
        return str(table_dir.parent)

    return write_corpus


@pytest.fixture(scope="session")
def stored(spark, corpus_dir) -> Callable[[Sequence[Doc]], DataFrame]:
    return lambda docs: read_documents(spark, corpus_dir(docs))


@pytest.fixture(scope="session")
def sample_docs(data_root) -> list[Doc]:
    table = pq.read_table(
        data_root / "sf0.01/documents.parquet", columns=list(Doc._fields)
    )
    return [Doc(**row) for row in table.to_pylist()]
