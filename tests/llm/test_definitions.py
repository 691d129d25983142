"""Compare SQL-expressible queries with their SQL definitions on a sample corpus plus synthetic edge-case rows."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelbook.definitions import load_sql_definition
from funnelbook.llm import queries
from tests.support import assert_same_rows

QUERIES_WITH_DEFINITIONS = [
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.repeat_removal,
    queries.embedding_clusters,
]


@pytest.mark.parametrize("query", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dir, tmp_path, query):
    tables = {
        name: pq.read_table(data_dir / f"sf0.001/{name}.parquet")
        for name in ("documents", "embeddings")
    }
    vector = tables["embeddings"]["embedding"][0].as_py()
    vectors = [None, [0.0] * 64, [math.nan, *vector[1:]], [None, *vector[1:]]]
    vectors += [[vector[0] + step / 5, *vector[1:]] for step in range(5)]
    edge_case_rows = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate([None, "", "A b", "a\vB", "é" * 101], 1)
        ],
        "embeddings": [
            {"vec_id": -n, "embedding": embedding}
            for n, embedding in enumerate(vectors, 1)
        ],
    }
    connection = duckdb.connect()
    for name, table in tables.items():
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows[name], table.schema)]
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
        connection.register(name, table)

    result = query(spark, str(tmp_path)).toArrow()
    expected = connection.sql(load_sql_definition(query.__name__)).to_arrow_table()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        zip(*result.to_pydict().values()), zip(*expected.to_pydict().values())
    )
