"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_DDL = "doc_id long, text string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "id",
        "key",
        "Key_",
        "node",
        "kept",
        "one_stays",
        "text_hash",
        "precedence",
        "_salt",
        "first",
        "size",
        "count",
    ),
    *(
        "shard",
        "slot",
        "row",
        "file",
        "path",
        "position",
        "block",
        "group",
        "target",
        "digest",
        "vector",
        "signs",
    ),
    *(
        "host",
        "rule",
        "verdict",
        "features",
        "start",
        "total",
        "pool",
        "page",
        "payload",
        "language",
        "score",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "\x00",
    "a\u00a0b\u2003c\x1cd\x85e",
    "İ ǅ ß 😀 \U0010ffff 日本語",
    "<s> </s> <unk> <0x0A>",
    "a  b\r\n\r\n   c ",
)


def table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(table(ddl, rows), ddl).withColumns(
        {name: lit(name) for name in CLASHING_NAMES}
    )


def write_table(folder: Path, name: str, ddl: str, rows: Iterable[tuple]) -> str:
    pq.write_table(table(ddl, rows), folder / f"{name}.parquet")
    return str(folder)


def query_duckdb(folder: Path, name: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'")
        return connection.sql(query).to_arrow_table()


def generate_random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node in `range(num_nodes)`."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        if b not in components[a]:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return components


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
