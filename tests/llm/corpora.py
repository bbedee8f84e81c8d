"""Small synthetic test corpora whose words are generated from random letters."""

import string
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.feeds import create_df

SCHEMA = "doc_id bigint, text string, source string"

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "queue",
    "ticket",
    "rank",
    "sender",
    "words",
    "lot",
    "a.b",
)

_VOCABULARY_RNG = Random(0)
VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(string.ascii_lowercase, k=_VOCABULARY_RNG.randint(2, 8))
    )
    for _ in range(3000)
]


def words(count: int, seed: int) -> list[str]:
    return Random(seed).choices(VOCABULARY, k=count)


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def create_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(
        spark, SCHEMA, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, blank and huge texts, and duplicate rows and IDs."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (None, prose(30, 1), "web"),
        (None, None, None),
        (4, prose(30, 2), "books"),
        (4, prose(30, 2), "books"),
        (5, prose(30, 3), "books"),
        (5, prose(30, 4), None),
        (-6, "😀 İstanbul Straße ÉCOLE 漢字", "ñ"),
        (2**62, prose(60_000, 5), "web"),
        (7, "x" * 200_000, "web"),
    ]


def add_conflicting_columns(documents_df: DataFrame, *extra_columns: str) -> DataFrame:
    return documents_df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def column(df: DataFrame, name: str, key: str = "doc_id") -> list:
    """Collect the values of column `name`, ordered by `key`."""
    return [
        row[1] for row in sorted(df.select(key, name).collect(), key=lambda row: row[0])
    ]


def stored(corpus_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
