"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millwright.llm.queries import sql_statement
from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "block",
    "size",
    "count",
    "words",
    "lines",
    "place",
    "shard",
    "slot",
    "file",
    "target",
    "length",
    "n_words",
    "n_tokens",
    "removed",
    "dropped_lines",
    "epoch",
    "repeats",
    "_metadata",
    "_salt",
    "a.b",
)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and a duplicate. IDs start at 9000."""
    rng = random.Random(0)
    duplicate_row = (9005, " ".join(random_words(rng, 60)), "en", "web")
    long_text = "\n".join(" ".join(random_words(rng, 20, 10**6)) for _ in range(3000))
    return [
        (9000, None, "en", "web"),
        (9001, "", None, "web"),
        (9002, " \t\r\n\x0b\x0c", "en", None),
        (9003, long_text, "en", "books"),
        (9004, "x" * 70_000, "en", "books"),
        duplicate_row,
        duplicate_row,
        (9006, "Ünïcode wörds 😀 İ ß end\x00nul", "de", "web"),
        (None, " ".join(random_words(rng, 55)), None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def in_corpus_order(rows: list[tuple]) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs sorted by ID, nulls last."""
    return sorted({row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0]))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by `doc_id`, asserting that rows with the same ID match."""
    values_by_id = {}
    for doc_id, *values in df.select("doc_id", *columns).collect():
        value = values[0] if len(columns) == 1 else tuple(values)
        assert values_by_id.setdefault(doc_id, value) == value
    return values_by_id


def run_statement(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql_statement(name)))
