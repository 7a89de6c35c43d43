"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.sql_definitions import sql_definition

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    *"host draw weight rank count root node place bucket block fit changed main branches".split(),
    *("_salt", "_stowed_0", "_right_source", "a.b", "two words"),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an el in or ut".split()


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate synthetic words that rarely repeat, with `line_words` words per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (
            doc_id,
            text,
            "xx",
            source[0] if source else "site",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in records], DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(documents_table(rows))


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(documents_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, special characters, duplicates and one very long text."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two Words",
        "a a a a a a",
        "x y z\nx y z\n\n \nx y z \nX Y Z\r\nx y z",
        "İstanbul Kelvin ÉCOLE école no break wide space \x1c \x85 😀#*$%&|<>\x00",
        "Released under the MIT License; CC-BY-NC, cc by ncx. Apache License, Version 2.0",
        "under the mİt license, UNDER\nTHE_MIT...LICENSE apache license version 20",
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(2, 60) + "\n" + generate_text(2, 60),
        generate_text(3, 120_000) + "\ncc by nc\n" + generate_text(3, 30),
    ]
    rows = [
        (doc_id, text, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    return [*rows, rows[10], rows[0]]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(f"my {name}").alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.select(*(f"`{name}`" for name in CLASHING_NAMES)).collect()
    assert set(rows) == {tuple(f"my {name}" for name in CLASHING_NAMES)}


def run_sql_definition(data_dir: str, name: str, **tables: pa.Table) -> list[tuple]:
    """Run the library's SQL definition `name` in DuckDB against the documents in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        for view, table in tables.items():
            connection.register(view, table)
        return connection.execute(sql_definition(name)).fetchall()


def find_component_roots(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
