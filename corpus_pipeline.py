"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import bpe
from playmart.llm.chosen_path import drop_near_duplicates
from playmart.llm.columns import sanitize_text
from playmart.llm.mixing import cyclic_weights, mix_sources
from playmart.llm.quality import filter_documents
from playmart.llm.queries import SOURCE_WEIGHTS, read_table
from playmart.llm.secret_scan import redact_secrets
from playmart.scratch import replace_materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive and heavily stripped documents.

    Null and empty texts are dropped. Rows without a source are treated as one source, and
    duplicate rows get the same result.
    """
    return filter_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group.

    Duplicate ids are reduced to one row. Rows with no id or no words never count as duplicates.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with `[SECRET]`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    Rows with no words are dropped. Rows without a source are treated as one source, and duplicate
    rows are sampled as a unit.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `source`, `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the ids decode back to the sanitized text. Null text has no tokens.
    """
    texts = docs.select("doc_id", "source", "text")
    encoded = bpe.encode_documents(texts, bpe.Vocabulary.load(), decoded=True)
    round_trips = encoded["decoded"] == sanitize_text("text")
    return encoded.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
