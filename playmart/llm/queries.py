"""Report queries that run the corpus operators on a data directory, one row per input record.

Large outputs are summarized as counts and digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe
from playmart.llm.chosen_path import ChosenPaths, link_near_duplicates
from playmart.llm.embedding_dedup import link_embeddings
from playmart.llm.licenses import scan_licenses
from playmart.llm.mixing import cyclic_weights, plan_mix
from playmart.llm.quality import assess_quality
from playmart.llm.secret_scan import PATTERNS, TAGGED, format_spans, scan_secrets
from playmart.llm.site_style import extract_main_text
from playmart.llm.suffix_tree import score_texts

SOURCE_WEIGHTS = (5, 2, 1)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95) and duplicate cluster."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), 0.95)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on a 90% split."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    scores = score_texts(read_table(spark, data_dir, "documents"), is_training)
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_in_context"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% similarity over four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return link_near_duplicates(documents, ChosenPaths(shingle_words=4))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and positions of the three most common phrases."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), phrases=LICENSE_PHRASES
    )
    matches = F.col("phrase_matches")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(matches).cast("long").alias("n_base"),
        F.array_min(matches["start"]).cast("long").alias("first_word"),
        F.array_max(matches["start"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 5, 2, 1."""
    mix_plan = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and the match count for each regex pattern."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != TAGGED)
    return scan_secrets(documents).select(
        "doc_id",
        *(count_spans(pattern.kind).alias(f"n_{pattern.kind}") for pattern in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(TAGGED).alias("n_tagged"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(
        documents, bpe.Vocabulary.load(), packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text with the site template removed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select(
        "page_id", "url", "text", n_chars, "n_template_blocks"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and keep decision after boilerplate removal."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return assess_quality(documents).drop("source", "text", "clean_text")
