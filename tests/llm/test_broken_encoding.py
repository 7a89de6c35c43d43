"""Parquet does not validate UTF-8 strings, and an invalid byte must not fail a job."""

import pytest
from pyspark.sql import functions as F

from playmart.llm import bpe
from playmart.llm.chat import format_conversations, extract_targets
from playmart.llm.chosen_path import link_near_duplicates
from playmart.llm.licenses import scan_licenses
from playmart.llm.mixing import cyclic_weights, plan_mix
from playmart.llm.quality import assess_quality
from playmart.llm.secret_scan import (
    generate_training_examples,
    fit_tagger,
    redact_secrets,
    scan_secrets,
)
from playmart.llm.site_style import extract_main_text
from playmart.llm.suffix_tree import score_texts
from tests.llm.support import generate_text

# The corrupted texts and the credential in them are synthetic test data.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 \x80\x80 password=made.up.1 \xff\xfe "
    + generate_text(1, 60).encode()
    + b" cut \xf0\x9f",
    b"caf\xe8 \xf0 released under the MIT license \xc3",
    b"caf\xe9 \xf1 released under the MIT license \xc4",
]


def table(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    return df.withColumns(
        {"text": F.col("text").cast("string"), "source": F.lit("crawl")}
    )


def assert_read_as_replacement_characters(spark, operator):
    def run_operator(texts):
        return sorted(operator(table(spark, texts).coalesce(1)).drop("text").collect())

    assert run_operator(INVALID_UTF8_TEXTS) == run_operator(
        text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS
    )


def page_texts(documents):
    pages_df = documents.select("doc_id", F.lit("//a.example/").alias("url"), "text")
    extracted_df = extract_main_text(pages_df.withColumnRenamed("text", "html"))
    return extracted_df.select("doc_id", F.col("text").alias("main"))


def chat_targets(documents):
    turns_df = documents.selectExpr(
        "0 AS conv_id", "doc_id AS turn", "'assistant' AS role", "text"
    )
    targets = extract_targets(F.col("text"), F.col("loss_spans"))
    return format_conversations(turns_df).select("loss_spans", targets)


OPERATORS = {
    "quality": assess_quality,
    "licenses": scan_licenses,
    "mixing": lambda documents: plan_mix(documents, cyclic_weights([1])),
    "duplicates": link_near_duplicates,
    "scores": lambda documents: score_texts(documents, F.lit(True)),
    "tokens": lambda df: bpe.encode_documents(df, bpe.Vocabulary.load(), decoded=True),
    "pages": page_texts,
    "chat": chat_targets,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_bytes_are_read_as_replacement_characters(spark, name):
    assert_read_as_replacement_characters(spark, OPERATORS[name])


def test_detects_and_redacts_secrets_in_invalid_utf8(spark):
    corrupted_df = table(spark, INVALID_UTF8_TEXTS)
    tagger = fit_tagger(generate_training_examples(corrupted_df, sample_size=500))
    assert_read_as_replacement_characters(spark, lambda df: scan_secrets(df, tagger))
    redacted = redact_secrets(corrupted_df, tagger).filter("doc_id = 0").first().text
    assert redacted.startswith("caf� �� password=[SECRET] ")
