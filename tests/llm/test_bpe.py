import hashlib
import os
import struct
from random import Random

import pytest
from tokenizers import Tokenizer

from playmart.llm import bpe, queries
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def assert_encodes_like(tokenizer, spark, vocabulary, texts):
    encoded_df = bpe.encode_documents(
        documents(spark, enumerate(texts)).coalesce(2), vocabulary
    )
    rows = (
        encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))
        .toArrow()
        .to_pylist()
    )
    expected = tokenizer.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    assert len(rows) == len(texts) and all(
        row["decoded"] == row["text"] for row in rows
    )
    assert [
        r["text"][:40] for r, e in zip(rows, expected) if r["token_ids"] != e.ids
    ] == []


def test_digests_match_tokenizers_library(spark, library, corpus):
    expected = []
    for row in queries.read_table(spark, corpus, "documents").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (hashlib.sha256(content).hexdigest() for content in (packed, decoded))
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, corpus), expected)


def test_encoding_with_backtracking_matches_tokenizers_library(
    spark, vocabulary, library
):
    rng = Random(3)
    fragments = [
        *"aab e'sdt0019.-=_#",
        *(
            "  ",
            "\n",
            "\n\n",
            "\t",
            "\r\n",
            "\x0b",
            "\x1c",
            "\x00",
            "\x85",
            "\xa0",
            " ",
            "　",
        ),
        *(
            "'ll",
            "é",
            "’",
            "ß",
            "漢",
            "😀",
            "the",
            "ing",
            "<|endoftext|>",
            "<|endoftext",
        ),
    ]
    tokens = [token.decode(errors="ignore").strip() for token in vocabulary.tokens]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += ["".join(rng.choices(tokens, k=6)) for _ in range(4000)]
    texts += [
        pattern * n for pattern in (*"a-= 0.", "ab") for n in (*range(70), 100_001)
    ]
    assert_encodes_like(library, spark, vocabulary, texts)


def test_pretokenization_matches_tokenizers_library_for_every_code_point(
    spark, vocabulary, library
):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    samples = [f"{chr(code_point)}'s" for code_point in code_points]
    texts = ["".join(samples[i : i + 16]) for i in range(0, len(samples), 16)]
    assert_encodes_like(library, spark, vocabulary, texts)


def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary):
    id_lists = [None, [], [15496, None, -1, 99999, 50256], [127]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, ids array<int>")
    decoded_df = df.select("n", bpe.decode("ids", vocabulary))
    assert_rows_equal(decoded_df, enumerate(["", "", "Hello<|endoftext|>", "�"]))


def test_encoding_preserves_other_columns(spark, vocabulary):
    df = with_clashing_columns(documents(spark, [(None, None)]))
    encoded_df = bpe.encode_documents(
        df.withColumnRenamed("lang", "n_tokens"), vocabulary
    )
    assert_rows_equal(encoded_df.select("token_ids", "n_tokens"), [([], 0)])
    assert_clashing_columns_preserved(encoded_df)


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load("word_bpe_49k.json")
