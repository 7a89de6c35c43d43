import pytest

import corpus_pipeline
from playmart.llm import bpe
from playmart.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_preserved,
    edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
    write_documents,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(20)}
    # This key is synthetic test data.
    text_with_secret = f"{generate_text(20, 99)} token={'ab12' * 10}"
    rows = [(doc_id, clean_texts[doc_id], "a") for doc_id in range(5)]
    rows += [
        (doc_id, f"{clean_texts[doc_id]}\nFollow us", "b") for doc_id in range(5, 20)
    ]
    rows += [
        (20, text_with_secret, "a"),
        (21, clean_texts[0], "b"),
        (22, clean_texts[1] + " more", "b"),
        (23, "too short", "a"),
        (24, "buy it now " * 40, "a"),
        (25, None, None),
    ]
    encoded_df = corpus_pipeline.run(spark, write_documents(tmp_path, rows))
    result = encoded_df.withColumn(
        "text", bpe.decode("token_ids", bpe.Vocabulary.load())
    ).collect()

    expected = clean_texts | {20: f"{generate_text(20, 99)} token=[SECRET]"}
    assert all(row.round_trips and row.text == expected[row.doc_id] for row in result)
    assert {row.doc_id for row in result if row.source == "a"} == {*range(5), 20}
    assert [sum(row.source == source for row in result) for source in "ab"] == [15, 6]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), (None, generate_text(9, 70), None)])
    )
    result_df = materialize(stage(spark, materialize(df), ""))
    if stage is corpus_pipeline.encode:
        assert result_df.filter("round_trips").count() == df.count()
    else:
        assert result_df.dtypes == df.dtypes
        assert_clashing_columns_preserved(result_df)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
