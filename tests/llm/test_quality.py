from playmart.llm import queries
from playmart.llm.quality import QualityRules, assess_quality, filter_documents
from tests.llm.support import (
    assert_clashing_columns_preserved,
    run_sql_definition,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, measure_shuffle_bytes

FOOTER = "Page {} of our shop, all prices include tax"
TERMS = generate_text(99, 200)


def shop(spark, source="shop"):
    rows = [
        (n, f"{generate_text(n, 90)}\n{FOOTER.format(n)}\n\n{TERMS}", source)
        for n in range(12)
    ]
    rows += [
        (20, f"{generate_text(20, 20)}\n{TERMS}", source),
        (21, f"{generate_text(21, 60)}\n  {FOOTER.format(7).upper()}\t", source),
        (22, f"{generate_text(22, 60)}\n{FOOTER.format(1)}", "elsewhere"),
    ]
    return documents(spark, rows)


def test_metrics_match_sql(spark, corpus):
    actual = queries.quality_verdicts(spark, corpus).collect()
    assert_rows_equal(
        [row[:7] for row in actual], run_sql_definition(corpus, "quality_measures")
    )
    assert all(row.kept is (not row.base_failed) for row in actual)


def test_removes_only_lines_repeated_within_a_host(spark):
    rows = {row.doc_id: row for row in assess_quality(shop(spark)).collect()}
    assert rows[3].clean_text == generate_text(3, 90) + "\n"
    assert (rows[3].kept, rows[3].n_removed_lines, rows[3].n_removed_words) == (
        True,
        18,
        209,
    )
    assert (rows[20].base_failed, rows[20].kept) == (False, False)
    assert rows[21].clean_text == generate_text(21, 60)
    assert rows[22].clean_text == rows[22].text


def test_line_is_removed_only_if_it_exceeds_both_thresholds(spark):
    for rules in (
        QualityRules(max_line_documents=13),
        QualityRules(max_line_share=0.95),
    ):
        assert (
            assess_quality(shop(spark), rules=rules)
            .filter("n_removed_lines > 0")
            .isEmpty()
        )


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    duplicates_df = documents(
        spark, [(n % 20, generate_text(1, 80)) for n in range(40)]
    )
    assert_rows_equal(filter_documents(duplicates_df), duplicates_df)


def test_unrelated_documents_do_not_affect_boilerplate_detection(spark, as_at_scale):
    unrelated_df = documents(
        spark, [(n, generate_text(n, 12), "shop") for n in range(100, 1500)]
    )
    actual = (
        assess_quality(shop(spark).union(unrelated_df)).filter("doc_id < 100").collect()
    )
    assert [row.doc_id for row in actual if not row.kept] == [20]
    assert_rows_equal(actual, assess_quality(shop(spark)))


def test_near_duplicates_lose_only_lines_shared_with_other_documents(spark):
    bodies = [
        f"{generate_text(1, 200)}\n{generate_text(n, 3)}" for n in range(100, 140)
    ]
    bodies += [generate_text(n, 60) for n in range(200, 212)]
    rows = [(n, f"{body}\n{FOOTER.format(n)}") for n, body in enumerate(bodies)]
    filtered_df = filter_documents(documents(spark, rows))
    assert_rows_equal(filtered_df.select("doc_id", "text"), enumerate(bodies))


def test_filters_documents_with_null_host_and_broadcast_disabled(spark, as_at_scale):
    df = with_clashing_columns(shop(spark, source=None))
    filtered_df = filter_documents(df)
    assert filtered_df.dtypes == df.dtypes
    rows = {row.doc_id: row for row in filtered_df.collect()}
    assert rows.keys() == {*range(12), 21, 22}
    assert (rows[21].text, rows[21].n_chars) == (
        generate_text(21, 60),
        len(generate_text(21, 60)),
    )
    assert_clashing_columns_preserved(filtered_df)


def test_assessment_uses_no_shuffle_or_python_udfs(spark, small_dir):
    plan = get_executed_plan(queries.quality_verdicts(spark, small_dir))
    assert "Python" not in plan and "ShuffleQueryStage" not in plan


def test_assessment_does_not_shuffle_document_text(spark, as_at_scale):
    texts = [f"{generate_text(n, 5000)}\n{FOOTER.format(n)}" for n in range(40)]
    result_df = assess_quality(documents(spark, enumerate(texts))).select(
        "kept", "n_removed_words"
    )
    assert measure_shuffle_bytes(spark, result_df.collect) < sum(map(len, texts)) / 4
    assert_rows_equal(result_df, [(True, 9)] * 40)
