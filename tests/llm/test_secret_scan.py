"""All credentials in these tests are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from playmart.llm import crf, queries
from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.secret_scan import (
    generate_training_examples,
    fit_tagger,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_rows_equal

SECRET_KEY_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_KEY_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return fit_tagger(
        generate_training_examples(queries.read_table(spark, medium_dir, "documents"))
    )


def assert_patterns_are_reported(spark, data_dir):
    expected = []
    for row in queries.read_table(spark, data_dir, "documents").collect():
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, row.text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        serialized = ",".join(span[2] for span in spans)
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    actual = queries.secret_spans(spark, data_dir).collect()
    pattern_spans = (
        ",".join(s for s in row.spans.split(",") if "tagged" not in s) for row in actual
    )
    assert_rows_equal(
        [(*row[:5], spans) for row, spans in zip(actual, pattern_spans)], expected
    )


def test_pattern_spans(spark, corpus):
    assert_patterns_are_reported(spark, corpus)


def test_pattern_span_boundary_cases(spark, tmp_path):
    texts = [
        f"é😀 token = \"{'ab12' * 10}\" and PASSWORD:abcdef, passwd=abcde",
        "secret: token: abcdefgh apikey'  =  'a.b-c_d/e+f= toKen=abcdefgh",
        f"AKIA{'Z' * 15} AKIA{'Z' * 16} xAKIAAKIA{'1' * 30}",
        f"{'f' * 23} {'f' * 24} {'F' * 24}",
        f"{generate_text(1, 150_000)} api_key={'0' * 30}",
    ]
    assert_patterns_are_reported(spark, write_documents(tmp_path, enumerate(texts)))


def test_reports_full_assignment_but_redacts_only_value(spark, tagger):
    df = documents(spark, [(1, f"é token = \"{'ab12' * 10}\" ok")])
    spans = scan_secrets(df, tagger).first().secrets
    assert list(map(tuple, spans)) == [("assign", 11, 51, 2), ("hex", 11, 51, 11)]
    assert redact_secrets(df, tagger).first().text == 'é token = "[SECRET]" ok'


def test_precision_and_recall_on_held_out_examples(spark, tagger, small_dir):
    examples = generate_training_examples(
        queries.read_table(spark, small_dir, "documents"), 1500, seed=77
    )
    df = documents(spark, enumerate(example.text for example in examples))
    predicted = {
        (row.doc_id, offset)
        for row in scan_secrets(df, tagger).collect()
        for span in row.secrets
        for offset in range(span.start, span.end)
    }
    expected = {
        (n, offset)
        for n, (_, spans) in enumerate(examples)
        for s in spans
        for offset in range(*s)
    }
    assert len(predicted & expected) > 0.97 * len(expected) and len(
        predicted & expected
    ) > 0.97 * len(predicted)


def test_tagger_detects_secrets_missed_by_patterns(spark, tagger):
    cases = {
        "clone it with {} today": "ghp_" + "x7Qp2LmZ9aB4" * 3,
        "Ü pwd = '{}' next": "tiger2041",
        "curl -H Authorization: Bearer {}": "Zk3mQ8vT1xYb7Lw0Rj5nHs2Dc9",
    }
    texts = [
        f"{generate_text(1, 20)} {template.format(secret)}"
        for template, secret in cases.items()
    ]
    rows = (
        scan_secrets(documents(spark, enumerate(texts)), tagger)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.secrets
    ]
    assert actual == [("tagged", secret) for secret in cases.values()]


def test_no_false_positives_on_clean_documents(spark, tagger, large_dir):
    clean_df = queries.read_table(spark, large_dir, "documents").filter(
        "text NOT ILIKE '%token%'"
    )
    assert scan_secrets(clean_df, tagger).filter("size(secrets) > 0").count() == 0


def test_redaction(spark, tagger):
    rows = [
        (1, f"é token = \"{'ab12' * 10}\" ok"),
        (None, None),
        (3, ""),
        (3, ""),
        (4, " plain "),
    ]
    df = with_clashing_columns(documents(spark, rows))
    redacted_df = redact_secrets(df, tagger)
    assert redacted_df.dtypes == df.dtypes
    expected_df = documents(spark, [(1, 'é token = "[SECRET]" ok'), *rows[1:]])
    assert_rows_equal(redacted_df.select(expected_df.columns), expected_df)
    assert_clashing_columns_preserved(redacted_df)
    assert scan_secrets(redacted_df, tagger).filter("size(secrets) > 0").isEmpty()


def path_score(emissions, transitions, tags):
    padded_tags = [crf.OUTSIDE, *tags, crf.OUTSIDE]
    emission_scores = emissions[range(len(tags)), list(tags)]
    return emission_scores.sum() + transitions[padded_tags[:-1], padded_tags[1:]].sum()


@pytest.mark.parametrize("lead_of_outside", [0, 2, 5])
def test_viterbi_finds_highest_scoring_path(lead_of_outside):
    rng = np.random.default_rng(lead_of_outside)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    emissions = 2 * rng.standard_normal((offsets[-1], 3)) + [lead_of_outside, 0, 0]
    transitions = rng.standard_normal((3, 3))
    tags = crf.viterbi(emissions, transitions, offsets)
    for start, end in zip(offsets, offsets[1:]):
        paths = product(range(3), repeat=end - start)
        best_path = max(
            paths, key=lambda path: path_score(emissions[start:end], transitions, path)
        )
        assert tuple(tags[start:end]) == best_path
