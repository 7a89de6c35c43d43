import re

import pytest

from playmart.llm import queries
from playmart.llm.license_rules import RULES, Rule
from playmart.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_clashing_columns_preserved,
    run_sql_definition,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_executed_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GPLv2 or later": ["gpl-2-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 3"
    " of the License, or (at your option) any later version.": ["gpl-3-or-later"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa-4"],
    "Creative Commons Attribution-NoDerivatives": ["cc-by-nd"],
    "creativecommons.org/licenses/by-sa/2.5/": ["cc-by-sa-2.5"],
    "Mozilla Public License, v. 2.0 or the 3-clause BSD license": [
        "bsd-3-clause",
        "mpl-2",
    ],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "This text may not be used to train AI.": ["no-ai-training"],
    "The general public saw an Apache helicopter at MIT, mit Freunden.": [],
}


@pytest.fixture(scope="module")
def scanned_notices(spark):
    texts = [
        f"{generate_text(n, 30)} {notice}\n{generate_text(n, 5)}"
        for n, notice in enumerate(NOTICES)
    ]
    return scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()


def test_phrases_match_sql(spark, corpus):
    actual = queries.license_scan(spark, corpus).collect()
    assert_rows_equal(
        [row[:6] for row in actual], run_sql_definition(corpus, "license_phrases")
    )
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_reports_most_specific_license(scanned_notices):
    assert dict(zip(NOTICES, (row.labels for row in scanned_notices))) == NOTICES


def test_keyword_prefilter_and_bounded_comparisons_match_brute_force(scanned_notices):
    def suppresses(other, match):
        (other_start, other_end, other_priority, other_index), (
            start,
            end,
            priority,
            index,
        ) = (other, match)
        if other_priority != priority:
            return other_priority > priority and other_start < end and start < other_end
        return (
            other_start <= start
            and end <= other_end
            and (other_end - other_start, -other_index) > (end - start, -index)
        )

    patterns = [
        re.compile(f"(?ai)(?<![^ ])(?:{rule.pattern})(?![^ ])") for rule in RULES
    ]
    for row in scanned_notices:
        text = " ".join(
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", row.text)
        )
        matches = [
            (
                text.count(" ", 0, m.start()),
                text.count(" ", 0, m.end()) + 1,
                rule.priority,
                index,
            )
            for index, rule in enumerate(RULES)
            for m in patterns[index].finditer(text)
        ]
        expected = [
            m[:3] for m in matches if not any(suppresses(other, m) for other in matches)
        ]
        assert [(d.start, d.end, d.priority) for d in row.detections] == sorted(
            expected
        )


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = [
        Rule("inner", "b", "b", 50),
        Rule("outer", "b", "a b c", 50),
        Rule("twin", "a", "a b c", 50),
        Rule("beside", "d", "c d", 50),
        Rule("weak", "f", "e f g", 10),
        Rule("strong", "h", "g h", 90),
    ]
    (row,) = scan_licenses(documents(spark, [(1, "A, b c d e f g h")]), rules).collect()
    assert row.detections == [
        (0, 3, "outer", 50),
        (2, 4, "beside", 50),
        (6, 8, "strong", 90),
    ]
    assert row.score == 0.9


def test_detects_many_notices_in_one_document(spark):
    df = with_clashing_columns(documents(spark, [(None, "CC BY-NC 4.0. " * 20_000)]))
    scanned_df = scan_licenses(df)
    assert [detection.start for detection in scanned_df.first().detections] == list(
        range(0, 100_000, 5)
    )
    assert_clashing_columns_preserved(scanned_df)


def test_scan_uses_no_shuffle_or_python_udfs(spark, small_dir):
    plan = get_executed_plan(queries.license_scan(spark, small_dir))
    assert "EvalPython" not in plan and "Exchange" not in plan
