"""License detection using prioritized regex rules.

The scan is a single narrow transformation using built-in Spark functions, with no shuffle. Rules
are passed as one array literal instead of hundreds of expressions to keep the query plan small.
A keyword prefilter limits which patterns run on each text.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import (
    with_fields_computed_once,
    let,
    sanitize_text,
    restore,
    stash_columns,
)
from playmart.llm.license_rules import RULES, Rule

# Any non-alphanumeric ASCII character. A single space is already normalized, so it is not replaced.
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_IRREGULAR_GAP = f"{_SEPARATOR}(?:{_SEPARATOR}+|(?<! ))"
# The marker is a separator character, so it cannot occur inside a token.
_MATCH_MARKER = "!"

_PHRASE_PRIORITY = 70
_RULE_TYPE = (
    "array<struct<label: string, keywords: array<string>, pattern: string, priority: int,"
    " place: int, is_phrase: boolean>>"
)


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Detect the licenses mentioned in each row's `text`.

    When two matches overlap, the lower-priority one is suppressed. At equal priority, a match
    contained in another is suppressed, and for identical spans the earlier rule takes precedence.
    `phrases` maps plain lowercase phrases to labels. Phrase matches are always reported and never
    suppress other matches.

    Adds the following columns:

    - `n_words`: number of words in the normalized text.
    - `detections`, `phrase_matches`: arrays of (`start`, `end`, `label`, `priority`) in text
      order. Offsets are zero-based word indexes, and `end` is exclusive.
    - `labels`: sorted distinct labels from both arrays.
    - `score`: the highest match priority divided by 100.

    Returns one row per input row, regardless of its other columns. Null or empty text yields zero
    words, empty arrays and a score of 0. Runtime is linear in the text length.
    """
    rule_table = [(rule, False) for rule in rules] + [
        (Rule(label, max(phrase.split(), key=len), phrase, _PHRASE_PRIORITY), True)
        for phrase, label in (phrases or {}).items()
    ]
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text("text"), _IRREGULAR_GAP, " ")
    )
    df = stash_columns(documents, text="text")
    df = with_fields_computed_once(
        df, let(normalized_text, lambda text: _apply_rules(text, rule_table))
    )
    all_matches = F.concat("detections", "phrase_matches")
    return restore(
        df,
        documents,
        "n_words",
        "detections",
        "phrase_matches",
        labels=F.array_sort(F.array_distinct(all_matches["label"])),
        score=F.zeroifnull(F.array_max(all_matches["priority"])) / 100,
    )


def _apply_rules(text: Column, rule_table: Sequence[tuple[Rule, bool]]) -> Column:
    """Return a struct of the word count, detections and phrase matches for single-spaced `text`."""
    entries = [
        rule._asdict()
        | {
            "keywords": rule.keywords.split(),
            "pattern": f"(?i)(?<![^ ])(?:{rule.pattern})(?![^ ])",
            "place": rule_index,
            "is_phrase": is_phrase,
        }
        for rule_index, (rule, is_phrase) in enumerate(rule_table)
    ]
    all_rules = F.from_json(F.lit(json.dumps(entries)), _RULE_TYPE)
    keywords = sorted({keyword for entry in entries for keyword in entry["keywords"]})
    all_keywords = F.from_json(F.lit(json.dumps(keywords)), "array<string>")

    def prefilter_rules(matched_keywords: Column) -> Column:
        candidates = F.slice(
            all_rules,
            1,
            F.when(F.size(matched_keywords) > 0, len(entries)).otherwise(0),
        )
        return F.filter(
            candidates,
            lambda rule: F.arrays_overlap(rule["keywords"], matched_keywords),
        )

    def build_result(tokens: Column, matches: Column) -> Column:
        rule_matches = F.filter(matches, lambda match: ~match["is_phrase"])
        phrase_matches = F.filter(matches, lambda match: match["is_phrase"])
        return F.struct(
            F.when(text == "", 0)
            .otherwise(F.size(tokens))
            .cast("long")
            .alias("n_words"),
            _format_matches(let(rule_matches, _suppress_overlaps)).alias("detections"),
            _format_matches(phrase_matches).alias("phrase_matches"),
        )

    def scan_tokens(tokens: Column) -> Column:
        rules = let(F.array_intersect(tokens, all_keywords), prefilter_rules)
        matches = F.sort_array(
            F.flatten(F.transform(rules, lambda rule: _find_rule_matches(text, rule)))
        )
        return let(matches, lambda sorted_matches: build_result(tokens, sorted_matches))

    return let(F.split(F.lower(text), " "), scan_tokens)


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Find a rule's matches, marking the first word of each to get all offsets in one pass."""

    def build_match(start: Column, matched_text: Column) -> Column:
        end = start + F.size(F.split(matched_text, " "))
        rule_fields = (
            rule[name].alias(name)
            for name in ("label", "priority", "place", "is_phrase")
        )
        return F.struct(start.alias("start"), end.alias("end"), *rule_fields)

    def locate_matches(matched_texts: Column) -> Column:
        search_text = F.when(F.size(matched_texts) > 0, text).otherwise("")
        marked_tokens = F.split(
            F.regexp_replace(search_text, rule["pattern"], F.lit(f"{_MATCH_MARKER}$0")),
            " ",
        )
        starts = F.transform(
            marked_tokens, lambda token, i: F.when(token.startswith(_MATCH_MARKER), i)
        )
        return F.zip_with(F.array_compact(starts), matched_texts, build_match)

    return let(F.regexp_extract_all(text, rule["pattern"], 0), locate_matches)


def _suppress_overlaps(matches: Column) -> Column:
    """Drop matches suppressed by an overlapping match. `matches` must be sorted by start offset.

    A rule starts at most one match per word, so the array indexes of two overlapping matches
    differ by less than (number of matched rules) x (longest match in words). Only matches within
    that radius are compared.
    """

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        is_longer = other["end"] - other["start"] > match["end"] - match["start"]
        wins_tiebreak = contains & (is_longer | (other["place"] < match["place"]))
        return F.when(other["priority"] == match["priority"], wins_tiebreak).otherwise(
            overlaps & (other["priority"] > match["priority"])
        )

    def filter_matches(radius: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            neighbors = F.slice(
                matches, F.greatest(i + 1 - radius, F.lit(1)), 2 * radius + 1
            )
            return ~F.exists(neighbors, lambda other: suppresses(other, match))

        return F.filter(matches, should_keep)

    max_match_length = F.array_max(
        F.transform(matches, lambda match: match["end"] - match["start"])
    )
    return let(
        F.size(F.array_distinct(matches["place"])) * max_match_length, filter_matches
    )


def _format_matches(matches: Column) -> Column:
    fields = ("start", "end", "label", "priority")
    return F.transform(
        matches, lambda match: F.struct(*(match[name].alias(name) for name in fields))
    )
