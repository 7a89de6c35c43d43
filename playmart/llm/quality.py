"""Quality filters for repetition within a document and boilerplate lines repeated across a host.

Uses only built-in Spark functions. Boilerplate detection operates on hashes alone. Text is only
shuffled if the per-document lists of lines to remove are too large to broadcast and `clean_text`
is used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import (
    WORD,
    with_fields_computed_once,
    let,
    sanitize_text,
    replace_text,
    restore,
    stash_columns,
    get_stashed_name,
    word_count,
    words,
)
from playmart.operators.joins import KeyDistribution, balanced_join, join_on
from playmart.scratch import materialize, release, replace_materialized

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 31
_SKETCH_SIZE = 128
_NEAR_DUPLICATE_THRESHOLD = 0.8

_DOCUMENT_KEYS = ("host", "document")
_LINE_KEYS = ("host", "line")

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_COLUMNS = (
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_removed_words",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents,
    regardless of host size. If `max_line_share` is set, the line must also appear in more than
    that fraction of the host's documents. A document is dropped if less than
    `min_remaining_share` of its words remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_share: float = 0.0
    min_remaining_share: float = 0.25


def assess_quality(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics, pass/fail flags and a boilerplate-free version of each row's `text`.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`).
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line in the text.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `base_failed`: the text has too few words or too many repeated words.
    - `kept`: not `base_failed`, and enough words remain after boilerplate removal.
    - `n_removed_lines`, `n_removed_words` and `clean_text`: results of boilerplate removal.

    Returns one row per input row. Null text has zero words, fails, and yields a null `clean_text`.
    Rows with a null host are treated as one host. Identical texts, including duplicate rows, count
    as one document, so copies are left to deduplication instead of being removed as boilerplate.
    For the same reason, a line is kept if it is only frequent due to one group of near-duplicates.
    """
    return restore(
        _apply_quality_rules(documents, host, rules),
        documents,
        *_METRIC_COLUMNS,
        *_RESULT_COLUMNS,
    )


def filter_documents(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return rows that pass `assess_quality`, with the input columns and boilerplate removed."""
    passed_df = _apply_quality_rules(documents, host, rules).filter("kept")
    return replace_text(passed_df, documents, F.col("clean_text"))


def _apply_quality_rules(
    documents: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    df = stash_columns(documents, host=host, text="text", document=F.xxhash64("text"))
    boilerplate_df = _find_boilerplate(df, rules)
    # Compute metrics before the join so the pass/fail checks after it do not need the text.
    metrics_df = with_fields_computed_once(df, _compute_metrics(sanitize_text("text")))
    metrics_df = with_fields_computed_once(
        metrics_df, _line_profile(sanitize_text("text"))
    ).drop("text")
    df = KeyDistribution(df, _DOCUMENT_KEYS).join(
        boilerplate_df, "left", null_safe=True, derived=metrics_df
    )
    text = F.col(get_stashed_name(documents, "text"))
    df = df.withColumns(_remove_lines(text, F.col("boilerplate")))
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    has_excess_boilerplate = (
        n_words - F.col("n_removed_words") < rules.min_remaining_share * n_words
    )
    return df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~has_excess_boilerplate}
    )


def _hash_lines(text: Column) -> Column:
    """Hash each line, ignoring case, whitespace and numeric values. Blank lines map to null."""
    without_spaces = F.replace(F.lower(text), F.lit(" "))
    normalized = F.regexp_replace(
        F.regexp_replace(without_spaces, r"[\t\x0B\f\r]+", ""), "[0-9]+", "0"
    )
    return F.transform(
        F.split(normalized, "\n"), lambda line: F.when(line != "", F.xxhash64(line))
    )


def _find_boilerplate(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `boilerplate` line hashes for each (`host`, `document`) that has any."""
    # Add a null sentinel line to every document; its count is the host's document count.
    line_hashes = F.array_union(
        _hash_lines(sanitize_text("text")), F.array(F.lit(None).cast("long"))
    )
    profiles_df = df.select(
        *_DOCUMENT_KEYS,
        line_hashes.alias("lines"),
        _bottom_k_sketch("text").alias("sketch"),
    )
    profiles_df = materialize(profiles_df.dropDuplicates(list(_DOCUMENT_KEYS)))
    occurrences_df = profiles_df.select(
        *_DOCUMENT_KEYS, F.explode("lines").alias("line")
    )
    frequent_df = _find_frequent_lines(occurrences_df, rules)
    candidates_df = balanced_join(
        occurrences_df.filter("line IS NOT NULL"),
        frequent_df,
        _LINE_KEYS,
        null_safe=True,
    )
    candidates_df = replace_materialized(frequent_df, candidates_df)

    confirmed_df = _filter_frequent_after_dedup(
        candidates_df, profiles_df.drop("lines"), rules
    )
    lines_to_remove_df = balanced_join(
        candidates_df, confirmed_df, _LINE_KEYS, "left_semi", null_safe=True
    )
    boilerplate_df = lines_to_remove_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list("line").alias("boilerplate")
    )
    boilerplate_df = materialize(boilerplate_df)
    release(profiles_df, candidates_df, confirmed_df)
    return boilerplate_df


def _find_frequent_lines(occurrences_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each (`host`, `line`) above the frequency thresholds, with one `example` document."""
    counts_df = occurrences_df.groupBy(*_LINE_KEYS).agg(
        F.count("*").alias("found"), F.min("document").alias("example")
    )
    counts_df = materialize(counts_df.filter(F.col("found") > rules.max_line_documents))
    host_sizes_df = counts_df.filter("line IS NULL").select(
        "host", F.col("found").alias("documents")
    )
    frequent_df = balanced_join(
        counts_df.filter("line IS NOT NULL"), host_sizes_df, ["host"], null_safe=True
    )
    frequent_df = frequent_df.filter(
        F.col("found") > rules.max_line_share * F.col("documents")
    )
    return replace_materialized(counts_df, frequent_df.select(*_LINE_KEYS, "example"))


def _filter_frequent_after_dedup(
    candidates_df: DataFrame, sketches_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return lines that remain frequent when their `example` and its near-duplicates count once."""
    pairs_df = candidates_df.groupBy(*_DOCUMENT_KEYS, "example").agg(
        F.collect_list("line").alias("lines")
    )
    pairs_df = join_on(pairs_df, sketches_df, _DOCUMENT_KEYS, "inner", null_safe=True)
    examples_df = sketches_df.toDF("host", "example", "example_sketch")
    pairs_df = balanced_join(
        pairs_df, examples_df, ["host", "example"], null_safe=True, costly=True
    )
    is_distinct = ~_are_near_duplicates(F.col("sketch"), F.col("example_sketch"))
    compared_df = pairs_df.select("host", "lines", is_distinct.alias("differs"))
    line_counts = compared_df.withColumn("line", F.explode("lines")).groupBy(
        *_LINE_KEYS
    )
    line_counts = line_counts.agg((1 + F.count_if("differs")).alias("found"))
    return materialize(
        line_counts.filter(F.col("found") > rules.max_line_documents).select(
            *_LINE_KEYS
        )
    )


def _bottom_k_sketch(text: Column | str) -> Column:
    """Build a bottom-k sketch that samples the text's word bigrams by keeping the smallest hashes."""

    def hash_bigrams(tokens: Column) -> Column:
        return F.transform(tokens, lambda token, i: F.hash(token, F.get(tokens, i + 1)))

    hashes = let(words(F.lower(sanitize_text(text))), hash_bigrams)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, _SKETCH_SIZE)


def _are_near_duplicates(left_sketch: Column, right_sketch: Column) -> Column:
    """Check whether the Jaccard similarity estimated from two sketches meets the threshold."""
    union_sketch = F.slice(
        F.sort_array(F.array_union(left_sketch, right_sketch)), 1, _SKETCH_SIZE
    )
    shared_hashes = F.array_intersect(
        union_sketch, F.array_intersect(left_sketch, right_sketch)
    )
    return F.size(shared_hashes) >= _NEAR_DUPLICATE_THRESHOLD * F.size(union_sketch)


def _line_profile(text: Column) -> Column:
    word_counts = F.transform(F.split(text, "\n"), lambda line: word_count(line))
    return F.struct(
        _hash_lines(text).alias("line_hashes"), word_counts.alias("line_words")
    )


def _remove_lines(text: Column, boilerplate_hashes: Column) -> dict[str, Column]:
    """Return columns for the cleaned text and the removed line and word counts.

    Requires the columns produced by `_line_profile`.
    """

    def is_boilerplate(i: Column) -> Column:
        return F.coalesce(
            F.array_contains(boilerplate_hashes, F.col("line_hashes")[i]), F.lit(False)
        )

    removed_word_counts = F.filter("line_words", lambda _, i: is_boilerplate(i))
    remaining_lines = F.filter(
        F.split(sanitize_text(text), "\n"), lambda _, i: ~is_boilerplate(i)
    )
    return {
        "n_removed_lines": F.size(removed_word_counts).cast("long"),
        "n_removed_words": F.aggregate(
            removed_word_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
        "clean_text": F.when(text.isNotNull(), F.array_join(remaining_lines, "\n")),
    }


def _compute_metrics(text: Column) -> Column:
    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(tokens: Column) -> Column:
        values = (
            F.size(tokens),
            F.length(F.array_join(tokens, "")),
            F.regexp_count(text, F.lit(_SYMBOL)),
            let(
                lines_with_words,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(tokens),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_METRIC_COLUMNS, values)
            )
        )

    return let(words(text), build_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed longs, with the hash in the high bits and the position in
    the low bits. Only the few with duplicate hashes are then compared by their actual words, so
    the count is exact even if hashes collide.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_positions(ngram: Column) -> Column:
        return F.sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1)

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - _WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _find_duplicate_items(
        F.transform(start_tokens, pack_ngram),
        lambda packed: F.shiftright(packed, _POSITION_BITS),
    )
    repeated_ngrams = _find_duplicate_items(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(repeated_ngrams, get_positions)))
    )


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate `key`. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (
                (key(item) == key(F.get(sorted_items, i - 1)))
                | (key(item) == key(F.get(sorted_items, i + 1)))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
