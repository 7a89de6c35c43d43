"""Secret detection using regex patterns and a conditional random field (CRF) token tagger.

Pattern matches are always reported. The tagger is fitted on a bounded sample and has a few thousand
weights. Scanning is then a single map over Arrow batches, with no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import crf
from playmart.llm.arrays import flatten_bytes, text_batch_slices
from playmart.llm.columns import sanitize_text, replace_text, restore, stash_columns
from playmart.llm.secret_examples import generate_hard_negative, generate_secret
from playmart.llm.secret_features import tokenize

TAGGED = "tagged"

_EXCERPT_CHARS = 160


class SecretPattern(NamedTuple):
    """A regex rule whose `group` must end the match and have at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

_KINDS = (*(pattern.kind for pattern in PATTERNS), TAGGED)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    match_start: int


class Example(NamedTuple):
    """A training text labelled with the (start, end) code point offsets of its secrets."""

    text: str
    spans: Sequence[tuple[int, int]]


def fit_tagger(examples: Sequence[Example]) -> crf.Crf:
    """Fit the tagger to labelled texts."""
    texts = pa.array([example.text for example in examples], pa.string())
    tokens, (_, text_offsets) = tokenize(texts), flatten_bytes(texts)
    tags = np.full(len(tokens.starts), crf.OUTSIDE)
    for (text, spans), offset in zip(examples, text_offsets):
        for span in spans:
            start, end = (
                offset + len(text[:char_offset].encode()) for char_offset in span
            )
            start_token, end_token = np.searchsorted(
                tokens.starts, [start + 1, end]
            ) - (1, 0)
            tags[start_token], tags[start_token + 1 : end_token] = crf.BEGIN, crf.INSIDE
    return crf.fit(tokens.features, tags, tokens.offsets)


def generate_training_examples(
    documents: DataFrame, sample_size: int = 4000, seed: int = 0
) -> list[Example]:
    """Generate `sample_size` labelled examples from an unlabelled corpus.

    Short excerpts from up to `sample_size` documents provide background text. Synthetic secrets
    and hard negatives are injected into them, and any `PATTERNS` matches are labelled too.
    Sampling is deterministic given the texts and `seed`.
    """
    sample_hash = F.xxhash64("text", F.lit(seed))
    # Pre-filter so that the total number of candidates across tasks stays near the sample size.
    sample_fraction = 2 * sample_size / max(documents.count(), 1)
    start = (
        F.pmod("draw", F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    sample = (
        documents.select(sample_hash.alias("draw"), "text")
        .filter(
            (F.col("draw") / 2.0**64 + 0.5 <= sample_fraction) & (F.col("text") != "")
        )
        .select(
            "draw",
            F.substr(sanitize_text("text"), start, F.lit(_EXCERPT_CHARS)).alias(
                "excerpt"
            ),
        )
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
    )
    excerpts = [row.excerpt for row in sample.collect()] or [""]
    random = Random(seed)
    examples = []
    for i in range(sample_size):
        words = excerpts[i % len(excerpts)].split(" ")[
            : random.choice([0, 4, 30, 30, 30])
        ]
        if random.random() < 0.7:
            words.insert(random.randint(0, len(words)), generate_hard_negative(random))
        split_index = random.randint(0, len(words))
        separator = random.choice("  \n")
        head = " ".join(words[:split_index]) + separator
        tail = separator + " ".join(words[split_index:])
        prefix, secret, suffix = (
            generate_secret(random) if random.random() < 0.6 else ("", "", "")
        )
        start = len(head + prefix)
        tail_start = len(head + prefix + secret + suffix)
        spans = [(start, start + len(secret))] if secret else []
        for offset, part in ((0, head), (tail_start, tail)):
            matches = (
                span
                for pattern in PATTERNS
                for span in _find_pattern_matches(pattern, part)
            )
            spans += [(offset + span.start, offset + span.end) for span in matches]
        examples.append(
            Example((head + prefix + secret + suffix + tail).rstrip(), spans)
        )
    return examples


def scan_secrets(documents: DataFrame, tagger: crf.Crf | None = None) -> DataFrame:
    """Scan `text` and add a `secrets` column: an array of (`kind`, `start`, `end`, `match_start`).

    Offsets are in code points and `end` is exclusive. `PATTERNS` matches are always reported with
    their pattern's kind. Tagger spans not covered by a match are reported as `tagged`. If no tagger
    is given, one is fitted on `generate_training_examples`. Spans are sorted by `match_start`, then
    by kind in declaration order.

    `start` is the offset of the secret value and `match_start` is that of the full match. They
    differ only for assignments, where the match includes the variable name.

    Returns one row per input row, regardless of other columns. Null or empty text has no secrets.
    """
    tagger = tagger or fit_tagger(generate_training_examples(documents))
    span_type = pa.struct(
        dict.fromkeys(_Span._fields, pa.int64()) | {"kind": pa.string()}
    )

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, match_start: long>>"
    )
    def detect_secrets(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_secret_spans(texts, tagger)
        for spans in spans_by_row.values():
            spans.sort(key=lambda span: (span.match_start, _KINDS.index(span.kind)))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(span_type),
        )

    working_df = stash_columns(documents, text=sanitize_text("text"))
    return restore(
        working_df, documents, secrets=detect_secrets.asNondeterministic()("text")
    )


def redact_secrets(
    documents: DataFrame, tagger: crf.Crf | None = None, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the values detected by `scan_secrets` with `mask`, preserving all rows and columns.

    Overlapping spans are merged into one mask. Null texts and texts without secrets are unchanged.
    """
    tagger = tagger or fit_tagger(generate_training_examples(documents))

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        results: list[str | None] = [None] * len(texts)
        for row, spans in _find_secret_spans(texts, tagger).items():
            text, parts, cursor = texts[row].as_py(), [], 0
            for _, start, end, _ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], mask]
                cursor = max(cursor, end)
            results[row] = "".join([*parts, text[cursor:]])
        return pa.array(results, pa.string())

    working_df = stash_columns(
        documents,
        text="text",
        changed=redact_texts.asNondeterministic()(sanitize_text("text")),
    )
    return replace_text(working_df, documents, F.coalesce("changed", "text"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:match_start:end`."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["match_start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _find_secret_spans(texts: pa.Array, tagger: crf.Crf) -> dict[int, list[_Span]]:
    """Map row indices to their spans, sorted by `start`. Rows without secrets are omitted."""
    spans_by_row = defaultdict(list)
    for pattern in PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern)
        ).to_pylist():
            spans_by_row[row] += _find_pattern_matches(pattern, texts[row].as_py())
    for batch_slice in text_batch_slices(texts, 1 << 20):
        for row, start, end in _predict_spans(texts[batch_slice], tagger):
            spans_by_row[batch_slice.start + row].append(
                _Span(TAGGED, start, end, start)
            )
    return {
        row: list(_drop_covered_spans(spans))
        for row, spans in spans_by_row.items()
        if spans
    }


def _find_pattern_matches(pattern: SecretPattern, text: str) -> Iterator[_Span]:
    for match in re.finditer(pattern.pattern, text, re.ASCII):
        if len(match[pattern.group]) >= pattern.min_length:
            yield _Span(pattern.kind, *match.span(pattern.group), match.start())


def _drop_covered_spans(spans: list[_Span]) -> Iterator[_Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != TAGGED or span.end > max_end:
            max_end = max(max_end, span.end)
            yield span


def _predict_spans(texts: pa.Array, tagger: crf.Crf) -> Iterator[tuple[int, int, int]]:
    """Return (row, start, end) for each span predicted by Viterbi decoding."""
    tokens = tokenize(texts)
    emissions = tagger.emissions(feature.values for feature in tokens.features)
    tags = crf.viterbi(emissions, tagger.transitions, tokens.offsets)
    is_secret = tags != crf.OUTSIDE
    continues_span = np.append(tags == crf.INSIDE, False) & np.append(False, is_secret)
    continues_span[tokens.offsets] = False
    first_tokens, last_tokens = (
        np.flatnonzero(is_secret & ~c)
        for c in (continues_span[:-1], continues_span[1:])
    )
    rows = np.searchsorted(tokens.offsets, first_tokens, side="right") - 1

    data, text_offsets = flatten_bytes(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = (
        text_offsets[rows],
        tokens.starts[first_tokens],
        tokens.starts[last_tokens] + tokens.lengths[last_tokens],
    )
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in byte_offsets
    )
    return zip(
        rows.tolist(), (starts - text_starts).tolist(), (ends - text_starts).tolist()
    )
