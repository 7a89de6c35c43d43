"""Format conversations as training windows that fit a token budget, with a loss mask.

Uses only built-in Spark functions and shuffles the turns once. Each turn is rendered as

    ### Assistant: its text</turn>

followed by a newline. Template delimiters in the text are escaped, so they cannot inject or
terminate a turn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.columns import let, sanitize_text, word_count
from playmart.operators.joins import join_on

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
_ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}

# Escape backslashes first, so that every backslash in escaped text starts an escape sequence.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": r"\c"}

_TEMPLATE_TOKENS = 3
_LAST_SEGMENT = 2**63 - 1
_TURN_SORT_KEYS = ("unnumbered", "turn", "role", "text")


def turn_tokens(text: Column) -> Column:
    """Estimate a turn's token count as its word count plus the template overhead."""
    return word_count(text) + _TEMPLATE_TOKENS


def format_conversations(
    turns: DataFrame,
    *,
    max_tokens: int = 1024,
    context_tokens: int = 256,
    history_turns: int = 2,
    segment_turns: int = 4096,
    count_tokens: Callable[[Column], Column] = turn_tokens,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) into windows of whole turns.

    A new window starts every `max_tokens - context_tokens` tokens, based on the cumulative token
    count. Each window repeats the conversation's first system turn and, budget permitting, up to
    `history_turns` preceding turns. Repeated turns are excluded from the loss, so each assistant
    text is a target exactly once. Turns are never truncated: a window is `over_budget` only if a
    single turn plus the system turn exceeds the budget. A window also ends after every
    `segment_turns` turn numbers, so a very long conversation can be spread across tasks.

    The output columns are `conv_id`; `segment` and `window`, which order a conversation's windows;
    `text`; `loss_spans` (`start`, `end` in code points of `text`, end exclusive); `n_repeated`
    (the number of leading context-only turns); `n_tokens` and `over_budget`.

    Null texts and roles are treated as empty. Turns with a null number sort last, ties are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces no windows.
    """
    if not 0 <= context_tokens < max_tokens or not 0 <= history_turns <= segment_turns:
        raise ValueError(
            "context_tokens must be below max_tokens, history_turns within a segment"
        )
    df = _with_segment_context(turns, segment_turns, history_turns)
    df = _with_prefix_sums(df, count_tokens, history_turns).filter("own")

    stride = max_tokens - context_tokens
    end = F.col("piece.start") + F.col("piece.tokens")
    bucket = F.floor((end - 1) / stride)
    token_budget = max_tokens - F.zeroifnull(F.col("system_tokens"))
    # A turn that starts too far back in an earlier bucket needs a separate window.
    fits = F.col("piece.start") >= (bucket + 1) * stride - token_budget
    windows = df.groupBy(
        "conv_id", "segment", (2 * bucket + fits.cast("int")).alias("slot")
    ).agg(
        F.sort_array(F.collect_list("piece")).alias("pieces"),
        F.min_by(F.struct("system", "history"), "piece.position").alias("before"),
        F.max(end).alias("end"),
    )

    system_turn = F.col("before.system")
    min_start = F.col("end") - max_tokens + F.zeroifnull(system_turn["tokens"])
    history = F.filter(
        "before.history",
        lambda turn: (turn["start"] >= min_start) & ~turn.eqNullSafe(system_turn),
    )
    context = F.concat(F.array_compact(F.array(system_turn)), history)
    window_turns = F.concat("context", "pieces")
    n_tokens = F.aggregate(
        window_turns["tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    segment_spec = Window.partitionBy("conv_id", "segment").orderBy("slot")
    return windows.withColumn("context", context).select(
        "conv_id",
        "segment",
        (F.row_number().over(segment_spec) - 1).alias("window"),
        F.array_join(window_turns["written"], "").alias("text"),
        _loss_spans(F.col("context"), F.col("pieces")).alias("loss_spans"),
        F.size("context").alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > max_tokens).alias("over_budget"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of unescaped (`role`, `text`) structs."""

    def parse_turn(parts: Column) -> Column:
        label = F.substr(parts[0], F.lit(len(_OPEN) + 1))
        known_roles = (
            F.when(label == expected, role) for role, expected in _ROLE_LABELS.items()
        )
        custom_role = _unescape(
            F.substr(label, F.lit(2), F.length(label) - 2), _ROLE_ESCAPES
        )
        return F.struct(
            F.coalesce(*known_roles, custom_role).alias("role"),
            _unescape(parts[1], _TEXT_ESCAPES).alias("text"),
        )

    rendered_turns = F.array_remove(F.split(text, _CLOSE), "")
    return F.transform(
        rendered_turns, lambda turn: let(F.split(turn, _AFTER_ROLE, 2), parse_turn)
    )


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a window."""
    return F.transform(
        loss_spans,
        lambda span: _unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"]),
            _TEXT_ESCAPES,
        ),
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in escapes.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for raw, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def _render_turn(role: Column, text: Column) -> Column:
    labels = (F.when(role == name, label) for name, label in _ROLE_LABELS.items())
    label = F.coalesce(
        *labels, F.concat(F.lit("["), _escape(role, _ROLE_ESCAPES), F.lit("]"))
    )
    body = _escape(text, _TEXT_ESCAPES)
    return F.concat(F.lit(_OPEN), label, F.lit(_AFTER_ROLE), body, F.lit(_CLOSE))


def _with_segment_context(
    turns: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Assign turns to segments and copy context turns to later segments with `own` set to false."""
    turn_number = F.col("turn").cast("long")
    segment = F.call_function("div", turn_number, F.lit(segment_turns))
    df = turns.select(
        "conv_id",
        F.coalesce(segment, F.lit(_LAST_SEGMENT)).alias("segment"),
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    is_system = F.col("role") == "system"
    is_segment_tail = F.col("turn") % segment_turns >= segment_turns - history_turns
    history = df.filter(is_segment_tail & ~is_system).withColumn(
        "segment", F.col("segment") + 1
    )

    first_system = F.min(F.struct("segment", *_TURN_SORT_KEYS)).alias("system")
    system_turns = df.filter(is_system).groupBy("conv_id").agg(first_system)
    segments = df.select("conv_id", "segment").distinct()
    system_context = (
        join_on(segments, system_turns, ["conv_id"], "inner", null_safe=True)
        .filter(F.col("segment") > F.col("system.segment"))
        .select("conv_id", "segment", *(f"system.{name}" for name in _TURN_SORT_KEYS))
    )
    context = history.unionByName(system_context).withColumn("own", F.lit(False))
    return df.withColumn("own", F.lit(True)).unionByName(context)


def _with_prefix_sums(
    df: DataFrame, count_tokens: Callable[[Column], Column], history_turns: int
) -> DataFrame:
    """Render each turn as a `piece` struct with offsets, and add its system and history context."""
    segment_spec = Window.partitionBy("conv_id", "segment")
    preceding = segment_spec.orderBy(*_TURN_SORT_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Repartition before rendering to avoid shuffling both the raw and the rendered text.
    df = df.repartition("conv_id", "segment").withColumns(
        {
            "written": _render_turn(F.col("role"), F.col("text")),
            "tokens": F.greatest(count_tokens(F.col("text")), F.lit(1)).cast("long"),
        }
    )
    turn_struct = F.struct(
        F.count("*").over(preceding).alias("position"),
        F.zeroifnull(F.sum("tokens").over(preceding)).alias("start"),
        F.zeroifnull(F.sum(F.length("written")).over(preceding)).alias("first_char"),
        "tokens",
        "role",
        "written",
    )
    rendered_turns = df.select("conv_id", "segment", "own", turn_struct.alias("piece"))

    ordered_spec = segment_spec.orderBy("piece.position")
    system_turn = F.first(
        F.when(F.col("piece.role") == "system", F.col("piece")), ignorenulls=True
    )
    history = F.collect_list("piece").over(
        ordered_spec.rowsBetween(-max(history_turns, 1), -1)
    )
    full_frame = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rendered_turns = rendered_turns.withColumns(
        {
            "system": system_turn.over(full_frame),
            "history": F.slice(history, 1, history_turns),
        }
    )
    follows_system = F.col("system.position") < F.col("piece.position")
    return rendered_turns.withColumns(
        {
            "system_tokens": F.col("system.tokens"),
            "system": F.when(follows_system, F.col("system")),
        }
    )


def _loss_spans(context: Column, turns: Column) -> Column:
    header_length = len(_OPEN + _ROLE_LABELS["assistant"] + _AFTER_ROLE)

    def build_spans(offset: Column) -> Column:
        def build_span(turn: Column) -> Column:
            start = (turn["first_char"] + offset).cast("int")
            end = start + F.length(turn["written"]) - len(_CLOSE)
            return F.struct((start + header_length).alias("start"), end.alias("end"))

        return F.transform(
            F.filter(turns, lambda turn: turn["role"] == "assistant"), build_span
        )

    return let(
        F.length(F.array_join(context["written"], "")) - turns[0]["first_char"],
        build_spans,
    )
