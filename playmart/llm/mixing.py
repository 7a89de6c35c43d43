"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Uses only built-in Spark functions. Documents are ranked without the text column, producing one
cutoff per source, so applying the mix only shuffles text if there are too many sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import (
    with_fields_computed_once,
    restore,
    stash_columns,
    word_count,
)
from playmart.operators.joins import balanced_join, join_on
from playmart.operators.ordered import RunningAggregate, with_running_aggregates
from playmart.scratch import materialize, release, replace_materialized

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches rows with a null source."""
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*weight_cases, F.lit(float(default)))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("unnamed", F.isnull("source"))
        indexed_df = with_running_aggregates(
            flagged_df,
            [],
            ["unnamed", "source"],
            before={"place": RunningAggregate.count()},
        )
        weight_array = F.lit([float(weight) for weight in weights])
        return indexed_df.select(
            *sources_df.columns,
            weight_array[F.col("place") % len(weights)].alias("weight"),
        )

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (`doc_id`, `source`, `text`) row the mix includes.

    The budget is `budget_share` of the total word count, allocated to sources by weight. Each
    source is capped at `max_copies` times its word count, and any shortfall is redistributed to
    the others by weight. Every document gets floor(target / source size) guaranteed copies, and
    the remainder of the target is filled by a sample with a fixed size in words. A document's
    inclusion probability is proportional to `preference(size)`, which by default slightly favors
    longer documents. Documents are ranked by random odds / inclusion odds and selected as long as
    each brings the sample closer to its size, so a source misses its target by at most half a
    document.

    Adds `size` (word count), `source_size`, `target`, `copies` and `taken` (size x copies).

    Returns one row per input row. Null text has size 0, and rows of size 0 are never selected.
    Rows with a null source are treated as one source. Random draws are hashes of `doc_id`
    (nullable), text and `seed`, so results are deterministic regardless of partitioning, and
    duplicate rows are sampled as a single unit.
    """
    df = _build_mix_plan(
        documents, weighting, budget_share, max_copies, preference, seed
    )
    selected_words = F.col("size") * F.col("copies")
    return restore(
        df, documents, "size", "source_size", "target", "copies", taken=selected_words
    )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as `plan_mix` specifies, preserving the input columns."""
    df = _build_mix_plan(
        documents, weighting, budget_share, max_copies, preference, seed
    )
    exploded_df = df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return restore(exploded_df, documents)


def _build_mix_plan(
    documents: DataFrame,
    weighting: Weighting,
    budget_share: float,
    max_copies: int,
    preference: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    hash_bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12)
    sampling_fields = F.struct(
        word_count("text").alias("size"), ((hash_bits + 0.5) / 2**52).alias("draw")
    )
    df = with_fields_computed_once(
        stash_columns(documents, doc_id="doc_id", source="source", text="text"),
        sampling_fields,
    )
    sampling_weight = preference(F.col("size"))

    units_df = materialize(
        df.groupBy("source", "size", "draw").agg(F.sum("size").alias("words"))
    )
    sources_df = materialize(
        units_df.groupBy("source").agg(
            F.sum("words").alias("source_size"),
            F.sum(F.col("words") * sampling_weight).alias("mass"),
        )
    )
    sources_df = replace_materialized(sources_df, weighting(sources_df))
    quotas_df = _allocate_quotas(sources_df, budget_share, max_copies)
    cutoffs_df = _compute_rank_cutoffs(
        balanced_join(units_df, quotas_df, ["source"], null_safe=True),
        _pareto_rank(sampling_weight),
    )
    plan_df = materialize(
        join_on(quotas_df, cutoffs_df, ["source"], "left", null_safe=True)
    )
    release(units_df, sources_df)

    is_sampled = F.coalesce(
        _pareto_rank(sampling_weight) <= F.col("cutoff"), F.lit(False)
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    return balanced_join(df, plan_df, ["source"], null_safe=True).withColumn(
        "copies", copies
    )


def _allocate_quotas(
    sources_df: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's `target`, split into `whole_copies` and the `sample_size` in words."""
    source_size = F.col("source_size")
    word_cap = (source_size * max_copies).cast("double")
    target = F.least(
        word_cap,
        F.col("weight") * _solve_words_per_weight(sources_df, word_cap, budget_share),
    )
    whole_copies = F.zeroifnull(F.floor(F.try_divide(target, source_size))).cast("int")
    return sources_df.withColumns(
        {
            "target": target,
            "whole_copies": whole_copies,
            "sample_size": target - whole_copies * source_size,
        }
    )


def _solve_words_per_weight(
    sources_df: DataFrame, word_cap: Column, budget_share: float
) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    Stops when min(word_cap, weight x words_per_weight) sums to the budget, or when every source
    with a positive weight is capped.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        budget, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size") * budget_share,
            F.zeroifnull(F.sum(F.when(is_capped, word_cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight


def _pareto_rank(sampling_weight: Column) -> Column:
    """Return a document's Pareto sampling sort key. An inclusion probability of 1 sorts first."""
    inclusion_prob = F.least(
        F.lit(1.0), F.try_divide(F.col("sample_size") * sampling_weight, F.col("mass"))
    )
    random_odds = F.col("draw") / (1 - F.col("draw"))
    return F.struct(
        F.try_divide(random_odds * (1 - inclusion_prob), inclusion_prob).alias("odds"),
        "draw",
    )


def _compute_rank_cutoffs(units_df: DataFrame, rank: Column) -> DataFrame:
    """Return the maximum sampled rank per source.

    The running sum for a hot source is split across tasks to handle skew.
    """
    ranked_df = units_df.filter("words > 0 AND sample_size > 0").select(
        "source", "words", "sample_size", rank.alias("rank")
    )
    cumulative_df = with_running_aggregates(
        ranked_df, ["source"], ["rank"], before={"ahead": RunningAggregate.sum("words")}
    )
    sampled_df = cumulative_df.filter(
        F.col("ahead") + F.col("words") / 2 <= F.col("sample_size")
    )
    return sampled_df.groupBy("source").agg(F.max("rank").alias("cutoff"))
