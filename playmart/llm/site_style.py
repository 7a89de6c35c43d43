"""Main text extraction using site style trees (Yi, Liu and Li, "Eliminating Noisy Information in
Web Pages for Data Mining", 2003).

Each host's pages are merged into one tree by aggregating on node path. A node whose layout and text
vary little across pages has low entropy and is treated as part of the template. Only hashes and
counts are shuffled. The pages themselves are not, as long as the per-host lists of template
branches are small enough to broadcast. Trees too large for one row are scored bottom-up in chunks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import batch_slices, text_batch_slices
from playmart.llm.columns import sanitize_text, restore, stash_columns
from playmart.llm.html_tree import (
    ARTICLE,
    FREE,
    MAIN,
    NAMED_CONTENT,
    ROOT,
    WRAPPED,
    Block,
    Page,
    name_hash,
    parse_page,
)
from playmart.operators.joins import balanced_join
from playmart.scratch import materialize, release, replace_materialized

# Each distinct style of a node shifts weight from its children's importance to its own.
_ATTENUATION = 0.9
# A branch with at least this fraction of a host's unique text is content, even if it is repetitive.
_CONTENT_SHARE = 0.2
# Minimum fraction of a page's remaining text that a scope must hold to be the sole main content.
_TRUSTED_SHARES = {ARTICLE: 0.2, MAIN: 0.2, NAMED_CONTENT: 0.5}
_MAX_LINKED_SHARE = 0.6

# These two limits only control how the work is partitioned and do not affect results.
_NODES_PER_ROW = 20_000
_BRANCHES_PER_LIST = 1_000

_FEATURE_SCHEMA = {
    "host": "long",
    "page": "long",
    "node": "long",
    "parent": "long",
    "depth": "long",
    "is_declared": "boolean",
    "is_style": "boolean",
    "value": "long",
    "chars": "long",
}


@dataclass(frozen=True)
class StyleTreeOptions:
    """Thresholds for template detection.

    A branch is removed if its importance (0 to 1) is below `min_importance`. Inside `<main>` or
    `<article>`, the threshold is `min_declared_importance` and the branch must appear on at least
    `min_declared_pages` pages. Elsewhere two pages are enough, regardless of the host's page count.
    """

    min_importance: float = 0.5
    min_declared_importance: float = 0.15
    min_declared_pages: int = 5


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without `www.`, or null if it has no host."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)"
    host = F.regexp_extract(F.lower(url), pattern, 1)
    return F.nullif(host, F.lit(""))


def extract_main_text(
    pages: DataFrame, options: StyleTreeOptions = StyleTreeOptions()
) -> DataFrame:
    """Add the main `text` and `n_template_blocks` to each (`url`, `html`) row.

    `n_template_blocks` counts the text blocks removed by the host's style tree. The tree cannot
    distinguish variable boilerplate, such as comments, from content, and has no signal for
    single-page hosts. Remaining blocks are therefore also dropped if they are marked up as
    boilerplate, lie outside the declared main content, or form link lists. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined by newlines in page order.

    Returns one row per input row, regardless of other columns. Null HTML produces empty text, and a
    page without a host is filtered by its markup alone. Pages are deduplicated by content when
    building the tree, so duplicates do not cause an article to be classified as template.
    """
    host = extract_host("url")
    working_df = stash_columns(
        pages, host=F.when(host.isNotNull(), F.xxhash64(host)), html="html"
    )

    @F.arrow_udf("struct<text: string, n_template_blocks: long>")
    def extract_text(html_docs: pa.Array, template_branches: pa.Array) -> pa.Array:
        texts, removed_counts = [], []
        for html, branches in zip(html_docs, template_branches):
            page = parse_page(html.as_py())
            remaining = _drop_template_blocks(page, set(branches.as_py() or ()))
            texts.append(
                "\n".join(block.text for block in _select_main_blocks(remaining))
            )
            removed_counts.append(len(page.blocks) - len(remaining))
        return pa.StructArray.from_arrays(
            [texts, removed_counts], ["text", "n_template_blocks"]
        )

    working_df = _with_branches(
        working_df, _find_template_branches(working_df, options)
    )
    working_df = working_df.withColumn(
        "main", extract_text.asNondeterministic()(sanitize_text("html"), "branches")
    )
    return restore(working_df.select("*", "main.*"), pages, "text", "n_template_blocks")


def _with_branches(working_df: DataFrame, branches: DataFrame) -> DataFrame:
    """Join each page to its host's template `branches`.

    For hosts with too many branches for one list, each page gets only the branches it contains.
    """

    @F.arrow_udf("array<long>")
    def extract_node_ids(html_docs: pa.Array) -> pa.Array:
        nodes = (list(parse_page(html.as_py()).nodes) for html in html_docs)
        return pa.array(nodes, pa.list_(pa.int64()))

    node_list = F.collect_list("node")
    branch_counts = branches.groupBy("host").count()
    large_hosts = materialize(
        branch_counts.filter(F.col("count") > _BRANCHES_PER_LIST).select("host")
    )
    host_branches = balanced_join(branches, large_hosts, ["host"], "left_anti")
    host_branches = materialize(
        host_branches.groupBy("host").agg(node_list.alias("branches"))
    )
    joined = balanced_join(working_df, host_branches, ["host"], "left")
    if not large_hosts.isEmpty():
        page_keys = ["host", "markup"]
        html_hash = F.xxhash64("html").alias("markup")
        pages = balanced_join(working_df, large_hosts, ["host"], "left_semi")
        pages = pages.select(
            "host", html_hash, extract_node_ids(sanitize_text("html")).alias("nodes")
        )
        pages = materialize(pages.dropDuplicates(page_keys))
        nodes = pages.select(*page_keys, F.explode("nodes").alias("node"))
        page_branches = balanced_join(nodes, branches, ["host", "node"], "left_semi")
        page_branches = replace_materialized(
            pages, page_branches.groupBy(*page_keys).agg(node_list.alias("own"))
        )
        joined = balanced_join(
            joined.select("*", html_hash), page_branches, page_keys, "left"
        )
        joined = joined.withColumn("branches", F.coalesce("branches", "own"))
    release(branches, large_hosts)
    return joined


def _find_template_branches(
    working_df: DataFrame, options: StyleTreeOptions
) -> DataFrame:
    """Return the `host` and root `node` of each template branch."""
    nodes = materialize(_merge_pages(working_df).filter("pages > 1"))
    bands: list[DataFrame] = []
    for min_depth, max_depth, n_buckets in _plan_depth_bands(nodes):
        band = nodes.filter(F.col("depth").between(min_depth, max_depth))
        child_level = (
            bands[-1].filter(F.col("depth") == max_depth + 1) if bands else None
        )
        bands.append(_score_band(band, child_level, n_buckets))
    scored_nodes = reduce(DataFrame.union, bands)

    unique_chars = F.col("chars") - F.col("repeated")
    roots = (
        bands[-1]
        .filter(F.col("node") == ROOT)
        .select("host", unique_chars.alias("in_host"))
    )
    roots = materialize(roots)
    threshold = (
        F.when(~F.col("is_declared"), options.min_importance)
        .when(
            F.col("pages") >= options.min_declared_pages,
            options.min_declared_importance,
        )
        .otherwise(0)
    )
    # Nested plain wrappers dilute importance, so also require the text itself to be repetitive.
    template_nodes = scored_nodes.filter(
        (F.col("importance") < threshold) & (unique_chars < threshold * F.col("chars"))
    )
    template_nodes = balanced_join(
        template_nodes.filter(F.col("node") != ROOT), roots, ["host"]
    )
    template_nodes = template_nodes.filter(
        unique_chars < _CONTENT_SHARE * F.col("in_host")
    )
    template_nodes = materialize(template_nodes.select("host", "node", "parent"))
    release(nodes, roots, *bands)
    parents = template_nodes.select("host", F.col("node").alias("parent"))
    branch_roots = balanced_join(
        template_nodes, parents, ["host", "parent"], "left_anti"
    )
    return replace_materialized(template_nodes, branch_roots.select("host", "node"))


def _plan_depth_bands(nodes: DataFrame) -> list[tuple[int, int, int]]:
    """Return (min depth, max depth, buckets per host) for each depth band, deepest first.

    Adjacent levels are merged while they fit in one row. A wider level gets its own band, so its
    nodes are independent of each other and can be split across buckets.
    """
    widths = nodes.groupBy("host", "depth").count().groupBy("depth").agg(F.max("count"))
    bands = []
    for depth, width in sorted(widths.collect(), reverse=True) or [(0, 1)]:
        if bands and bands[-1][2] + width <= _NODES_PER_ROW:
            _, max_depth, size = bands.pop()
            bands.append((depth, max_depth, size + width))
        else:
            bands.append((depth, depth, width))
    return [
        (min_depth, max_depth, math.ceil(size / _NODES_PER_ROW))
        for min_depth, max_depth, size in bands
    ]


def _score_band(band: DataFrame, below: DataFrame | None, n_buckets: int) -> DataFrame:
    """Compute each node's `importance` and the `repeated` character count of its subtree.

    `below` holds the already scored level directly beneath the band.
    """
    schema = (
        "host long, node long, parent long, depth long, is_declared boolean, pages long,"
        " chars long, repeated double, importance double"
    )
    arrow_types = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
    arrow_schema = pa.schema(
        {name: arrow_types[dtype] for name, dtype in map(str.split, schema.split(","))}
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices(
                batch["nodes"].value_lengths(), _NODES_PER_ROW
            ):
                nodes = batch["nodes"][batch_slice].flatten().to_pylist()
                yield pa.RecordBatch.from_pylist(_score_nodes(nodes), arrow_schema)

    if below is not None:
        child_totals = below.groupBy("host", F.col("parent").alias("node")).agg(
            F.sum(F.col("chars") * (1 - F.col("importance"))).alias("dull_below"),
            F.sum("repeated").alias("repeated_below"),
        )
        band = band.join(child_totals, ["host", "node"], "left")
    buckets = band.groupBy("host", F.pmod("node", F.lit(n_buckets)))
    buckets = buckets.agg(F.collect_list(F.struct(*band.columns)).alias("nodes"))
    return materialize(buckets.select("nodes").mapInArrow(score_batches, schema))


def _merge_pages(working_df: DataFrame) -> DataFrame:
    """Aggregate each host's pages into a style tree, with one row per node.

    `presentation` is the normalized entropy (0 to 1) of the node's styles across its `pages`.
    `chars` is the character count of its subtree. `repeated` estimates a leaf's template
    characters: each block is weighted by the entropy of its distribution across pages, which is 1
    if it appears on all of them.
    """

    def extract_feature_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow_types = [
            pa.int64() if dtype == "long" else pa.bool_()
            for dtype in _FEATURE_SCHEMA.values()
        ]
        for batch in batches:
            for batch_slice in text_batch_slices(batch["html"]):
                hosts, html_docs = (
                    column.to_pylist() for column in batch[batch_slice].columns
                )
                rows = (
                    (host, *feature)
                    for host, html in zip(hosts, html_docs)
                    for feature in _extract_features(parse_page(html))
                )
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows), arrow_types)),
                    names=list(_FEATURE_SCHEMA),
                )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _FEATURE_SCHEMA.items())
    valid_pages = working_df.dropna(subset=["host", "html"]).select(
        "host", sanitize_text("html").alias("html")
    )
    features = valid_pages.mapInArrow(extract_feature_batches, schema)
    node_keys = ("host", "node", "parent", "depth", "is_declared")
    feature_counts = (
        features.groupBy(*node_keys, "is_style", "value", "page")
        .agg(F.max("chars").alias("chars"))
        .groupBy(*node_keys, "is_style", "value")
        .agg(F.count("*").alias("found"), F.sum("chars").alias("chars"))
    )

    def sum_over_styles(value: Column | str) -> Column:
        return F.sum(F.when(F.col("is_style"), value))

    n_pages = sum_over_styles(F.col("found"))
    log_frequency = F.log("found")
    style_redundancy = F.try_divide(
        sum_over_styles(F.col("found") * log_frequency), n_pages * F.log(n_pages)
    )
    weighted_chars = F.sum(F.when(~F.col("is_style"), F.col("chars") * log_frequency))
    return feature_counts.groupBy(*node_keys).agg(
        n_pages.alias("pages"),
        F.count_if("is_style").alias("styles"),
        (1 - style_redundancy).alias("presentation"),
        sum_over_styles(F.col("chars")).alias("chars"),
        F.zeroifnull(F.try_divide(weighted_chars, F.log(n_pages))).alias("repeated"),
    )


def _extract_features(page: Page) -> Iterator[tuple]:
    """Yield one feature row per node style and one per distinct text in each leaf."""
    content_hash = name_hash(
        "\n".join(block.text for block in _select_main_blocks(page.blocks))
    )
    subtree_chars, text_chars = Counter(), Counter()
    for block in page.blocks:
        subtree_chars[block.node] += len(block.text)
        text_chars[block.node, name_hash(block.text)] += len(block.text)
    depth = {None: -1}
    for node, (parent, _, _) in page.nodes.items():
        depth[node] = depth[parent] + 1
    for node, (parent, scope, style) in reversed(page.nodes.items()):
        subtree_chars[parent] += subtree_chars[node]
        style_hash = name_hash(" ".join(style))
        yield content_hash, node, parent, depth[
            node
        ], scope >= MAIN, True, style_hash, subtree_chars[node]
    for (node, text_hash), chars in text_chars.items():
        parent, scope, _ = page.nodes[node]
        yield content_hash, node, parent, depth[
            node
        ], scope >= MAIN, False, text_hash, chars


def _score_nodes(nodes: list[dict]) -> list[dict]:
    """Score nodes bottom-up, in place.

    Children must either be in `nodes` or be pre-aggregated in `dull_below` and `repeated_below`.
    """
    noise_chars, repeated_chars = Counter(), Counter()
    for node in sorted(nodes, key=lambda node: -node["depth"]):
        node_key = (node["host"], node["node"])
        parent_key = (node["host"], node["parent"])
        if node.get("dull_below") is not None:
            noise_chars[node_key], repeated_chars[node_key] = (
                node["dull_below"],
                node["repeated_below"],
            )
        content_weight = (
            _ATTENUATION ** node["styles"] if node_key in noise_chars else 1.0
        )
        content_score = 1 - (node["repeated"] + noise_chars[node_key]) / max(
            node["chars"], 1
        )
        node["importance"] = max(
            content_score * content_weight
            + node["presentation"] * (1 - content_weight),
            0,
        )
        node["repeated"] += repeated_chars[node_key]
        noise_chars[parent_key] += node["chars"] * (1 - node["importance"])
        repeated_chars[parent_key] += node["repeated"]
    return nodes


def _drop_template_blocks(page: Page, template_nodes: set[int]) -> list[Block]:
    for node, (parent, _, _) in page.nodes.items():
        if parent in template_nodes:
            template_nodes.add(node)
    return [block for block in page.blocks if block.node not in template_nodes]


def _select_main_blocks(blocks: list[Block]) -> list[Block]:
    """Select the main content blocks using only the page's own markup."""
    # A form or a wrapper named after its sidebar may enclose the whole page, including the title.
    title_levels = [block.standing for block in blocks if block.is_title]
    max_boilerplate_level = (
        WRAPPED if min(title_levels, default=FREE) == WRAPPED else FREE
    )
    blocks = [block for block in blocks if block.standing <= max_boilerplate_level]
    excess_link_chars = Counter()
    for block in blocks:
        excess_link_chars[block.node] += block.linked_chars - _MAX_LINKED_SHARE * len(
            block.text
        )
    blocks = [
        b
        for b in blocks
        if b.scope == ARTICLE or b.is_title or excess_link_chars[b.node] <= 0
    ]

    total_chars = sum(len(block.text) for block in blocks)
    for scope, min_fraction in _TRUSTED_SHARES.items():
        scoped_blocks = [block for block in blocks if block.scope >= scope]
        if (
            scoped_blocks
            and sum(len(block.text) for block in scoped_blocks)
            >= min_fraction * total_chars
        ):
            needs_title = not any(block.is_title for block in scoped_blocks)
            return [
                b for b in blocks if b.scope >= scope or (needs_title and b.is_title)
            ]
    return blocks
