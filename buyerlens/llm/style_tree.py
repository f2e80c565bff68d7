"""Extract the main text of web pages with site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, in which each node represents a DOM path from the
root. Structure and text that repeat across pages are boilerplate; the parts that vary are content.
Trees are stored as a node table built by aggregation, so no task has to hold all of a host's pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    lit,
    ln,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buyerlens.llm.batches import map_texts
from buyerlens.llm.branches import WeightedNode, compute_keep_mask
from buyerlens.llm.columns import extract_host, sanitise_text
from buyerlens.llm.dom import Page
from buyerlens.operators.joins import lookup_join
from buyerlens.sources.workspace import checkpoint

_OUTLINE_SCHEMA = (
    "host string, layout long, wording long, nodes array<struct<node: long, parent: long,"
    " label: string, furniture: boolean, style: long, texts: array<long>, n_chars: long,"
    " link_chars: long, headline: boolean>>"
)
_BLOCKS_SCHEMA = "page_id long, url string, layout long, blocks array<struct<place: int, text: string>>"

# Weight of the content score in a node's importance; the presentation score gets the remainder.
_CONTENT_WEIGHT = 0.9


@dataclass(frozen=True)
class StyleTrees:
    """The site style trees of all hosts.

    ``nodes`` has a row per ``host`` and ``node``, with its ``parent``, ``label``, ``n_pages`` and:

    * ``presentation``: the entropy of its child layouts, from 0 to 1;
    * ``content``: 1 minus the mean entropy of its text blocks across the host's pages;
    * ``importance``: the weighted average of the two, times its fraction of non-link text;
    * ``information``: its mean character count per page, times its importance;
    * ``headline``: whether it contains a first-level heading on any page;
    * ``main_importance``: the importance of the host's node with the most importance-weighted text.

    ``layouts`` lists the ``nodes`` of each distinct page ``layout`` in document order.
    """

    nodes: DataFrame
    layouts: DataFrame

    @classmethod
    def build(cls, pages: DataFrame, trust_markup: bool = True) -> StyleTrees:
        """Build one tree per host, deduplicating pages with the same layout and text.

        Entropy cannot distinguish long reader comments from an article, and gives no signal for a
        single-page host. With ``trust_markup``, nodes marked up as boilerplate get importance 0.
        """
        outlines = checkpoint(
            _map_pages(pages, trust_markup, _extract_outline, _OUTLINE_SCHEMA)
        )
        deduplicated = outlines.groupBy("host", "layout", "wording").agg(
            F.min("nodes").alias("nodes")
        )
        layouts = outlines.select("layout", col("nodes.node").alias("nodes")).distinct()
        return cls(
            _with_importance(_merge(deduplicated.select("host", inline("nodes")))),
            layouts,
        )


def extract_main_text(
    pages: DataFrame,
    min_importance: float = 0.7,
    trust_markup: bool = True,
    min_branch_share: float = 0.1,
) -> DataFrame:
    """Map rows of ``page_id``, ``url`` and ``html`` to ``page_id``, ``url`` and main ``text``.

    A node is noise if its importance is below ``min_importance`` times that of its host's main
    node. A branch is pruned if all of its nodes are noise; an important node nested in noise is
    kept. A template branch with varying text is also pruned if it has less than
    ``min_branch_share`` of the information in the page's main branch; ties for the main node go to
    the first one. The remaining blocks are joined with newlines in document order, with character
    references decoded and whitespace collapsed to single spaces.

    Null, empty or textless HTML yields an empty string, and long pages are not truncated. Pages
    without a host are treated as one site. Every row is returned, including duplicates and rows
    with a null id. Empty input yields empty output. Other columns are ignored.
    """
    trees = StyleTrees.build(pages, trust_markup)
    importance = col("importance")
    is_important = (importance > 0) & (
        importance >= min_importance * col("main_importance")
    )
    nodes = trees.nodes.withColumn("important", is_important).select(
        *WeightedNode._fields
    )

    @arrow_udf("array<boolean>")
    def keep_mask_udf(layouts: pa.Array) -> pa.Array:
        def to_weighted_nodes(layout: pa.ListScalar) -> list[WeightedNode]:
            fields = (
                layout.values.field(name).to_pylist() for name in WeightedNode._fields
            )
            return list(map(WeightedNode, *fields))

        masks = [
            compute_keep_mask(to_weighted_nodes(layout), min_branch_share, trust_markup)
            for layout in layouts
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    layout_nodes = trees.layouts.select(
        "layout", posexplode("nodes").alias("place", "node")
    )
    keep_masks = (
        lookup_join(layout_nodes, nodes, ["node"])
        .groupBy("layout")
        .agg(sort_array(collect_list(struct("place", *nodes.columns))).alias("nodes"))
        .select("layout", keep_mask_udf("nodes").alias("kept"))
    )
    parsed = lookup_join(
        _map_pages(pages, trust_markup, _extract_blocks, _BLOCKS_SCHEMA),
        keep_masks,
        ["layout"],
    )
    content_blocks = F.filter("blocks", lambda block: get("kept", block.place))
    return parsed.select(
        "page_id", "url", array_join(content_blocks.text, "\n").alias("text")
    )


def _map_pages(
    pages: DataFrame, trust_markup: bool, extract_fields, schema_ddl: str
) -> DataFrame:
    """Parse each page, hash its nodes by host and DOM path, and apply ``extract_fields``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                page = Page(row.pop("html"), trust_markup)
                paths = [_hash(row["host"])]
                for node in page.nodes[1:]:
                    paths.append(_hash(f"{paths[node.parent]}/{node.label}"))
                row |= extract_fields(page, paths) | {"layout": _hash(str(paths))}
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    cleaned_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        extract_host("url").alias("host"),
        sanitise_text("html").alias("html"),
    )
    return map_texts(cleaned_pages, parse_batches, schema_ddl, "html")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _extract_blocks(page: Page, _: list[int]) -> dict:
    return {"blocks": page.blocks}


def _extract_outline(page: Page, paths: list[int]) -> dict:
    text_hashes = [set() for _ in paths]
    n_chars = [0] * len(paths)
    for node_index, text in page.blocks:
        text_hashes[node_index].add(_hash(text))
        n_chars[node_index] += len(text)
    nodes = [
        {
            "node": paths[node_index],
            "parent": paths[node.parent] if node_index else None,
            "label": node.label,
            "furniture": node.furniture,
            "style": _hash(" ".join(node.style)),
            "texts": sorted(text_hashes[node_index]),
            "n_chars": n_chars[node_index],
            "link_chars": min(node.link_chars, n_chars[node_index]),
            "headline": node.headline,
        }
        for node_index, node in enumerate(page.nodes)
    ]
    content_hashes = [sum(node["texts"]) for node in nodes if not node["furniture"]]
    return {"nodes": nodes, "wording": _hash(str(content_hashes))}


def _merge(page_nodes: DataFrame) -> DataFrame:
    """Aggregate per-page node rows into one row per node, with size and entropy statistics."""
    node_totals = page_nodes.groupBy(
        "host", "node", "parent", "label", "furniture"
    ).agg(
        count("*").alias("n_pages"),
        F.sum("n_chars").alias("n_chars"),
        F.sum("link_chars").alias("link_chars"),
        F.max("headline").alias("headline"),
    )
    features = posexplode(array_prepend("texts", col("style"))).alias(
        "place", "feature"
    )
    is_style = col("is_style")
    n_pages = col("count")
    entropy_stats = (
        page_nodes.select("node", features)
        .groupBy("node", (col("place") == 0).alias("is_style"), "feature")
        .count()
        .groupBy("node")
        .agg(
            F.sum(when(is_style, n_pages * ln(n_pages))).alias("style_sum"),
            zeroifnull(avg(when(~is_style, ln(n_pages)))).alias("text_entropy"),
        )
    )
    # Round off floating-point error so that a node with a single style has exactly zero entropy.
    style_entropy = F.round(ln("n_pages") - col("style_sum") / col("n_pages"), 12)
    return checkpoint(
        node_totals.join(entropy_stats, "node").withColumn(
            "style_entropy", style_entropy
        )
    )


def _with_importance(nodes: DataFrame) -> DataFrame:
    """Compute importance scores from entropies, which are down-weighted on hosts with few pages."""
    host_page_counts = nodes.where(col("parent").isNull()).select(
        "host", col("n_pages").alias("n_all")
    )
    n_host_pages = col("n_all")
    scale = zeroifnull(
        try_divide((n_host_pages - 1) / (n_host_pages + 1), ln(n_host_pages))
    )
    weighted_score = _CONTENT_WEIGHT * col("content") + (1 - _CONTENT_WEIGHT) * col(
        "presentation"
    )
    non_link_ratio = zeroifnull(1 - try_divide("link_chars", "n_chars"))
    scored_nodes = (
        lookup_join(nodes, host_page_counts, ["host"], stored=True)
        .withColumn("presentation", greatest(scale * col("style_entropy"), lit(0)))
        .withColumn("content", 1 - scale * col("text_entropy"))
        .withColumn(
            "importance",
            when(col("furniture"), 0).otherwise(weighted_score * non_link_ratio),
        )
        .withColumn("information", col("importance") * col("n_chars") / col("n_pages"))
    )
    main_importance = F.max(
        struct(col("importance") * col("n_chars"), "importance")
    ).importance
    host_importance = scored_nodes.groupBy("host").agg(
        main_importance.alias("main_importance")
    )
    return lookup_join(scored_nodes, host_importance, ["host"]).select(
        *("host", "node", "parent", "label", "n_pages", "headline"),
        *("presentation", "content", "importance", "information", "main_importance"),
    )
