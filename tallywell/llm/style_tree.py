"""Extract the main text of web pages with site style trees.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003). The
pages of a host are merged into one tree. Nodes whose presentation and content repeat across pages
form the site template and get low importance; nodes that vary between pages are content.

Entropy cannot distinguish an article from reader comments or rotating ads, which vary just as much,
and it gives no signal for a single-page host. Link text therefore gets zero importance, as do
subtrees that the markup identifies as boilerplate, such as menus and ads.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    least,
    lit,
    ln,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallywell.llm import outline
from tallywell.llm.blocks import block_slices
from tallywell.llm.frames import broadcast_or_salted_join, write_intermediate
from tallywell.llm.outline import ARTICLE, FURNITURE, MAIN

# A node is noise below this fraction of the importance of its site's most informative node.
NOISE_THRESHOLD = 0.5
# The weight of a node's presentation is 1 - ATTENUATION ** (its number of styles).
ATTENUATION = 0.9
# Smoothing term added to a site's page count, so two duplicate pages aren't treated as a template.
UNSEEN_PAGES = 4
# Outside the article, prune subtrees with less than this fraction of the top sibling's information.
MINOR_SHARE = 0.5
# Minimum informative characters for a boilerplate element to be treated as an article wrapper.
WRAPPER_CHARS = 100

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every ``(page_id, url, html)`` row, including duplicates.

    Character references are decoded, whitespace is collapsed, and the retained blocks are joined
    with a space. Each page is parsed once and in full, even if long or malformed. The text is empty
    if the HTML is null or no blocks remain. A page without a host is treated as its own site, and
    null ids are preserved. Extra columns are ignored, and empty input gives an empty result.
    """
    outlines = outline_pages(pages)
    layouts = _aggregate_layouts(outlines)
    tree = _build_style_tree(outlines, layouts).filter(
        col("importance") >= col("peak") * threshold
    )
    informative_nodes = write_intermediate(
        tree.select("key", "information").filter("information > 0")
    )

    nodes = layouts.select("layout", posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    nodes = broadcast_or_salted_join(nodes, informative_nodes, ["key"], "left").fillna(
        {"information": 0}
    )
    node_struct = struct("pos", "parent", "kind", "role", "titled", "information")
    scored_layouts = nodes.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )

    @arrow_udf("array<boolean>")
    def prune(trees: pa.Array) -> pa.Array:
        return pa.array(
            [select_content_nodes(tree.as_py()) for tree in trees], pa.list_(pa.bool_())
        )

    content_masks = write_intermediate(
        scored_layouts.select("layout", prune("nodes").alias("kept"))
    )
    text = expr("array_join(filter(blocks, block -> kept[block.node]).text, ' ')")
    joined = broadcast_or_salted_join(outlines, content_masks, ["layout"], array="kept")
    return joined.select("page_id", "url", text.alias("text"))


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into outlines and persist them. Pages sharing a ``layout`` have the same nodes."""
    schema = StructType.fromDDL(outline.OUTLINE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse(sites: pa.Array, htmls: pa.Array) -> pa.Array:
        batches = (
            list(
                map(
                    outline.parse_outline,
                    sites[row_slice].to_pylist(),
                    htmls[row_slice].to_pylist(),
                )
            )
            for row_slice in block_slices(htmls)
        )
        return pa.concat_arrays([pa.array(batch, arrow_type) for batch in batches])

    html = col("html").cast("string")
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    site = coalesce(host, xxhash64(html).cast("string"))
    parsed = pages.select("page_id", "url", parse(site, html).alias("page"))
    layout = xxhash64("page.nodes").alias("layout")
    return write_intermediate(parsed.select("page_id", "url", "page.*", layout))


def select_content_nodes(nodes: list[dict]) -> list[bool]:
    """Return a mask of the nodes in a layout whose own text is kept, based on ``information``."""
    root = _score_subtrees(nodes, math.inf)
    if not (root.titled or root.declared):
        root = _score_subtrees(
            nodes, max(WRAPPER_CHARS, *(node["information"] for node in nodes))
        )
    content_mask = [False] * len(nodes)
    stack = [(root, False)]
    while stack:
        subtree, in_article = stack.pop()
        children = [child for child in subtree.children if child.information > 0]
        in_article = in_article or subtree.role == ARTICLE
        semantic = [] if in_article else _select_semantic_children(subtree, children)
        content_mask[subtree.place] = subtree.own > 0 and not semantic
        if children and not in_article:
            major = _select_major_children(
                semantic or children, 0 if semantic else subtree.own, subtree.own_title
            )
            in_article, children = major is None, major or children
        stack += [(child, in_article) for child in children]
    return content_mask


def _aggregate_layouts(outlines: DataFrame) -> DataFrame:
    by_layout = outlines.groupBy("layout")
    return write_intermediate(
        by_layout.agg(first("nodes").alias("nodes"), count("*").alias("pages"))
    )


def _build_style_tree(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per site and node with text, computed with distributed aggregations.

    ``information`` is the node's importance times its mean character count per page, and ``peak``
    is the importance of the node that contributes the most information to the site.
    """
    nodes = layouts.select(
        col("nodes")[0]["key"].alias("site"), "pages", inline("nodes")
    )
    sites = (
        nodes.filter("parent < 0").groupBy("site").agg(F.sum("pages").alias("pages"))
    )
    tree = _compute_presentation_stats(nodes).join(
        _compute_content_stats(outlines), "key"
    )
    tree = broadcast_or_salted_join(tree, write_intermediate(sites), ["site"])
    tree = write_intermediate(tree.withColumn("importance", _importance()))
    rank_key = struct(~col("furnished"), col("importance") * col("chars"), "importance")
    peaks = write_intermediate(
        tree.groupBy("site").agg(F.max(rank_key)["importance"].alias("peak"))
    )
    information = expr("importance * chars / uses")
    return broadcast_or_salted_join(tree, peaks, ["site"]).withColumn(
        "information", information
    )


def _compute_presentation_stats(nodes: DataFrame) -> DataFrame:
    """Compute each node's occurrence count, number of distinct styles and style entropy."""
    aggregates = F.sum("pages").alias("uses"), bool_and("furnished").alias("furnished")
    styles = nodes.groupBy("site", "key", "style").agg(*aggregates)
    return styles.groupBy("site", "key").agg(
        F.sum("uses").alias("uses"),
        bool_and("furnished").alias("furnished"),
        count("*").alias("styles"),
        expr("ln(sum(uses)) - sum(uses * ln(uses)) / sum(uses)").alias("style_entropy"),
    )


def _compute_content_stats(outlines: DataFrame) -> DataFrame:
    """Compute each node's character count, link density and mean entropy over distinct blocks.

    A block that occurs n times on its site has entropy ln(n).
    """
    features = """inline(array_distinct(transform(blocks, block -> named_struct(
        'key', nodes[block.node].key, 'feature', xxhash64(nodes[0].key, block.text),
        'chars', length(block.text), 'link_chars', block.link_chars
    ))))"""
    blocks = outlines.selectExpr(features)
    blocks = write_intermediate(blocks.groupBy(*blocks.columns).count())
    entropies = blocks.groupBy("feature").agg(ln(F.sum("count")).alias("entropy"))
    blocks = broadcast_or_salted_join(
        blocks, write_intermediate(entropies.filter("entropy > 0")), ["feature"], "left"
    )
    return blocks.groupBy("key").agg(
        expr("sum(chars * coalesce(entropy, 0)) / sum(chars)").alias("text_entropy"),
        expr("sum(link_chars) / sum(chars)").alias("link_share"),
        expr("sum(chars * count)").alias("chars"),
    )


def _importance() -> Column:
    """Score a node from 0 to 1; more varied content or presentation gives a higher score."""
    max_entropy = ln(col("pages") + UNSEEN_PAGES)
    content = 1 - least("text_entropy", ln("pages")) / max_entropy
    presentation = least(col("style_entropy") / max_entropy, lit(1.0))
    presentation *= 1 - F.pow(lit(ATTENUATION), "styles")
    return (content + (1 - content) * presentation) * (1 - col("link_share"))


class _Subtree:
    """A node with its information score and flags aggregated over its descendants."""

    def __init__(self, node: dict) -> None:
        self.place = node["pos"]
        self.kind = node["kind"]
        self.role = node["role"]
        self.own = self.information = node["information"]
        self.own_title = self.titled = node["titled"] and self.own > 0
        self.declared = self.role in (ARTICLE, MAIN)
        self.children: list[_Subtree] = []


def _score_subtrees(nodes: list[dict], wrapper_threshold: float) -> _Subtree:
    """Sum information bottom-up. Boilerplate scores zero unless it wraps a large enough article."""
    subtrees = list(map(_Subtree, nodes))
    for node, subtree in zip(nodes[1:], subtrees[1:]):
        subtrees[node["parent"]].children.append(subtree)
    for subtree in reversed(subtrees):
        for child in subtree.children:
            if child.information > 0:
                subtree.information += child.information
                subtree.titled |= child.titled
                subtree.declared |= child.declared
        wraps_article = (
            subtree.titled or subtree.declared
        ) and subtree.information >= wrapper_threshold
        if subtree.role == FURNITURE and not wraps_article:
            subtree.information = 0
    return subtrees[0]


def _select_semantic_children(
    subtree: _Subtree, children: list[_Subtree]
) -> list[_Subtree]:
    """Return children with an ``article`` or ``main``, unless the title and most text are elsewhere."""
    semantic = [child for child in children if child.declared]
    title_outside = subtree.titled and not any(child.titled for child in semantic)
    most_text_outside = (
        2 * sum(child.information for child in semantic) < subtree.information
    )
    return [] if title_outside and most_text_outside else semantic


def _select_major_children(
    children: list[_Subtree], parent_score: float, after_title: bool
) -> list[_Subtree] | None:
    """Return children from the title to the last major one, or None if the parent is the article."""
    score_by_kind: Counter[int] = Counter()
    for child in children:
        score_by_kind[child.kind] += child.information
    threshold = MINOR_SHARE * max(score_by_kind.values())
    if parent_score >= threshold:
        return None
    major_indices = [
        i for i, child in enumerate(children) if score_by_kind[child.kind] >= threshold
    ]
    title_indices = [i for i, child in enumerate(children) if child.titled]
    start = (
        0
        if after_title
        else max(
            (i for i in title_indices if i <= major_indices[0]),
            default=major_indices[0],
        )
    )
    return children[start : max(major_indices + title_indices) + 1]
