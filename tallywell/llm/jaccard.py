"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one node, so copies add no work.
2. Nodes with too many unique shingles cannot match and are pruned. Sampling a fixed fraction of
   the hash range rules out most nodes; the rest are counted in full.
3. The remaining nodes are partitioned into cells of bounded size, which tends to co-locate near
   duplicates. Two similar sets share one of their rarest shingles (prefix filtering), so a node is
   also replicated, flagged as ``guest``, to the cells in which it shares such a shingle.
4. Each cell builds an inverted index and matches its local and replicated nodes by T-occurrence
   search (:mod:`tallywell.llm.occurrence`). It emits link counts and a spanning forest, not pairs.

A large cluster of near duplicates may span many cells. The nodes very close to its centroid form a
clique (the dense core), so only nodes outside the core need to be compared against it.

Shingles are compared by 64-bit hashes. Barring collisions, there are no false or missed links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tallywell.llm import blocks, frames
from tallywell.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    broadcast_or_salted_join,
    write_intermediate,
)
from tallywell.llm.occurrence import find_similar_sets
from tallywell.operators.components import connected_components
from tallywell.operators.joins import salted_lookup

_DIGEST_COLUMNS = ("n_shingles", "digest_high", "digest_low")
# The prefilter samples this multiple of (1 - threshold), the fraction of shingles a match may lack.
_PREFILTER_MARGIN = 1.7
# Fixed per-node overhead, in shingles, added when sizing a cell.
_NODE_LOAD = 250


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``words``-word shingles reach a Jaccard ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``words`` is a
    single shingle. ``cell_shingles`` sets the size of a search task and does not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    cell_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not (self.words > 0 and 0 < self.ratio <= 1 and self.cell_shingles > 0):
            raise ValueError(f"Invalid {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so integer arithmetic links pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def slack(self) -> Column:
        """Return the maximum number of a set's ``n_shingles`` that a matching set may lack."""
        p, q = self.ratio.as_integer_ratio()
        return expr(f"n_shingles * {q - p} div {q}")


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, n_links)`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and
    ``n_links`` counts the other rows it links to directly. Texts are compared in full. Null texts
    and texts without words have no links, duplicate rows link to each other, and null ids sort
    last. Extra columns are ignored, and empty input gives an empty result.
    """

    def build_groups() -> DataFrame:
        component_id = col("keeper.doc_id").alias("component_id")
        return _assign_duplicate_groups(docs, similarity).select(
            *DOCUMENT_KEY_COLUMNS, "n_shingles", component_id, "n_links"
        )

    return frames.write_result(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows without words are always kept. Ties between rows with the same id and text are broken
    arbitrarily.
    """

    def find_duplicate_keys() -> DataFrame:
        is_canonical = expr(
            "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash"
        ).alias("keeps")
        key_counts = (
            _assign_duplicate_groups(docs, similarity)
            .filter("n_links > 0")
            .groupBy(*DOCUMENT_KEY_COLUMNS, is_canonical)
            .count()
        )
        return key_counts.filter("NOT keeps OR count > 1").drop("count")

    duplicate_keys = frames.write_result(docs.sparkSession, find_duplicate_keys)
    keyed_docs = frames.add_working_columns(docs, **frames.document_key())
    unique_docs = frames.restore_columns(
        broadcast_or_salted_join(
            keyed_docs, duplicate_keys, DOCUMENT_KEY_COLUMNS, "anti"
        ),
        docs,
    )
    repeated_canonical_keys = duplicate_keys.filter("keeps")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    deduplicated = broadcast_or_salted_join(
        keyed_docs, repeated_canonical_keys, DOCUMENT_KEY_COLUMNS
    ).dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
    return unique_docs.union(frames.restore_columns(deduplicated, docs))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return every row with its link count and its group's canonical document (``keeper``)."""
    corpus = frames.select_id_and_text(docs).withColumns(frames.document_key())
    sketched = corpus.select(*DOCUMENT_KEY_COLUMNS, _sketch(similarity).alias("sketch"))
    with_row_ids = sketched.select(
        *DOCUMENT_KEY_COLUMNS, "sketch.*", monotonically_increasing_id().alias("row")
    )
    sketches = write_intermediate(with_row_ids)

    first_doc = F.min(
        struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS, "row")
    ).alias("first")
    by_digest = sketches.filter("n_shingles > 0").groupBy(*_DIGEST_COLUMNS)
    nodes = by_digest.agg(first_doc, count("*").alias("copies")).withColumn(
        "node", col("first.row")
    )
    nodes = write_intermediate(nodes)

    candidate_texts = broadcast_or_salted_join(
        corpus, _prefilter_candidates(sketches, nodes, similarity), DOCUMENT_KEY_COLUMNS
    ).dropDuplicates(["node"])
    shingles = _shingles(similarity).alias("shingles")
    sets = write_intermediate(
        candidate_texts.select("node", "copies", "n_shingles", shingles)
    )
    bucketed_nodes = write_intermediate(_rarest_shingles(sets, similarity))
    core_links = _link_dense_cores(sets, bucketed_nodes, similarity)
    edges = write_intermediate(
        _search(
            sets,
            _assign_search_cells(bucketed_nodes, core_links, similarity),
            similarity,
        ).union(core_links)
    )

    components = connected_components(edges.select("node", "root"))
    link_counts = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    members = nodes.join(link_counts, "node", "left").select(
        *_DIGEST_COLUMNS,
        "first",
        coalesce("component", "node").alias("component"),
        expr("coalesce(links, 0) + copies - 1 AS n_links"),
    )
    members = write_intermediate(members.filter("n_links > 0"))
    canonical_docs = write_intermediate(
        members.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    linked_nodes = write_intermediate(
        broadcast_or_salted_join(members, canonical_docs, ["component"]).drop(
            "first", "component"
        )
    )
    return broadcast_or_salted_join(
        sketches.drop("sample"), linked_nodes, _DIGEST_COLUMNS, "left"
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        when(isnull("n_links"), struct(*DOCUMENT_KEY_COLUMNS))
        .otherwise(struct("keeper.doc_id", "keeper.text_hash"))
        .alias("keeper"),
    )


def _prefilter_candidates(
    sketches: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes with too many unique shingles in the sampled hash range to match any other node."""
    samples = sketches.select(col("row").alias("node"), "sample")
    samples = broadcast_or_salted_join(samples, nodes.select("node"), ["node"], "semi")
    postings = samples.select("node", explode("sample").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("n")
    )
    unique_counts = shingle_counts.filter("n = 1").groupBy("node").count()
    candidates = nodes.select(
        "node", "copies", "n_shingles", "first.doc_id", "first.text_hash"
    )
    candidates = candidates.join(unique_counts, "node", "left").fillna({"count": 0})
    return write_intermediate(
        candidates.filter(col("count") <= similarity.slack()).drop("count")
    )


def _rarest_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's shared shingles among its ``slack + 1`` rarest, and its bucket key.

    The bucket key (``home``) is the smallest shingle with roughly the node's median frequency. This
    skips both node-specific edits and boilerplate, so near duplicates tend to share a bucket.
    """
    postings = sets.select("node", explode("shingles").alias("shingle"))
    shared_counts = write_intermediate(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    postings_with_counts = salted_lookup(
        postings, shared_counts, ["shingle"], counts=shared_counts
    )
    ranked = sort_array(collect_list(struct("count", "shingle"))).alias("ranked")
    nodes = (
        postings_with_counts.groupBy("node")
        .agg(ranked)
        .join(sets.select("node", "n_shingles"), "node")
    )
    prefix_length = similarity.slack() + 1 - (col("n_shingles") - size("ranked"))
    nodes = nodes.filter(prefix_length > 0).withColumn(
        "median", expr("ranked[size(ranked) div 2].count")
    )
    near_median = expr("filter(ranked, s -> s.count BETWEEN median / 2 AND median * 2)")
    return nodes.select(
        "node",
        (col("n_shingles") + _NODE_LOAD).alias("load"),
        F.slice("ranked.shingle", 1, prefix_length.cast("int")).alias("rarest"),
        array_min(near_median["shingle"]).alias("home"),
    )


def _link_dense_cores(
    sets: DataFrame, bucketed_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, root, links)`` for the dense core of each bucket too large for one cell.

    The centroid c holds the shingles found in most of the bucket's nodes. If two sets each differ
    from it by at most (q - p) / (q + p) of their own size, the triangle inequality
    |x ^ y| <= |x ^ c| + |y ^ c| guarantees a similarity of at least p/q.
    """
    buckets = bucketed_nodes.groupBy("home").agg(
        F.sum("load").alias("crowd"), count("*").alias("members")
    )
    buckets = write_intermediate(
        buckets.filter(col("crowd") > similarity.cell_shingles)
    )
    bucket_members = write_intermediate(
        broadcast_or_salted_join(
            bucketed_nodes.select("node", "home"), buckets, ["home"]
        )
    )
    bucket_members = broadcast_or_salted_join(sets, bucket_members, ["node"])

    postings = bucket_members.select(
        "home", "members", explode("shingles").alias("shingle")
    )
    majority_shingles = (
        postings.groupBy(*postings.columns).count().filter("2 * count > members")
    )
    centroids = write_intermediate(
        majority_shingles.groupBy("home").agg(collect_list("shingle").alias("centre"))
    )
    p, q = similarity.ratio.as_integer_ratio()
    distance = "n_shingles + size(centre) - 2 * size(array_intersect(shingles, centre))"
    core_nodes = broadcast_or_salted_join(
        bucket_members, centroids, ["home"], array="centre"
    )
    core_nodes = core_nodes.filter(f"{q + p} * ({distance}) <= {q - p} * n_shingles")
    core_nodes = write_intermediate(core_nodes.select("node", "home", "copies"))

    cores = core_nodes.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    cores = broadcast_or_salted_join(core_nodes, write_intermediate(cores), ["home"])
    return cores.selectExpr("node", "root", "rows - copies AS links")


def _assign_search_cells(
    bucketed_nodes: DataFrame, core_links: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign nodes to search tasks, returning ``(node, cell, wing, shift, guest)``.

    Each ``(cell, wing, shift)`` is one task. A dense core is a single cell split into as many
    shards (``wing``) as needed. Nodes replicated to a cell (``guest``) are split into batches
    (``shift``).
    """

    def partition_count_sql(load_sql: str) -> str:
        return f"ceil({load_sql} / {similarity.cell_shingles})"

    nodes = broadcast_or_salted_join(
        bucketed_nodes, core_links.selectExpr("node", "true AS core"), ["node"], "left"
    )
    nodes = nodes.fillna({"core": False})
    bucket_loads = write_intermediate(
        nodes.groupBy("home", "core").agg(F.sum("load").alias("crowd"))
    )
    partition_id = expr(
        f"IF(core, 0, pmod(xxhash64(node), {partition_count_sql('crowd')})) AS part"
    )
    # Order cells by bucket load so nodes are replicated from small buckets to large ones.
    cell = struct("crowd", "home", "core", partition_id)
    assigned_nodes = broadcast_or_salted_join(
        nodes, bucket_loads, ["home", "core"]
    ).withColumn("cell", cell)

    postings = assigned_nodes.select(
        "node", "load", "cell", explode("rarest").alias("shingle")
    )
    target_cells = postings.select("shingle", col("cell").alias("host")).distinct()
    replicas = salted_lookup(postings, target_cells, ["shingle"]).filter("cell < host")
    replicas = write_intermediate(
        replicas.select("node", "load", col("host").alias("cell")).distinct()
    )
    batch_counts = write_intermediate(
        replicas.groupBy("cell").agg(
            expr(partition_count_sql("sum(load)")).alias("shifts")
        )
    )

    shard_count_sql = f"IF(cell.core, {partition_count_sql('cell.crowd')}, 1)"
    replica_assignments = broadcast_or_salted_join(
        replicas, batch_counts, ["cell"]
    ).selectExpr(
        *("node", "cell", "true AS guest"),
        f"explode(sequence(0L, {shard_count_sql} - 1)) AS wing",
        "pmod(xxhash64(node, cell), shifts) AS shift",
    )
    local_assignments = broadcast_or_salted_join(
        assigned_nodes, batch_counts, ["cell"], "left"
    ).filter("shifts > 0 OR NOT core")
    local_assignments = local_assignments.selectExpr(
        *("node", "cell", "false AS guest"),
        f"pmod(xxhash64(node), {shard_count_sql}) AS wing",
        "explode(sequence(0L, coalesce(shifts, 1) - 1)) AS shift",
    )
    return write_intermediate(replica_assignments.unionByName(local_assignments))


def _search(
    sets: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the search tasks assigned in ``seats``, returning ``(node, root, links)`` per task.

    ``links`` counts the rows a node links to, and ``root`` identifies its spanning tree.
    """
    threshold = similarity.ratio

    def search_group(group: pa.Table) -> pa.Table:
        nodes, copies, sizes, is_replica = (
            group[name].to_numpy() for name in ("node", "copies", "n_shingles", "guest")
        )
        shingles = pc.list_flatten(group["shingles"]).to_numpy()
        include_local_pairs = (
            group["shift"][0].as_py() == 0 and not group["cell"][0]["core"].as_py()
        )
        roots = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for query, matches in find_similar_sets(
            shingles, sizes, is_replica, threshold, include_local_pairs
        ):
            link_counts[query] += copies[matches].sum()
            link_counts[matches] += copies[query]
            is_matched_root = np.zeros(len(nodes), bool)
            is_matched_root[roots[matches]] = True
            roots[is_matched_root[roots]] = roots[query]
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    task_groups = broadcast_or_salted_join(sets, seats, ["node"]).groupBy(
        "cell", "wing", "shift"
    )
    return task_groups.applyInArrow(
        search_group, "node bigint, root bigint, links bigint"
    )


def _sketch(similarity: SimilarityConfig) -> Column:
    """Return the size, 128-bit digest and lowest-hash sample of each text's shingle set."""
    sample_fraction = float(1 - similarity.ratio) * _PREFILTER_MARGIN
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def sketch_block(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        is_sampled = shingles <= max_hash
        digest_halves = (
            blocks.group_sums(hashes, sizes)
            for hashes in (shingles, blocks.mix64(shingles))
        )
        sample = blocks.to_list_array(
            shingles[is_sampled], blocks.group_sums(is_sampled, sizes)
        )
        columns = [sizes, *(half.view(np.int64) for half in digest_halves), sample]
        return pa.StructArray.from_arrays(columns, [*_DIGEST_COLUMNS, "sample"])

    @arrow_udf(
        ", ".join(f"{name} bigint" for name in _DIGEST_COLUMNS)
        + ", sample array<bigint>"
    )
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_block(*sets)
                for sets in _iter_shingle_sets(texts, similarity.words)
            ]
        )

    return sketch_udf("text")


def _shingles(similarity: SimilarityConfig) -> Column:
    @arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                blocks.to_list_array(*sets)
                for sets in _iter_shingle_sets(texts, similarity.words)
            ]
        )

    return shingles_udf("text")


def _iter_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, yield every text's distinct shingles, flattened, and the count per text."""
    for block_slice in blocks.block_slices(texts):
        block = blocks.TextBlock(pc.ascii_lower(texts[block_slice]))
        starts, ends = blocks.runs(~block.spaces())
        text_indices = block.owners(starts)
        # Zero-pad every text so that a short one still produces a full shingle.
        padded = np.zeros(len(starts) + block.size * width, np.uint64)
        padded[np.arange(len(starts)) + text_indices * width] = block.hashes(
            starts, ends
        )
        word_counts = block.count(text_indices)
        window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        text_indices, window_offsets = blocks.expand_counts(window_counts)
        text_offsets = np.cumsum(word_counts + width) - (word_counts + width)
        shingles = blocks.window_hashes(padded, width)[
            text_offsets[text_indices] + window_offsets
        ]
        for start, end in pairwise([0, *np.cumsum(window_counts).tolist()]):
            shingles[start:end].sort()
        is_distinct = blocks.differs_from_previous(shingles) | (window_offsets == 0)
        yield shingles[is_distinct], block.count(text_indices[is_distinct])
