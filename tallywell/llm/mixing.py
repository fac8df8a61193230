"""Interleave sources so that every contiguous range of the mix follows the target weights.

Each source's documents are reshuffled every epoch, concatenated and packed into fixed-size token
blocks. Slot ``i`` of the mix is assigned the golden-ratio point ``i / phi mod 1``. The cumulative
weights map that point to a source, and a source's k-th slot holds its k-th block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tallywell.llm import frames
from tallywell.llm.frames import write_intermediate
from tallywell.operators.joins import lookup_join

# The sources table is sorted in a single task and broadcast, so its row count is limited.
MAX_SOURCES = 500_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INVERSE_PHI = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus's tokens, capped at ``max_epochs`` passes."""

    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs > 0 and self.block_tokens > 0):
            raise ValueError(f"Invalid {self}")


@dataclass(frozen=True)
class MixPlan:
    """The token allocation and block schedule of a mix.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target``. ``pieces`` has one
    row per document span: ``tokens`` tokens of ``doc_id``, starting at ``first_token``, placed at
    ``position`` in the block at ``slot``. Slots are contiguous, and only a source's last block can
    be partial.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame
    recipe: MixConfig

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` for every corpus row."""
        tokens_used = self.pieces.groupBy("row").agg(F.sum("tokens").alias("taken"))
        doc_usage = self.documents.join(tokens_used, "row", "left").fillna({"taken": 0})
        doc_usage = lookup_join(doc_usage, broadcast(self.sources), ["source"])
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of the planned corpus as often as it is sampled, without a shuffle.

        The document truncated at a source's target is included if its middle token is sampled. Rows
        with the same id, text and source are sampled equally often. A row without tokens is sampled
        along with its neighbors in the epoch's random order.
        """
        midpoint_spans = self.pieces.filter(
            "size div 2 BETWEEN first_token AND first_token + tokens - 1"
        )
        epoch_cutoffs = midpoint_spans.groupBy("source", "epoch").agg(
            F.max("lot").alias("last_lot")
        )
        keyed_docs = frames.add_working_columns(docs, **_identity_columns())
        keyed_docs = lookup_join(
            keyed_docs, broadcast(write_intermediate(epoch_cutoffs)), ["source"]
        )
        return frames.restore_columns(
            keyed_docs.filter(_epoch_sort_key(self.recipe) <= col("last_lot")), docs
        )


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    weight_cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(col("text").cast("string"), lit(_WORD_PATTERN))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    token_count: Column | None = None,
) -> MixPlan:
    """Allocate the token budget across ``source`` values by ``weight`` and schedule their blocks.

    Any shortfall after ``max_epochs`` is redistributed to the other sources by weight, and each
    source meets its target to the nearest token. ``token_count`` gives the size of a row and
    defaults to its word count. Null and empty texts have no tokens, long texts span several blocks,
    null is a valid source, and duplicate rows count separately. The plan depends on the seed, but
    not on row order or extra columns. Input without tokens gives an empty mix.
    """
    size = greatest(
        (word_count() if token_count is None else token_count).cast("bigint"), lit(0)
    )
    columns = {"doc_id": col("doc_id"), **_identity_columns(), "size": size}
    projected = frames.add_working_columns(docs, **columns).select(*columns)
    documents = write_intermediate(
        projected.withColumn("row", monotonically_increasing_id())
    )

    source_sizes = write_intermediate(
        documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if source_sizes.count() > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")
    sources = write_intermediate(
        _allocate_quotas(source_sizes.withColumn("weight", weight), config)
    )

    spans = _pack_blocks(documents, sources, config).join(
        _schedule_slots(sources), ["number", "block"]
    )
    return MixPlan(documents, sources, spans.drop("number", "block"), config)


def golden_stride(n_slots: int) -> int:
    """Return a low-discrepancy stride near ``n_slots / phi`` that is coprime with ``n_slots``.

    Rounding the golden-ratio points to this lattice gives every source its exact block count. The
    sum of the partial quotients of ``stride / n_slots`` bounds the discrepancy of every prefix.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(n_slots * _INVERSE_PHI)
    candidates = sorted(
        range(max(1, ideal_stride - 64), ideal_stride + 65),
        key=lambda stride: abs(stride - ideal_stride),
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_partial_quotients,
    )


def _identity_columns() -> dict[str, Column]:
    identity = xxhash64(*frames.document_key().values())
    return {"source": col("source").cast("string"), "identity": identity}


def _epoch_sort_key(config: MixConfig) -> Column:
    """Return a seeded hash in [0, 2 ** 62) that orders a source's rows within an epoch."""
    return shiftrightunsigned(xxhash64("identity", "epoch", lit(config.seed)), 2)


def _allocate_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's token ``target``, rounded ``quota`` and range of lattice points."""
    weight = col("weight")
    global_window = Window.partitionBy()
    capacity = when(weight > 0, col("source_size") * config.max_epochs).otherwise(0)
    capacity_asc_window = Window.orderBy(try_divide(capacity, weight), "source")
    capacity_desc_window = Window.orderBy(
        try_divide(capacity, weight).desc(), desc("source")
    )
    # Water-filling: compute tokens per unit weight, assuming all sources with less capacity per
    # weight are exhausted. The maximum over all sources is the actual rate.
    remaining_budget = F.sum("source_size").over(global_window) * float(config.budget)
    remaining_budget -= F.sum(capacity).over(capacity_asc_window) - capacity
    rate = try_divide(
        remaining_budget, F.sum(greatest(weight, lit(0))).over(capacity_desc_window)
    )
    uncapped_target = coalesce(weight * F.max("rate").over(global_window), lit(0.0))
    name_window = Window.orderBy("source")
    return (
        sources.withColumn("rate", rate)
        .withColumn(
            "target",
            greatest(least(capacity.cast("double"), uncapped_target), lit(0.0)),
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("blocks", ceil(col("quota") / config.block_tokens))
        .withColumn("number", row_number().over(name_window))
        .withColumn("first_point", F.sum("blocks").over(name_window) - col("blocks"))
        .drop("rate")
    )


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Return ``(slot, number, block)``, mapping each slot to a source and one of its blocks."""
    spark = sources.sparkSession
    n_sources, n_slots = sources.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    # Use as many equal-width bins as there are sources to turn the range join into an equi-join.
    bin_width = n_slots // max(n_sources, 1) + 1
    source_ranges = sources.filter("blocks > 0").selectExpr(
        "number",
        "first_point",
        "blocks",
        f"explode(sequence(first_point div {bin_width}, (first_point + blocks - 1) div {bin_width})) cell",
    )
    point_sql = f"bigint(cast(id AS decimal(19)) * {golden_stride(n_slots)} % {max(n_slots, 1)})"
    points = spark.range(n_slots).selectExpr(
        "id AS slot",
        f"{point_sql} AS point",
        f"{point_sql} div {bin_width} AS cell",
        f"id div {n_slots // frames.choose_chunk_count(spark, n_slots) + 1} AS piece",
    )
    assigned_slots = points.join(broadcast(source_ranges), "cell")
    assigned_slots = assigned_slots.filter(
        "point - first_point BETWEEN 0 AND blocks - 1"
    )
    assigned_slots = assigned_slots.select("slot", "number", "piece")
    return frames.with_cumulative_offset(
        assigned_slots, ["number"], ["slot"], lit(1), "block"
    )


def _pack_blocks(
    documents: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Pack each source's documents into token blocks, returning one row per document span."""
    epoch_docs = lookup_join(
        documents.filter("size > 0"), broadcast(sources), ["source"]
    )
    epochs = expr("explode(sequence(0, int((quota - 1) div source_size)))")
    epoch_docs = (
        epoch_docs.filter("quota > 0")
        .withColumn("epoch", epochs)
        .withColumn("lot", _epoch_sort_key(config))
    )
    chunk_width = 2**62 // frames.choose_chunk_count(
        documents.sparkSession, documents.count()
    )
    epoch_docs = epoch_docs.withColumn("piece", expr(f"lot div {chunk_width}"))
    docs_with_offsets = frames.with_cumulative_offset(
        epoch_docs, ["number", "epoch"], ["lot", "row"], col("size"), "start"
    )

    block_size = config.block_tokens
    block_indices = expr(
        f"explode(sequence(start div {block_size}, (end - 1) div {block_size}))"
    )
    return (
        docs_with_offsets.withColumn("start", expr("start + epoch * source_size"))
        .withColumn("end", expr("least(start + size, quota)"))
        .filter("start < end")
        .withColumn("block", block_indices)
        .withColumn("begin", expr(f"greatest(start, block * {block_size})"))
        .selectExpr(
            *("number", "block", "source", "epoch", "lot", "row", "doc_id", "size"),
            f"begin - block * {block_size} AS position",
            "begin - start AS first_token",
            f"least(end, (block + 1) * {block_size}) - begin AS tokens",
        )
    )
