"""Partition documents into size-balanced shards with similar metadata, using a k-d tree.

Each leaf is a shard. A cell with several shards is split along its widest dimension at the
byte-weighted median, or as close to it as an odd shard count allows. All cells of a level are split
together. Exact medians come from iteratively refined histograms, so fitting the tree does not sort
or shuffle the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallywell.functions import quote_identifier
from tallywell.llm import frames
from tallywell.llm.frames import write_intermediate
from tallywell.operators.windows import running_sum

TARGET_BYTES = 256 << 20
# Limits broadcast size: each level's splits are broadcast, and there are fewer splits than shards.
MAX_SHARDS = 2_000_000

# A row's split key on an axis is its coordinate followed by a tie-breaking hash.
_COORDINATE_BITS, _TIE_BITS = 26, 36
_SPLIT_KEY_SQL = f"shiftleft(get(point, axis), {_TIE_BITS}) + tie"
_HISTOGRAM_BUCKETS = 256


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus one byte for a separator."""
    return coalesce(octet_length(col("text").cast("string")), lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = TARGET_BYTES,
    min_shards: int = 1,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Cells are split until they hold at most ``target_bytes``, if given, and at most
    ``1 / min_shards`` of the total bytes, to within one document. Numeric and temporal dimensions
    are split by value and others by hash; null, NaN and infinity sort first. Ties, such as rows
    from one very large source, are broken by a hash of id and text, which also orders the slots.

    Rows with the same id, text and dimensions share a shard, so duplicates or one very long text
    can leave another shard undersized or empty. A null or empty text counts as one byte. Existing
    ``shard`` and ``slot`` columns are overwritten and other columns are preserved. Empty input
    gives empty output.
    """
    if (
        not dimensions
        or min_shards < 1
        or (target_bytes is not None and target_bytes < 1)
    ):
        raise ValueError("Sharding needs a dimension and a positive target")
    working_columns = {
        "size": stored_size(),
        "tie": pmod(xxhash64(*frames.document_key().values()), lit(1 << _TIE_BITS)),
        "values": array(*(_as_number(docs, name) for name in dimensions)),
    }
    df = frames.add_working_columns(docs, **working_columns)
    points = write_intermediate(df.select(*working_columns))
    ranges = _per_axis("struct(min(values[{0}]), max(values[{0}]))", len(dimensions))
    n_rows, total_bytes, ranges = points.agg(count("*"), F.sum("size"), ranges).first()
    n_shards = max(
        min_shards,
        -(-total_bytes // target_bytes) if total_bytes and target_bytes else 1,
    )
    if n_shards > MAX_SHARDS:
        raise ValueError(
            f"{n_shards} shards are more than {MAX_SHARDS}; raise the target"
        )

    df, points = (_init_root_cell(frame, ranges, n_shards) for frame in (df, points))
    for _ in range((n_shards - 1).bit_length()):
        splits = _find_median_splits(points.filter("leaves > 1"), len(dimensions))
        df, points = _apply_splits(df, splits), write_intermediate(
            _apply_splits(points, splits)
        )

    chunk_id = pmod(
        "tie", lit(-(-frames.choose_chunk_count(docs.sparkSession, n_rows) // n_shards))
    )
    df, points = (frame.withColumn("piece", chunk_id) for frame in (df, points))
    df = frames.with_cumulative_offset(
        df, ["shard"], ["tie", "size"], lit(1), "slot", census=points
    )
    return frames.restore_columns(df, docs, shard=col("shard"), slot=col("slot"))


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, in slot order, into a new folder partitioned by shard."""
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _as_number(docs: DataFrame, name: str) -> Column:
    column = col(quote_identifier(name))
    data_type = docs.select(column).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return column.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        number = column.cast("double")
        return when(F.abs(number) < float("inf"), number)
    return when(column.isNotNull(), xxhash64(column).cast("double"))


def _per_axis(template: str, n_axes: int) -> Column:
    return array(*(expr(template.format(axis)) for axis in range(n_axes)))


def _init_root_cell(df: DataFrame, ranges: Sequence[tuple], n_shards: int) -> DataFrame:
    """Scale all dimensions to a common integer grid and assign every row to the root cell.

    A cell is identified by the index of its first shard.
    """

    def quantize_axis(axis: int, low: float | None, high: float | None) -> Column:
        # Halve first so that the difference of two doubles cannot overflow.
        low, high = (low or 0) / 2, (high or 0) / 2
        normalized = (col("values")[axis] / 2 - low) / (high - low or 1)
        return coalesce(floor(normalized * ((1 << _COORDINATE_BITS) - 2)) + 1, lit(0))

    point = array(*(quantize_axis(axis, *bounds) for axis, bounds in enumerate(ranges)))
    # Always 0. Spark would constant-fold a literal and plan the first join as a nested loop join.
    root_id = shiftright("tie", _TIE_BITS).cast("int")
    cell_columns = {"point": point, "shard": root_id, "leaves": lit(n_shards)}
    return df.withColumns(cell_columns).drop("values")


def _find_median_splits(points: DataFrame, n_axes: int) -> DataFrame:
    """Return ``(shard, axis, cut)`` for each cell. Keys at or above ``cut`` go to the upper child."""
    extent_template = (
        "named_struct('narrowness', min(point[{0}]) - max(point[{0}]), 'axis', {0},"
        " 'low', min(point[{0}]), 'high', max(point[{0}]))"
    )
    widest_axis = array_min(_per_axis(extent_template, n_axes)).alias("widest")
    cells = points.groupBy("shard", "leaves").agg(
        F.sum("size").alias("bytes"), widest_axis
    )
    # The median key is between ``low`` and ``high``, at byte offset ``wanted`` within that range.
    brackets = cells.selectExpr(
        "shard",
        "widest.axis",
        f"shiftleft(widest.low, {_TIE_BITS}) AS low",
        f"shiftleft(widest.high + 1, {_TIE_BITS}) - 1 AS high",
        "bytes * ((leaves div 2) / leaves) AS wanted",
    )
    while True:
        brackets = write_intermediate(_narrow_brackets(points, brackets))
        if brackets.filter("low < high").isEmpty():
            return brackets.selectExpr(
                "shard", "axis", "low + int(2 * wanted >= bytes) AS cut"
            )


def _narrow_brackets(points: DataFrame, brackets: DataFrame) -> DataFrame:
    """Narrow each cell's key range to the histogram bucket that contains the median."""
    keyed_points = points.join(broadcast(brackets), "shard").withColumn(
        "key", expr(_SPLIT_KEY_SQL)
    )
    bucket = expr(
        f"(key - low) div ((high - low) div {_HISTOGRAM_BUCKETS} + 1) AS bucket"
    )
    histogram = (
        keyed_points.filter("key BETWEEN low AND high")
        .groupBy("shard", "axis", "wanted", bucket)
        .agg(
            F.sum("size").alias("bytes"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
    )
    preceding_bytes = running_sum("bytes", ["shard"], "bucket") - col("bytes")
    candidate_buckets = histogram.withColumn("wanted", col("wanted") - preceding_bytes)
    return candidate_buckets.filter("0 <= wanted AND wanted < bytes").drop("bucket")


def _apply_splits(df: DataFrame, splits: DataFrame) -> DataFrame:
    is_upper = expr(f"{_SPLIT_KEY_SQL} >= cut")
    n_lower_leaves = expr("int(leaves div 2)")
    child_columns = {
        "shard": col("shard") + when(is_upper, n_lower_leaves).otherwise(0),
        "leaves": when(~is_upper, n_lower_leaves).otherwise(
            col("leaves") - n_lower_leaves
        ),
    }
    return (
        df.join(broadcast(splits), "shard", "left")
        .withColumns(child_columns)
        .drop("axis", "cut")
    )
