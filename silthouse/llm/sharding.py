"""Partition documents into shards of similar byte size, clustered by metadata with a k-d tree.

A node that covers several shards is split along its widest dimension, at the byte-weighted median.
All nodes of a level are split together, and the medians are found by iterative histogram
refinement, so only one row per node is collected and no task processes a whole node.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StructField

from silthouse.functions.comparison import quote_identifier
from silthouse.llm.tasks import workspace
from silthouse.operators.numbering import number_within_group
from silthouse.operators.star import join_dimension
from silthouse.session import materialize, materialize_measured
from silthouse.sources.folders import Folder

# Bytes a document takes in a shard in addition to its text, for its id.
ROW_OVERHEAD_BYTES = 8
# Capped because each level's split points are broadcast, one small row per node.
MAX_SHARDS = 1_000_000
HISTOGRAM_BINS = 4096
# As fractions of the shard size: how far a split may deviate from the median, and the largest
# group of duplicates that is kept together.
CUT_TOLERANCE = 0.001
MAX_GROUP_SHARE = 0.02

_GRID_SIZE = 2**31


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = 2**30,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length (0 for null) plus 8, and slots are consecutive from 0.
    Duplicate texts share a shard, unless their total size exceeds both the largest document and 2%
    of a shard. Ties in a dimension, such as a skewed source, are broken by a hash, and null
    metadata is treated as a distinct value. Null ids and duplicate rows get a slot like any other
    row. Texts are never split, so one larger than a shard unbalances the shards. Other columns are
    not read, and empty input returns no rows.

    Args:
        dimensions: Columns to cluster by. Numeric and datetime columns are split by value; other
            columns keep equal values together.
        shards: The number of shards; by default enough for about ``target_bytes`` per shard.
    """
    if not dimensions:
        raise ValueError("a k-d tree needs at least one dimension")
    with workspace(docs.sparkSession) as scratch:
        points, stats = _build_grid_points(
            docs, dimensions, id_column, text_column, scratch
        )
        total_bytes = stats["total"] or 0
        shards = (
            max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
        )
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must lie between 1 and {MAX_SHARDS}: {shards}"
            )
        max_group_bytes = max(
            stats["largest"] or 0, MAX_GROUP_SHARE * total_bytes / shards
        )
        points = _add_tiebreaker(points, max_group_bytes, scratch)
        # A node is identified by its first shard and covers ``span`` shards.
        points = points.withColumns({"shard": F.lit(0), "span": F.lit(shards)})
        for _ in range((shards - 1).bit_length()):
            points = materialize(points, scratch)
            points = _split(
                points, len(dimensions), CUT_TOLERANCE * total_bytes / shards
            )
        leaves = points.select("doc_id", "size", "text_crc32", "shard")
        numbered = number_within_group(
            leaves, "shard", ["doc_id", "text_crc32", "size"], "slot"
        )
        return materialize(
            numbered.select(*leaves.columns, (F.col("slot") - 1).alias("slot"))
        )


def write_shards(
    docs: DataFrame,
    assignment: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write one Parquet file per shard, in slot order. Duplicate rows follow their first copy."""
    locations = assignment.groupBy("doc_id", "text_crc32").agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    rows = docs.drop("shard", "slot")
    same_id = rows[id_column].eqNullSafe(locations["doc_id"])
    same_text = _checksum(rows[text_column]) == locations["text_crc32"]
    assigned = rows.join(locations, same_id & same_text).select(
        rows["*"], locations["place.shard"], locations["place.slot"]
    )
    sorted_docs = assigned.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _checksum(text: Column) -> Column:
    return F.zeroifnull(F.crc32(text.cast("binary")))


def _to_coordinate(field: StructField) -> Column:
    column = F.col(quote_identifier(field.name))
    if isinstance(field.dataType, DatetimeType):
        return column.cast("timestamp").cast("double")
    if isinstance(field.dataType, NumericType):
        return F.when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return F.xxhash64(column).cast("double")


def _build_grid_points(
    docs: DataFrame,
    dimensions: Sequence[str],
    id_column: str,
    text_column: str,
    scratch: Folder,
) -> tuple[DataFrame, dict]:
    """Return one point per document, min-max scaled to the grid, and summary statistics.

    The texts are dropped; only their sizes and hashes are kept.
    """
    text = F.col(text_column)
    axes = range(len(dimensions))
    size = F.zeroifnull(F.octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES
    points = docs.select(
        F.col(id_column).alias("doc_id"),
        size.alias("size"),
        _checksum(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
        F.array(*[_to_coordinate(docs.schema[name]) for name in dimensions]).alias(
            "point"
        ),
    )
    points, stats = materialize_measured(
        points,
        scratch,
        total=F.sum("size"),
        largest=F.max("size"),
        lows=F.array(*[F.zeroifnull(F.min(F.col("point")[axis])) for axis in axes]),
        highs=F.array(*[F.zeroifnull(F.max(F.col("point")[axis])) for axis in axes]),
    )

    def scale_to_grid(axis: int) -> Column:
        low = stats["lows"][axis]
        high = stats["highs"][axis]
        normalized = (F.col("point")[axis] - low) / (high - low or 1)
        return F.zeroifnull(F.floor(normalized * (_GRID_SIZE - 2)) + 1)

    return points.withColumn("point", F.array(*map(scale_to_grid, axes))), stats


def _add_tiebreaker(
    points: DataFrame, max_group_bytes: float, scratch: Folder
) -> DataFrame:
    """Add a ``tie`` column that orders points with equal coordinates.

    Duplicates totalling at most ``max_group_bytes`` share a point and tiebreaker, so no split
    separates them.
    """
    duplicate_groups = (
        points.groupBy("content")
        .agg(
            F.min("point").alias("shared"),
            F.count("*").alias("n"),
            F.sum("size").alias("bytes"),
        )
        .filter((F.col("n") > 1) & (F.col("bytes") <= max_group_bytes))
    )
    duplicate_groups = materialize(
        duplicate_groups.select("content", "shared"), scratch
    )
    tie = F.xxhash64("content", F.when(F.isnull("shared"), F.col("doc_id")))
    return (
        join_dimension(points, duplicate_groups, "content")
        .withColumns(
            {
                "point": F.coalesce("shared", "point"),
                "tie": F.pmod(tie, F.lit(_GRID_SIZE)),
            }
        )
        .drop("content", "shared")
    )


def _split(points: DataFrame, num_dims: int, tolerance: float) -> DataFrame:
    """Assign every point of an internal node to one of the node's two children."""
    searches = _materialize_for_broadcast(
        _init_median_searches(points.filter("span > 1"), num_dims)
    )
    while not searches.filter(
        (F.col("weight") > tolerance) & F.expr("low < high")
    ).isEmpty():
        searches = _materialize_for_broadcast(_narrow_median_searches(points, searches))
    splits = searches.selectExpr(
        "shard", "axis", "if(2 * wanted < weight, low, high + 1) AS cut"
    )
    is_right = _split_key() >= F.col("cut")
    half = F.expr("int(span div 2)")
    child_columns = {
        "shard": F.col("shard") + F.when(is_right, half).otherwise(0),
        "span": F.when(is_right, F.col("span") - half).otherwise(
            F.greatest(half, F.lit(1))
        ),
    }
    return (
        points.join(splits, "shard", "left")
        .withColumns(child_columns)
        .select(points.columns)
    )


def _split_key() -> Column:
    return F.col("point")[F.col("axis")] * _GRID_SIZE + F.col("tie")


def _init_median_searches(points: DataFrame, num_dims: int) -> DataFrame:
    """Initialize a weighted median search along each node's widest dimension.

    The median is at byte offset ``wanted`` within the key range ``low`` to ``high``.
    """
    extents = [F.expr(f"""struct(
            max(point[{axis}]) - min(point[{axis}]) AS width, {-axis} AS precedence, {axis} AS axis,
            min(point[{axis}] * {_GRID_SIZE} + tie) AS low, max(point[{axis}] * {_GRID_SIZE} + tie) AS high
        )""") for axis in range(num_dims)]
    nodes = points.groupBy("shard", "span").agg(
        F.array_max(F.array(*extents)).alias("widest"), F.sum("size").alias("weight")
    )
    target = "floor(weight * (span div 2 / span)) AS wanted"
    return nodes.selectExpr(
        "shard", "widest.axis", "widest.low", "widest.high", "weight", target
    )


def _narrow_median_searches(points: DataFrame, searches: DataFrame) -> DataFrame:
    """Narrow each search to the histogram bin that contains its median."""
    bin_index = F.expr(f"(key - low) div ((high - low) div {HISTOGRAM_BINS} + 1)")
    bins = (
        points.join(searches, "shard")
        .withColumn("key", _split_key())
        .filter("key BETWEEN low AND high")
        .groupBy("shard", "axis", "wanted", bin_index)
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("weight"),
        )
    )
    bin_offset = F.sum("weight").over(
        Window.partitionBy("shard").orderBy("low")
    ) - F.col("weight")
    candidates = bins.withColumn("wanted", F.col("wanted") - bin_offset)
    return candidates.filter("0 <= wanted AND wanted < weight").select(searches.columns)


def _materialize_for_broadcast(nodes: DataFrame) -> DataFrame:
    """Collect the per-node rows so they are computed only once, and mark them for broadcast."""
    return F.broadcast(
        nodes.sparkSession.createDataFrame(nodes.toArrow(), nodes.schema)
    )
