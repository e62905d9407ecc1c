"""Shards of equal size along a Hilbert curve through the documents' metadata.

The curve visits every cell of a grid over several columns and never jumps, so
documents close on it are close in each column. Consecutive runs of it give
files whose minima and maxima are narrow in all these columns at once, and a
filter on any of them skips most files.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

#: Each column is cut into 2 ** BITS ranges.
BITS = 4
#: Equal texts stay in one shard unless they take more than this part of it.
GROUP_SHARE = 0.02
#: Rows of one text that are numbered in one task.
GROUP_ROWS = 1_000_000


def assign_shards(docs: DataFrame, columns: tuple[str, ...] = ("lang", "source", "n_chars"), shards: int = 16) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards with nearly equal bytes.

    ``docs`` needs ``doc_id``, ``text`` and two or three ``columns`` of strings
    or numbers. Returns for each row ``doc_id``, these columns, ``size`` (UTF-8
    bytes of the text plus 1), ``text_crc32``, ``shard`` and ``slot``, its place
    in the shard from 0 without gaps.

    A null text counts as empty; nulls in the columns come first. Equal texts
    lie together on the curve and in one shard, except for groups of more than
    ``GROUP_SHARE`` of a shard or ``GROUP_ROWS`` rows, which the end of a shard
    may cut. Ties go by id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", *columns, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = stored(rows.withColumn("cell", _cell(rows, columns)), "shard-rows")

    total = rows.agg(F.sum("size")).first()[0] or 0
    part = max(1, int(total / shards * GROUP_SHARE))
    groups = rows.groupBy("text_hash").agg(F.min("cell").alias("cell"), F.greatest(F.ceil(F.sum("size") / part), F.ceil(F.count("*") / GROUP_ROWS)).alias("parts"))
    large = stored(groups.where("parts > 1").select("text_hash", "parts", F.col("cell").alias("group_cell")), "large-text-groups")
    # their number is bounded: shards / GROUP_SHARE, and one for each GROUP_ROWS rows
    rows = rows.join(F.broadcast(large), "text_hash", "left").withColumns({"part": F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)), "cell": F.coalesce("group_cell", "cell")})

    pieces = rows.groupBy("text_hash", "part").agg(F.min("cell").alias("cell"), F.sum("size").alias("bytes"), F.count("*").alias("n"))
    placed = _running(_on_curve(pieces, columns), ["curve", "text_hash", "part"])
    middle = F.col("bytes_before") + F.col("bytes") / 2
    placed = stored(placed.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int")), "shard-pieces")
    first = placed.groupBy("shard").agg(F.min("n_before").alias("shard_start"))
    placed = placed.join(F.broadcast(first), "shard").select("text_hash", "part", "shard", (F.col("n_before") - F.col("shard_start")).alias("start"))

    order = Window.partitionBy("text_hash", "part").orderBy("doc_id", *columns)
    return rows.join(placed, ["text_hash", "part"]).select("doc_id", *columns, "size", "text_crc32", "shard", (F.col("start") + F.row_number().over(order) - 1).alias("slot"))


def _cell(rows: DataFrame, columns: tuple[str, ...]) -> Column:
    """The grid cell of a row: ranges that hold about as many rows each."""
    strings = {c for c, kind in rows.dtypes if kind == "string"}
    cuts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    numbers = rows.agg(F.lit(0), *(F.percentile_approx(F.col(c).cast("double"), cuts).alias(c) for c in columns if c not in strings)).first()

    def place(column: str) -> Column:
        if column in strings:
            above = [F.col(column) >= b for b in _range_starts(rows, column)]
        else:
            above = [F.col(column).cast("double") > b for b in sorted(set(numbers[column] or ()))]
        return F.when(F.col(column).isNull(), 0).otherwise(sum((x.cast("int") for x in above), F.lit(0)))

    return reduce(lambda cell, x: cell * (1 << BITS) + x, map(place, columns))


def _range_starts(rows: DataFrame, column: str) -> list[str]:
    """The smallest string of each range but the first. Whole strings are put in order, so it doesn't matter how alike they begin."""
    values = _running(rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"), F.lit(0).alias("bytes")), [column])
    total = values.agg(F.sum("n")).first()[0] or 1
    ranges = values.groupBy(F.floor(F.col("n_before") * (1 << BITS) / total)).agg(F.min(column).alias("start"))
    return sorted((r.start for r in ranges.collect()), key=str.encode)[1:]


def _on_curve(pieces: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Adds each cell's place on the curve."""
    dimensions = len(columns)
    places = sorted((sum(x << BITS * (dimensions - 1 - i) for i, x in enumerate(cell)), hilbert_index(cell, BITS)) for cell in product(range(1 << BITS), repeat=dimensions))
    return pieces.withColumn("curve", F.get(F.lit([p for _, p in places]), F.col("cell")))


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a grid point on the Hilbert curve of ``len(point)`` dimensions.

    From the highest bit down, the halves in which the point lies name a part
    of the cube. The curve passes the parts in Gray-code order, turned and
    mirrored in each so that its ends meet.
    """
    n = len(point)
    entry = turn = index = 0
    full = (1 << n) - 1
    for bit in range(bits - 1, -1, -1):
        part = sum((x >> bit & 1) << i for i, x in enumerate(point)) ^ entry
        gray = (part >> turn | part << (n - turn)) & full
        rank = gray
        for shift in range(1, n):
            rank ^= gray >> shift
        index = index << n | rank
        start = 0 if rank == 0 else (rank - 1) // 2 * 2 ^ (rank - 1) // 2 * 2 >> 1
        entry ^= (start << turn | start >> (n - turn)) & full
        axis = 0 if rank == 0 else _trailing_ones(rank if rank % 2 else rank - 1)
        turn = (turn + axis % n + 1) % n
    return index


def _trailing_ones(value: int) -> int:
    return (~value & value + 1).bit_length() - 1


def _running(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``bytes_before`` and ``n_before``: sums over all pieces that come earlier in ``order``.

    The pieces are sorted into ranges first. Sums run inside each range, and
    only one total for each range is added up in a single place.
    """
    ranged = stored(pieces.orderBy(*order).withColumn("range", F.spark_partition_id()), "sorted-pieces")
    sums = ranged.groupBy("range").agg(F.sum("bytes").alias("b"), F.sum("n").alias("m"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("range", F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("b"), F.coalesce(F.sum("m").over(earlier), F.lit(0)).alias("m"))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(starts), "range").select(*pieces.columns, (F.col("b") + F.coalesce(F.sum("bytes").over(inside), F.lit(0))).alias("bytes_before"), (F.col("m") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("n_before"))
