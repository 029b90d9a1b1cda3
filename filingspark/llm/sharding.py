"""Shards of near equal size along a key, by sampled splitters.

A sample in which a record's chance follows its size gives quantiles that cut the key into ranges
of about equal weight.  Ranges that turn out too heavy, because many records share a key, are
subdivided by the records' ids.  Totals of the ranges then place every record exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.running import running_totals

RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 40


def splitters(rows: DataFrame, key: str, record: str, size: str, ranges: int, total: int) -> list:
    """At most ``ranges`` keys that cut the rows into ranges of about equal size.

    Sampling is by a hash of ``record``, so a repeated task draws the same rows.  About
    ``ranges * SAMPLES_PER_RANGE`` rows are drawn, whatever the input's size.
    """
    chance = F.col(size) * (ranges * SAMPLES_PER_RANGE / max(total, 1))
    drawn = rows.where((F.shiftrightunsigned(F.xxhash64(F.lit("sample"), record), 11) / F.lit(float(1 << 53)) < chance) & F.col(key).isNotNull())
    placed = drawn.select(key, F.row_number().over(Window.orderBy(key)).alias("_n"))
    return sorted({r[0] for r in placed.where(F.col("_n") % SAMPLES_PER_RANGE == 0).select(key).collect()})


def range_of(key: Column, cuts: list) -> Column:
    """How many of the sorted ``cuts`` are at most ``key``, by binary search; 0 for a null key."""
    if not cuts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    table = F.array(*map(F.lit, cuts))
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                        lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))
    return F.coalesce(found, F.lit(0))


def shard_by_size(rows: DataFrame, key: str, record: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards follow ``key`` and their total ``size`` differs by about one record at most.  ``record``
    tells rows apart that share a key; rows equal in key, record and size are interchangeable.  Null
    keys come first; ``size`` must be positive.  An empty table gives no rows.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    ranged = rows.withColumn("_range", range_of(F.col(key), splitters(rows, key, record, size, ranges, total)))
    weights = {r[0]: r[1] for r in ranged.groupBy("_range").agg(F.sum(size)).collect()}
    parts = [max(1, round(weights.get(i, 0) * ranges / max(total, 1) / 2)) for i in range(max(weights, default=0) + 1)]
    celled = ranged.withColumn("_part", F.pmod(F.xxhash64(record), F.get(F.array(*map(F.lit, parts)), F.col("_range"))))
    placed = running_totals(celled, [], ["_range", "_part"], [key, record, size],
                            {"_before": F.col(size), "_row": F.lit(1)})
    middle = F.col("_before") + F.col(size) / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(firsts, "shard").select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
