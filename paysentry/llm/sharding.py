"""A reproducible shuffle of a table into shards of equal row counts, from a permutation of row numbers.

Rows are numbered 0..n-1 in an order that their own values fix. A keyed Feistel network permutes the
numbers: position p lies in shard p mod k at slot p div k. So the place of any row follows from its
number alone, and no row is compared or moved to find it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysentry.sources.tables import table_path

#: Rows are numbered within so many hash buckets at a time; fixed, as the row numbers depend on it.
BUCKETS = 4096
ROUNDS = 4


def number_rows(rows: DataFrame, order_by: list[str], name: str = "row_number", buckets: int = BUCKETS) -> DataFrame:
    """Append a number from 0 without gaps that depends only on the values in ``order_by``.

    Rows that are equal in all of them are interchangeable: they get neighbouring numbers in any order.
    """
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(buckets)).cast("int"))
    before = (keyed.groupBy("_bucket").count()  # one row for each bucket
              .withColumn("_before", F.sum("count").over(Window.orderBy("_bucket")) - F.col("count"))
              .select("_bucket", "_before"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by)) - 1
    return (keyed.withColumn("_place", place).join(F.broadcast(before), "_bucket")
            .withColumn(name, F.col("_before") + F.col("_place")).drop("_bucket", "_before", "_place"))


def _feistel(number: Column, width: int, height: int, seed: int) -> Column:
    """Permute 0..width*height-1: in each round either half is shifted by a hash of the other."""
    def shift(value: Column, half: Column, i: Column, key: int, size: int) -> Column:
        return F.pmod(value + F.pmod(F.xxhash64(half, i, F.lit(seed), F.lit(key)), F.lit(size)), F.lit(size))

    def turn(s: Column, i: Column) -> Column:
        left = shift(s["left"], s["right"], i, 0, width)
        return F.struct(left.alias("left"), shift(s["right"], left, i, 1, height).alias("right"))

    halves = F.struct(F.pmod(number, F.lit(width)).alias("left"),
                      ((number - F.pmod(number, F.lit(width))) / width).cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda s: s["right"] * width + s["left"])


def _longest_walk(spark: SparkSession, count: int, width: int, height: int, seed: int) -> int:
    """The most steps that a number beyond ``count`` takes to come back below it.

    If a number takes t steps, the next ones on its way take t - 1, t - 2 and so on. So if some come
    back within the limit but none takes all of it, no walk is longer (the others never come back,
    and no number below ``count`` leads to them).
    """
    limit = 8
    while True:
        def step(s: Column, _: Column) -> Column:
            return F.when(s["at"] < count, s).otherwise(F.struct(
                _feistel(s["at"], width, height, seed).alias("at"), (s["steps"] + 1).alias("steps")))

        start = F.struct(F.col("id").alias("at"), F.lit(0).alias("steps"))
        walks = spark.range(count, width * height).select(F.aggregate(F.sequence(F.lit(1), F.lit(limit)), start, step).alias("walk"))
        longest = walks.where(F.col("walk.at") < count).agg(F.max("walk.steps")).first()[0] or 0
        if longest < limit:
            return longest
        limit *= 4


def permuted(spark: SparkSession, number: Column, count: int, seed: int = 0) -> Column:
    """The place of a row number among 0..count-1 after the shuffle that ``seed`` fixes.

    The network permutes a rectangle of slightly more than ``count`` numbers. A number that lands
    beyond ``count`` walks on until it lands below. The numbers beyond are about as many as the root
    of ``count``, and the longest walk is found from them beforehand, so every walk ends.
    """
    if count < 2:
        return number.cast("long")
    width = math.isqrt(count - 1) + 1
    height = -(-count // width)
    walk = _longest_walk(spark, count, width, height, seed)
    return F.aggregate(F.sequence(F.lit(0), F.lit(walk)), number.cast("long"),
                       lambda at, i: F.when((i > 0) & (at < count), at).otherwise(_feistel(at, width, height, seed)))


def assign_shards(rows: DataFrame, shards: int, order_by: list[str], seed: int = 0) -> DataFrame:
    """Append ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps).

    Shards differ by one row at most. Columns of ``rows`` with these names are replaced. Nulls order
    as values; an empty table stays empty.
    """
    rows = rows.drop("row_number", "shard", "slot")
    place = permuted(rows.sparkSession, F.col("row_number"), rows.count(), seed)
    return (number_rows(rows, order_by).withColumn("_place", place)
            .withColumns({"shard": F.pmod("_place", F.lit(shards)).cast("int"),
                          "slot": F.floor(F.col("_place") / shards).cast("long")}).drop("_place"))


def shuffled_shards_job(spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0) -> DataFrame:
    """The shard and slot of every document in a seeded shuffle over ``shards`` files of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(docs, shards, ["doc_id", "text_crc32", "size"], seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
