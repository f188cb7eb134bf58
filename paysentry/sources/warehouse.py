"""Warehouse tables that always show completed writes.

A table is a folder of numbered writes. Spark marks a write as complete when all of its files are in place, and
readers take complete writes only. A write that fails or is still going on therefore leaves the table as it was,
and a table can be replaced by rows read from itself. Writes are named after what they replace:

* ``all-<number>-<id>`` replaces the whole table;
* ``part-<number>-<id>`` replaces only the partitions that it holds.

Earlier writes stay in the folder, for readers that opened them, until the warehouse's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE, PARTITIONS = "all", "part"


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The names of a folder's entries, sorted; none if there is no such folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def _next_write(spark: SparkSession, path: str, kind: str) -> str:
    numbers = [int(n.split("-")[1]) for n in _folders(spark, path) if n.startswith((f"{WHOLE}-", f"{PARTITIONS}-"))]
    return f"{path.rstrip('/')}/{kind}-{max(numbers, default=0) + 1:09d}-{uuid.uuid4().hex[:8]}"


def _write(df: DataFrame, folder: str, partition: Column | None) -> None:
    if partition is None:
        df.write.parquet(folder)
    else:
        # Rows of one partition go to few files, and those of a large one to several tasks.
        df.withColumn("__partition", partition).hint("rebalance", "__partition").write.mode("append").partitionBy("__partition").parquet(folder)


def write_table(df: DataFrame, path: str, partition: Column | None = None) -> str:
    """Create or replace the table at ``path``. Returns the folder of this write, which holds just these rows.

    ``partition`` is an expression over the columns that says which partition a row belongs to, for tables that
    ``merge_rows`` keeps current.
    """
    folder = _next_write(df.sparkSession, path, WHOLE)
    _write(df, folder, partition)
    return folder


def current_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folders that make up the table now, by partition. An unpartitioned table is one, with an empty name."""
    writes = [n for n in _folders(spark, path) if "-" in n and "_SUCCESS" in _folders(spark, f"{path}/{n}")]
    writes.sort(key=lambda n: n.split("-")[1:])
    whole = [i for i, n in enumerate(writes) if n.startswith(f"{WHOLE}-")]
    current = {}
    for name in writes[whole[-1] if whole else 0:]:
        parts = [p for p in _folders(spark, f"{path}/{name}") if p.startswith("__partition=")]
        files = any(p.endswith(".parquet") for p in _folders(spark, f"{path}/{name}"))
        current |= {p: f"{path}/{name}/{p}" for p in parts} or ({"": f"{path}/{name}"} if files else {})
    return current


def read_warehouse_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table's rows as of now, whatever is written later.

    A partitioned table without rows has no files to tell its columns from, and needs a ``schema``.
    """
    folders = list(current_folders(spark, path).values())
    if not folders:
        if schema and _folders(spark, path):
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no completed write of a table in {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*folders)


def merge_rows(rows: DataFrame, path: str, key: str, partition: Column) -> None:
    """Insert ``rows`` into a partitioned table, or replace those with the same ``key``.

    ``rows`` has the table's columns and one row per key. Only the partitions that the rows belong to, now or
    before, are written anew, as one write: readers see all of a merge or nothing. Merging the same rows again
    changes nothing. A table that doesn't exist yet is created.
    """
    spark = rows.sparkSession
    current = current_folders(spark, path)
    if not current:
        write_table(rows, path, partition)
        return
    if "" in current:
        raise ValueError(f"the table in {path} has no partitions")
    stored = spark.read.schema(rows.schema).parquet(*current.values())
    moved = stored.select(key, partition.alias("part")).join(rows.select(key), key, "left_semi").select("part")
    # One name for each partition, of which a table has few.
    touched = {f"__partition={r['part']}" for r in rows.select(partition.alias("part")).union(moved).distinct().collect()}
    folder = _next_write(spark, path, PARTITIONS)
    before = [current[p] for p in sorted(touched) if p in current]
    merged = rows
    if before:
        merged = spark.read.schema(rows.schema).parquet(*before).join(rows.select(key), key, "left_anti").select(*rows.columns).unionByName(rows)
    for name in touched:
        # A partition that loses its last row has an empty folder.
        place = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(place)
    _write(merged, folder, partition)
