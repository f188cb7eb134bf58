"""Warehouse loading and the star schema.

``load_warehouse`` stores the three raw tables as delivered. The star schema
is a slim payment fact table (one row per transaction) plus date, user and
merchant dimensions. Dimensions are small relative to the fact table and join
to it on ``date_id``, ``user_id`` and ``receiver_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import (date_key, day_name, month_name, pct,
                                         weekend_flag)
from paysentry.operators.dedupe import distinct_payments
from paysentry.schemas import FACT_COLUMNS, FACT_SCHEMA, LABEL_COLUMNS, SCHEMAS
from paysentry.session import warehouse_root
from paysentry.sources.tables import read_csv_table, read_table, table_path
from paysentry.sources.warehouse import read_warehouse_table, table_location, write_table

#: Leading digits of a date's key that name a partition of the fact table: 6 for months, 8 for days, which suit
#: tables of many terabytes. Stored tables keep the partitions that they were built with.
PARTITION_DIGITS = 6
WAREHOUSE_TABLES = ["payments", "payers", "merchants"]


def fact_transactions(payments: DataFrame) -> DataFrame:
    """Slim fact table: four keys and eight measures per distinct payment."""
    sources = [c for c in FACT_COLUMNS if c != "date_id"] + ["date"]
    return (distinct_payments(payments, sources)
            .withColumn("date_id", date_key(F.col("date")))
            .select(*FACT_COLUMNS))


def dim_date(payments: DataFrame) -> DataFrame:
    """Calendar attributes of every date that has a payment."""
    dates = payments.select(F.col("date").alias("full_date")).where(
        F.col("full_date").isNotNull()).distinct()
    d = F.col("full_date")
    return dates.select(d, date_key(d).alias("date_id"), day_name(d).alias("day_of_week"),
                        month_name(d).alias("month"), F.quarter(d).alias("quarter"),
                        weekend_flag(d).alias("is_weekend"))


def dim_users(payers: DataFrame) -> DataFrame:
    """User dimension: every payer row with all 13 profile columns."""
    return payers.select(*SCHEMAS["payers"].fieldNames())


def dim_merchants(merchants: DataFrame) -> DataFrame:
    """Merchant dimension: every merchant row with all 9 columns."""
    return merchants.select(*SCHEMAS["merchants"].fieldNames())


def fraud_labels_extract(payments: DataFrame) -> DataFrame:
    """Eleven-column label extract, one row per distinct payment."""
    return distinct_payments(payments, LABEL_COLUMNS).select(*LABEL_COLUMNS)


def build_star_schema(payments: DataFrame, payers: DataFrame, merchants: DataFrame,
                      root: str) -> DataFrame:
    """Write fact_transactions, dim_date, dim_users and dim_merchants under ``root``.

    Every table is replaced, so a rerun gives the same rows. Returns the
    stored fact table, read back.
    """
    spark = payments.sparkSession
    write_table(dim_date(payments), table_location(root, "dim_date"))
    write_table(dim_users(payers), table_location(root, "dim_users"))
    write_table(dim_merchants(merchants), table_location(root, "dim_merchants"))
    write_table(fact_transactions(payments), table_location(root, "fact_transactions"), fact_partition())
    return read_fact(spark, table_location(root, "fact_transactions"))


def fact_partition() -> Column:
    """The fact table's partitions, of which late payments change few."""
    return F.coalesce(F.left("date_id", F.lit(PARTITION_DIGITS)), F.lit("undated"))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_warehouse_table(spark, path, FACT_SCHEMA)


def load_warehouse(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Store the raw payments, payers and merchants as warehouse tables.

    Tables are kept as delivered (repeated payment rows included) and replace
    earlier copies. The label counts and fraud rate of the stored payments
    become the table ``label_profile``. Returns one row per table with its
    stored row and column counts.
    """
    stored = _store_tables({name: read_table(spark, raw_dir, name) for name in WAREHOUSE_TABLES}, root)
    write_table(label_profile(stored["payments"]), table_location(root, "label_profile"))
    shapes = [table.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count"))
              for name, table in stored.items()]
    return shapes[0].unionByName(shapes[1]).unionByName(shapes[2])


def load_csv_exports(spark: SparkSession, export_dir: str, root: str) -> DataFrame:
    """Store the exports ``payments.csv``, ``payers.csv`` and ``merchants.csv`` as typed warehouse tables.

    Each replaces its earlier copy and keeps all delivered rows. Returns the stored payments.
    """
    tables = {name: read_csv_table(spark, table_path(export_dir, name, "csv"), name) for name in WAREHOUSE_TABLES}
    return _store_tables(tables, root)["payments"]


def _store_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    return {name: table.sparkSession.read.schema(SCHEMAS[name]).parquet(write_table(table, table_location(root, name)))
            for name, table in tables.items()}


def label_profile(payments: DataFrame) -> DataFrame:
    """Rows per fraud label of the stored payments and the overall fraud rate (2 decimals)."""
    counts = payments.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value, so this window covers a bounded handful of rows.
    everything = Window.partitionBy(F.lit(1))
    frauds = F.sum(F.when(F.col("is_fraud") == 1, F.col("rows")).otherwise(0)).over(everything)
    return counts.withColumn(
        "fraud_rate_pct", F.round(pct(frauds, F.sum("rows").over(everything)), 2))


# Jobs over a folder of raw tables -------------------------------------------------------


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_warehouse(spark, data_dir, table_location(warehouse_root(spark), "raw"))


def build_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payments, payers, merchants = (read_table(spark, data_dir, n)
                                   for n in ("payments", "payers", "merchants"))
    return build_star_schema(payments, payers, merchants, table_location(warehouse_root(spark), "star"))


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_table(dim_date(read_table(spark, data_dir, "payments")),
                       table_location(warehouse_root(spark), "star/dim_date"))
    return spark.read.parquet(path)


def dim_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_table(dim_users(read_table(spark, data_dir, "payers")),
                       table_location(warehouse_root(spark), "star/dim_users"))
    return spark.read.parquet(path)


def dim_merchants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_table(dim_merchants(read_table(spark, data_dir, "merchants")),
                       table_location(warehouse_root(spark), "star/dim_merchants"))
    return spark.read.parquet(path)


def dedupe_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_payments(read_table(spark, data_dir, "payments"))


def fraud_labels_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_labels_extract(read_table(spark, data_dir, "payments"))


def apply_label_updates(fact: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Fact rows with delivered labels applied: ``is_fraud`` and its ``label_source``.

    Labels for transactions absent from the fact table are ignored. Both sides
    are keyed by unique transaction ids, so the shuffled join has no hot key.
    """
    labels = fraud_labels.select("transaction_id", F.col("is_fraud").alias("__label")).dropDuplicates(
        ["transaction_id"])
    joined = fact.join(labels, "transaction_id", "left")
    return joined.select(
        *[c for c in fact.columns if c != "is_fraud"],
        F.coalesce(F.col("__label"), F.col("is_fraud")).alias("is_fraud"),
        F.when(F.col("__label").isNotNull(), F.lit("fraud_labels")).otherwise(F.lit("payments"))
        .alias("label_source"))


def apply_label_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and update its labels to the delivered ones. Returns each label and its source."""
    path = table_location(warehouse_root(spark), "star/fact_transactions")
    write_table(fact_transactions(read_table(spark, data_dir, "payments")), path, fact_partition())
    updated = apply_label_updates(read_fact(spark, path), read_table(spark, data_dir, "fraud_labels"))
    write_table(updated.select(*FACT_COLUMNS), path, fact_partition())
    return updated.select("transaction_id", "is_fraud", "label_source")
