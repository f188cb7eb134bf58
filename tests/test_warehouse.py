"""Warehouse writes replace earlier tables as a whole, and CSV deliveries read the same as Parquet."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paysentry.plans import warehouse
from paysentry.schemas import FACT_SCHEMA, SCHEMAS
from paysentry.sources.tables import read_csv_table, read_table
from paysentry.sources.warehouse import current_folders, merge_rows, read_warehouse_table, write_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rerun_leaves_identical_tables(spark, scratch_dir):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    first = warehouse.load_warehouse(spark, data_dir, f"{scratch_dir}/raw")
    shapes = {r["table_name"]: (r["row_count"], r["column_count"]) for r in first.collect()}
    again = warehouse.load_warehouse(spark, data_dir, f"{scratch_dir}/raw")
    assert {r["table_name"]: (r["row_count"], r["column_count"]) for r in again.collect()} == shapes
    assert shapes["payments"][1] == 30 and shapes["payers"][1] == 13 and shapes["merchants"][1] == 9
    stored = read_warehouse_table(spark, f"{scratch_dir}/raw/payments")
    assert stored.count() == read_table(spark, data_dir, "payments").count()


def test_star_schema_rerun_and_keys(spark, scratch_dir):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    p, u, m = (read_table(spark, data_dir, n) for n in ("payments", "payers", "merchants"))
    fact = warehouse.build_star_schema(p, u, m, f"{scratch_dir}/star")
    before = _rows(fact)
    fact2 = warehouse.build_star_schema(p, u, m, f"{scratch_dir}/star")
    assert _rows(fact2) == before
    dims = read_warehouse_table(spark, f"{scratch_dir}/star/dim_date")
    orphans = fact2.join(dims, "date_id", "left_anti").count()
    assert orphans == 0
    assert fact2.select("transaction_id").distinct().count() == fact2.count()


CSV = '''merchant_id,merchant_name,merchant_category,merchant_size,city,city_tier,avg_daily_transactions,is_registered,rating
M1,"Tea, ""Best"" & Co","line
break",,"", Tier 1 ,12,1,0.30000000000000004
M2,\\,"a\r\nb","\\""","''","Ñ漢",,0,5e-324
'''


def test_csv_text_is_read_unchanged(spark, tmp_path):
    (tmp_path / "merchants.csv").write_text(CSV, newline="")
    assert [tuple(r) for r in read_csv_table(spark, str(tmp_path / "merchants.csv"), "merchants").orderBy("merchant_id").collect()] == [
        ("M1", 'Tea, "Best" & Co', "line\nbreak", None, "", " Tier 1 ", 12, 1, 0.1 + 0.2),
        ("M2", "\\", "a\r\nb", '\\"', "''", "Ñ漢", None, 0, 5e-324)]


def test_csv_with_a_wrong_type_is_refused(spark, tmp_path):
    (tmp_path / "merchants.csv").write_text(CSV.replace(",12,", ",twelve,"), newline="")
    with pytest.raises(Exception, match="twelve"):
        read_csv_table(spark, str(tmp_path / "merchants.csv"), "merchants").collect()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_csv_exports_become_typed_tables(spark, tmp_path, zone):
    # The second time doesn't exist in New York, where clocks skip that hour.
    times = ["2024-01-01 00:00:00", "2024-03-10 02:30:00", "2024-12-31 23:59:59.123456"]
    blank = [""] * 24
    lines = [",".join([f"T{i}", "U1", "M1", "Merchant", "0.1", t, t[:10], *blank[:23]]) for i, t in enumerate(times)]
    (tmp_path / "payments.csv").write_text("\n".join([",".join(SCHEMAS["payments"].names), *lines, lines[0], ""]))
    (tmp_path / "payers.csv").write_text(",".join(SCHEMAS["payers"].names) + "\n")
    (tmp_path / "merchants.csv").write_text(CSV, newline="")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for _ in range(2):
            stored = warehouse.load_csv_exports(spark, str(tmp_path), str(tmp_path / "tables"))
        rows = stored.orderBy("transaction_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert stored.schema == SCHEMAS["payments"]
    expected = [dt.datetime.fromisoformat(t) for t in [times[0], *times]]
    assert [(r["timestamp"], r["date"], r["is_fraud"]) for r in rows] == [(t, t.date(), None) for t in expected]
    assert read_warehouse_table(spark, str(tmp_path / "tables/payers")).count() == 0
    assert read_warehouse_table(spark, str(tmp_path / "tables/merchants")).count() == 2


def test_a_failed_write_leaves_the_earlier_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_warehouse_table(spark, path)
    write_table(spark.range(5), path)
    opened = read_warehouse_table(spark, path)
    broken = spark.range(100, 200, 1, 4).select(F.when(F.col("id") < 199, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(PySparkException, match="stop"):
        write_table(broken, path)
    assert read_warehouse_table(spark, path).count() == 5
    write_table(read_warehouse_table(spark, path).where("id > 2"), path)
    assert _rows(read_warehouse_table(spark, path)) == [(3,), (4,)]
    assert opened.count() == 5  # readers keep the rows they opened


def test_merged_rows_replace_those_with_the_same_key(spark, tmp_path):
    path, part = str(tmp_path / "table"), F.col("day")

    def merge(*rows):
        merge_rows(spark.createDataFrame(rows, "id long, day string, v int"), path, "id", part)
        schema = spark.createDataFrame([], "id long, day string, v int").schema
        return _rows(read_warehouse_table(spark, path, schema)), current_folders(spark, path)

    merge((1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "c", 1))
    rows, before = merge((2, "a", 2), (5, "b", 2))
    assert rows == [(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "c", 1), (5, "b", 2)]
    again, after = merge((2, "a", 2), (5, "b", 2))
    assert again == rows
    assert before["__partition=c"] == after["__partition=c"]  # only touched partitions are written
    rows, _ = merge((4, "a", 3))  # moves to another partition and leaves its own empty
    assert rows == [(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "a", 3), (5, "b", 2)]


def test_fact_table_keeps_its_columns(spark):
    stored = warehouse.apply_label_updates_job(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    path = spark.conf.get("spark.sql.warehouse.dir") + "/star/fact_transactions"
    fact = warehouse.read_fact(spark, path)
    assert fact.schema == FACT_SCHEMA
    assert _rows(fact.select("transaction_id", "is_fraud")) == _rows(stored.select("transaction_id", "is_fraud"))


def test_label_updates_prefer_delivered_labels(spark):
    fact = spark.createDataFrame([("T1", 0), ("T2", 1), ("T3", 0)], "transaction_id string, is_fraud int")
    labels = spark.createDataFrame([("T1", 1), ("T9", 1)], "transaction_id string, is_fraud int")
    out = {r[0]: (r[1], r[2]) for r in warehouse.apply_label_updates(fact, labels).collect()}
    assert out == {"T1": (1, "fraud_labels"), "T2": (1, "payments"), "T3": (0, "payments")}
