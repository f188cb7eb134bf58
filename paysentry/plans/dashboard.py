"""Refresh of the tables behind the three dashboard pages.

* overview: headline KPIs, tier split, fraud by category and the monthly trend;
* investigation: the scored payment view and the default category drill-through;
* time patterns: fraud by weekday and the weekday-by-hour heat map.

Each table is replaced under ``<root>/dashboard/<name>``; the job returns one
row per table with its stored row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators.scoring import load_model
from paysentry.plans import reports, risk
from paysentry.session import warehouse_root
from paysentry.sources.tables import read_table
from paysentry.sources.warehouse import table_location, write_table


def dashboard_tables(payments: DataFrame, payers: DataFrame, merchants: DataFrame,
                     risk_model: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """(page, table) for every dashboard table, as lazy DataFrames."""
    scored = risk.scored_payments(payments, payers, load_model(risk_model), with_reasons=False)
    return {
        "executive_kpis": ("overview", risk.executive_kpis(scored)),
        "tier_split": ("overview", risk.tier_split(scored)),
        "fraud_by_category": ("overview", reports.fraud_by_category(payments, merchants)),
        "fraud_trend": ("overview", reports.fraud_trend(payments)),
        "investigation_view": ("investigation", risk.investigation_view(scored, merchants)),
        "category_drill_through": ("investigation", risk.category_drill_through(scored, merchants)),
        "fraud_by_weekday": ("time_patterns", reports.fraud_by_weekday(payments)),
        "fraud_by_weekday_hour": ("time_patterns", reports.fraud_by_weekday_hour(payments)),
    }


def dashboard_refresh(payments: DataFrame, payers: DataFrame, merchants: DataFrame,
                      risk_model: DataFrame, root: str) -> DataFrame:
    spark = payments.sparkSession
    summary = []
    for name, (page, table) in dashboard_tables(payments, payers, merchants, risk_model).items():
        path = write_table(table, table_location(root, f"dashboard/{name}"))
        summary.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(page).alias("page"), F.lit(name).alias("table_name"),
                               "row_count"))
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payments, payers, merchants, risk_model = (
        read_table(spark, data_dir, n) for n in ("payments", "payers", "merchants", "risk_model"))
    return dashboard_refresh(payments, payers, merchants, risk_model, warehouse_root(spark))
