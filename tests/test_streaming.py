"""Streaming jobs: split input, a restart mid-way, and repeats across batches."""

import os
import shutil
from pathlib import Path

import pytest
from paysentry.plans.reports import merchant_segment_rates
from paysentry.plans.warehouse import build_star_schema, read_fact
from paysentry.sources.tables import read_table
from paysentry.streaming import jobs


@pytest.fixture(scope="module")
def split_source(spark, tmp_path_factory):
    """The small payment table cut into six files; repeated rows fall in different files."""
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    root = tmp_path_factory.mktemp("stream-source")
    whole = root / "all"
    read_table(spark, data_dir, "payments").repartition(6).write.parquet(str(whole))
    files = sorted(p for p in whole.iterdir() if p.suffix == ".parquet")
    return data_dir, files


def _run_in_two_parts(spark, files, tmp_path, run, read):
    src = tmp_path / "incoming"
    src.mkdir()
    paths = jobs.StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "sink"))
    for f in files[:3]:
        shutil.copy(f, src / f.name)
    run(str(src), paths)
    first = read(paths).count()
    for f in files[3:]:
        shutil.copy(f, src / f.name)
    run(str(src), paths)
    run(str(src), paths)
    return paths, first


def test_segment_rates_survive_restart(spark, split_source, tmp_path):
    data_dir, files = split_source
    merchants = read_table(spark, data_dir, "merchants")
    paths, _ = _run_in_two_parts(spark, files, tmp_path, lambda src, p: jobs.run_segment_rates(spark, src, merchants, p, 1),
                                 lambda p: jobs.read_segment_rates(spark, p))
    whole = merchant_segment_rates(read_table(spark, data_dir, "payments"), merchants)
    assert sorted(jobs.read_segment_rates(spark, paths).select(*whole.columns).collect()) == sorted(whole.collect())


def test_job_reads_a_folder_and_then_only_new_files(spark, split_source, tmp_path):
    _, files = split_source
    table = tmp_path / "payments.parquet"
    table.mkdir()
    for part in (files[:4], files[4:]):
        for f in part:
            shutil.copy(f, table / f.name)
        counted = jobs.streaming_daily_fraud_counts_job(spark, str(tmp_path)).agg({"txns": "sum"}).first()[0]
        assert counted == spark.read.parquet(str(table)).select("transaction_id").distinct().count()


def test_job_reads_a_replaced_file_whole(spark, split_source, tmp_path):
    _, files = split_source
    table = tmp_path / "payments.parquet"
    for f in (files[0], files[1], files[1]):
        shutil.copy(f, table)
        counted = jobs.streaming_daily_fraud_counts_job(spark, str(tmp_path)).agg({"txns": "sum"}).first()[0]
        assert counted == spark.read.parquet(str(f)).select("transaction_id").distinct().count()
        merged = jobs.merge_payments_into_fact_job(spark, str(tmp_path)).select("transaction_id")
        assert sorted(merged.collect()) == sorted(spark.read.parquet(str(f)).select("transaction_id").distinct().collect())


def test_job_starts_afresh_when_read_files_are_gone(spark, split_source, tmp_path):
    _, files = split_source
    table = tmp_path / "payments.parquet"
    table.mkdir()
    for part in (files[:3], files[3:]):
        for f in table.iterdir():
            f.unlink()
        for f in part:
            shutil.copy(f, table / f.name)
        counted = jobs.streaming_daily_fraud_counts_job(spark, str(tmp_path)).agg({"txns": "sum"}).first()[0]
        assert counted == spark.read.parquet(str(table)).select("transaction_id").distinct().count()


def test_scores_follow_a_changed_model(spark, split_source, tmp_path):
    data_dir, files = split_source
    shutil.copy(files[0], tmp_path / "payments.parquet")
    read_table(spark, data_dir, "payers").write.parquet(str(tmp_path / "payers.parquet"))
    model = read_table(spark, data_dir, "risk_model")
    means = []
    for sign in (1, -1):
        model.selectExpr("* EXCEPT (coefficient)", f"{sign} * coefficient AS coefficient").write.mode("overwrite").parquet(str(tmp_path / "risk_model.parquet"))
        means.append(jobs.streaming_risk_scoring_job(spark, str(tmp_path)).agg({"risk_score": "avg"}).first()[0])
    assert means[0] + means[1] == pytest.approx(100, abs=0.01) and means[0] != pytest.approx(means[1])
