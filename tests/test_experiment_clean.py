"""Cleaning of a small exposure log with one row for each reason to remove it."""

from __future__ import annotations

import datetime as dt

from tabstat.plans import experiments as X

START = dt.datetime(2024, 3, 1)


def test_counts_and_quarantine(spark, tmp_path):
    log = [  # exposure, user, minute of arrival, label, page, converted
        (1, 1, 1, "A", "old_page", 1), (1, 1, 1, "A", "old_page", 1), (2, 1, 0, "A", "new_page", 0), (3, 1, 5, " a ", None, 0),
        (4, 2, 2, "B", "new_page", None), (5, 3, 3, "C", "old_page", 1), (6, 4, 4, None, "old_page", 1), (7, 5, 5, "b", "new_page", 1),
    ]
    rows = [("e", x, u, "2024-03-01 10:00:00.000000", START + dt.timedelta(minutes=m), g, page, c, None, "mobile", "DE") for x, u, m, g, page, c in log]
    spark.createDataFrame(rows, """experiment string, exposure_id long, user_id long, ts string, received_at timestamp, `group` string,
        landing_page string, converted int, revenue double, device string, country string""").write.parquet(f"{tmp_path}/exposures.parquet")
    specs = [(name, "A", ["A", "B"], "converted", "binary", START.date(), None, None) for name in ("e", "no rows")]
    spark.createDataFrame(specs, """experiment string, control_label string, arm_labels array<string>, target string, target_kind string,
        started_on date, ended_on date, min_effect double""").write.parquet(f"{tmp_path}/experiment_specs.parquet")
    for _ in range(2):
        r = {x.experiment: x for x in X.experiment_clean(spark, str(tmp_path), f"{tmp_path}/out").collect()}
        assert tuple(r["e"])[1:] == (8, 2, 1, 2, 1, 2, 75.0)
        assert tuple(r["no rows"])[1:] == (0, 0, 0, 0, 0, 0, None)
        clean = spark.read.parquet(f"{tmp_path}/out/clean").collect()
        assert sorted((x.exposure_id, x.label, x.is_treatment, x.target_value) for x in clean) == [(1, "A", False, 1.0), (7, "B", True, 1.0)]
        removed = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
        assert sorted((x.exposure_id, x.reason) for x in removed) == [
            (1, "duplicate"), (2, "mismatched"), (3, "duplicate"), (4, "missing_target"), (5, "invalid_label"), (6, "invalid_label")]


def test_rerun_clears_an_experiment_without_rows(spark, tmp_path):
    specs = [(name, "A", ["A", "B"], "converted", "binary", START.date(), None, None) for name in ("stays", "a b/c%20")]
    spark.createDataFrame(specs, """experiment string, control_label string, arm_labels array<string>, target string, target_kind string,
        started_on date, ended_on date, min_effect double""").write.parquet(f"{tmp_path}/experiment_specs.parquet")
    for names in (("stays", "a b/c%20"), ("stays",)):
        rows = [(name, x, x, "2024-03-01 10:00:00.000000", START, label, None, 1, None, "mobile", "DE") for name in names for x, label in ((1, "A"), (2, "C"))]
        spark.createDataFrame(rows, """experiment string, exposure_id long, user_id long, ts string, received_at timestamp, `group` string,
            landing_page string, converted int, revenue double, device string, country string""").write.mode("overwrite").parquet(f"{tmp_path}/exposures.parquet")
        X.experiment_clean(spark, str(tmp_path), f"{tmp_path}/out").collect()
        for table in ("clean", "quarantine"):
            assert {r.experiment for r in spark.read.parquet(f"{tmp_path}/out/{table}").collect()} == set(names)
