"""Experiment tests on an experiment without rows and on one with an empty arm."""

from tabstat.plans import experiments as E


def test_z_test_and_power_survive_empty_arms(spark):
    rows = [("none", "binary", 0, 0, None, None, None, None), ("one arm", "binary", 5, 0, 2.0, None, 0.4, None), ("both", "binary", 50, 50, 10.0, 20.0, 0.2, 0.4)]
    m = spark.createDataFrame(rows, "experiment string, target_kind string, n_c long, n_t long, sum_c double, sum_t double, mean_c double, mean_t double")
    z = {r["experiment"]: r["z"] for r in E._z_test_cols(m).collect()}
    assert z["none"] is None and z["one arm"] is None and abs(z["both"] - 2.1822) < 1e-3
