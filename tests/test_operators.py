"""Edge cases of the operators on small frames built here, worked from the formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from windcrest.functions import columns as C
from windcrest.functions.contracts import Bound
from windcrest.functions.features import add_features, model_feature_columns
from windcrest.functions.stats import ks_p_value
from windcrest.operators import drift as D
from windcrest.operators import raw_checks as R
from windcrest.operators import table_checks as TC
from windcrest.operators import train as T
from windcrest.operators.ranks import exact_percentiles, ks_statistic, ks_statistics
from windcrest.operators.split import assign_splits, two_stage_sample

NAN, INF = float("nan"), float("inf")
RAW_DDL = (
    "layout_id string, scenario_id string, wind_speed float, wind_direction float, turbulence_intensity float, "
    "turbine_power array<float>, turbine_wind_speed array<float>, yaw_angles array<float>, file_id bigint"
)


def raw_row(sid, ws=10.0, wd=90.0, ti=0.1, power=(1.0, 2.0), speed=(5.0, 6.0), yaw=(0.0, 1.0), layout="Layout000001"):
    return (layout, sid, ws, wd, ti, list(power) if power is not None else None,
            list(speed) if speed is not None else None, list(yaw) if yaw is not None else None, 1)


def test_array_reductions(spark):
    df = spark.createDataFrame([([1.0, 2.0, 6.0],), ([],), (None,), ([1.0, NAN, 3.0],)], "a array<float>")
    got = df.select(*[C.reduce_array(F.col("a"), h).alias(h) for h in C.REDUCTIONS]).collect()
    assert tuple(got[0]) == (9.0, 3.0, 6.0, 1.0)
    assert tuple(got[1]) == (0.0, None, None, None)
    assert tuple(got[2]) == (None, None, None, None)
    assert math.isnan(got[3]["sum"]) and math.isnan(got[3]["max"]) and got[3]["min"] == 1.0
    with pytest.raises(ValueError):
        C.reduce_array(F.col("a"), "median")


def test_scalar_rules(spark):
    raw = spark.createDataFrame([raw_row("s1", ws=50.0), raw_row("s2", ws=51.0), raw_row("s3", ws=NAN),
                                 raw_row("s4", ws=INF), raw_row("s5", ws=None)], RAW_DDL)
    got = {(r.scenario_id, r.finding) for r in R.scalar_findings(raw).collect()}
    assert got == {("s2", "range"), ("s3", "nan"), ("s4", "inf")}


def test_array_rules(spark):
    raw = spark.createDataFrame([raw_row("s1", speed=(-1.0, 10.0, NAN, INF))], RAW_DDL)
    got = {(r.finding, r.severity, r["count"]) for r in R.array_findings(raw).collect()}
    assert got == {("nan", "error", 1), ("inf", "error", 1), ("range", "warning", 2)}


def test_duplicates_and_cells(spark):
    df = spark.createDataFrame([("L", "S", 1.0)] * 3 + [("L", "T", 1.0)], "layout_id string, scenario_id string, v double")
    dup = TC.duplicate_keys(df, ["layout_id", "scenario_id"]).collect()
    assert [(r.rows, r.versions, r.surplus) for r in dup] == [(3, 1, 2)]
    arrays = [[None, 1.0], [1.0, None], [1.0], None, [], [NAN], [NAN], [0.0], [-0.0]]
    rows = spark.createDataFrame([("L", "S", a) for a in arrays], "layout_id string, scenario_id string, v array<float>")
    assert [(r.rows, r.versions) for r in TC.duplicate_keys(rows, ["layout_id", "scenario_id"]).collect()] == [(9, 7)]
    cells = spark.createDataFrame([(NAN,), (None,), (60.0,)], "wind_speed double")
    assert cells.agg(F.count_if(C.is_missing(F.col("wind_speed")))).first()[0] == 2
    assert cells.agg(F.count_if(C.out_of_range(F.col("wind_speed"), Bound(0.0, 50.0)))).first()[0] == 1


@pytest.mark.parametrize("n,sizes", [(1, (0, 0, 1)), (10, (7, 1, 2)), (20, (14, 3, 3)), (90, (62, 14, 14)),
                                     (501, (350, 75, 76))])
def test_split_sizes(spark, n, sizes):
    df = spark.range(n).select(F.format_string("Layout%06d", "id").alias("layout_id"))
    got = {r.split: r["count"] for r in assign_splits(df).groupBy("split").count().collect()}
    assert tuple(got.get(s, 0) for s in ("train", "validation", "test")) == sizes


@pytest.mark.parametrize("groups,g,quota", [(2, 2, 5000), (14, 3, 3333), (350, 35, 285)])
def test_two_stage_sample_sizes(spark, groups, g, quota):
    rows = spark.range(groups * 400).select(
        F.lit("train").alias("split"),
        F.format_string("L%04d", (F.col("id") % groups).cast("int")).alias("layout_id"),
        F.format_string("S%06d", "id").alias("scenario_id"),
    )
    s = two_stage_sample(rows, size=10000)
    per = s.groupBy("layout_id").count().collect()
    assert len(per) == g
    assert all(r["count"] == min(400, quota) for r in per)
    assert s.select("scenario_id").distinct().count() == s.count()
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, two_stage_sample(rows, size=10000).collect()))


def test_exact_percentiles_match_interpolation(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, value double")
    got = exact_percentiles(df, ["g"], [0.25, 0.5, 0.75]).first()
    s = sorted(vals)

    def q(p):
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    assert (got.p_0, got.p_1, got.p_2) == (q(0.25), q(0.5), q(0.75))


def test_metrics_example(spark):
    df = spark.createDataFrame([("t", float(y), float(p)) for y, p in zip((0, 100, 200, 300), (-10, 110, 190, 330))],
                               "split string, label double, prediction double")
    m = T.regression_metrics(df).first()
    assert m.rmse == pytest.approx(16.583124, abs=1e-6)
    assert m.mae == pytest.approx(12.5)
    assert m.r2 == pytest.approx(0.978, abs=1e-9)
    assert m.mean_residual == pytest.approx(-7.5)
    assert m.std_residual == pytest.approx(14.790199, abs=1e-6)
    assert m.smape == pytest.approx(6.043956, abs=1e-6)
    issues = T.prediction_issues(df).first()
    assert (issues.negative_count, issues.extreme_count, issues.extreme_flag) == (1, 0, False)


def test_gate_examples(spark):
    best = spark.createDataFrame([("m", 0.85, 20.0), ("n", 0.849, 1.0), ("o", 0.99, 20.01)],
                                 "model string, validation_r2 double, validation_smape double")
    got = {r.model: r.promoted for r in T.promotion_gate(best).collect()}
    assert got == {"m": True, "n": False, "o": False}


def test_select_best_ties_and_nan(spark):
    runs = spark.createDataFrame(
        [("gradient_boosting", "validation", 0.9, 10.0), ("linear", "validation", 0.9, 12.0),
         ("random_forest", "validation", NAN, 1.0)], "model string, split string, r2 double, smape double")
    assert T.select_best(runs).first().model == "linear"


def test_ks_example_and_laws(spark):
    a = [1.0, 2.0, 2.0, 3.0]
    b = [2.0, 3.0, 4.0, 5.0]
    df = spark.createDataFrame([("c", "a", v) for v in a] + [("c", "b", v) for v in b],
                               "column_name string, side string, value double")
    assert ks_statistic(df, ["column_name"], "side", "a", "b").first().d == 0.5
    assert ks_statistic(df, ["column_name"], "side", "b", "a").first().d == 0.5
    same = spark.createDataFrame([("c", s, v) for s in ("a", "b") for v in a], "column_name string, side string, value double")
    assert ks_statistic(same, ["column_name"], "side", "a", "b").first().d == 0.0
    p = spark.range(1).select(ks_p_value(F.lit(0.0), F.lit(10), F.lit(10)).alias("p")).first().p
    assert p == 1.0


def test_mean_shift_examples(spark):
    ref = spark.createDataFrame([(10.0, 10.0, 0.0)], "a double, b double, c double")
    cur = spark.createDataFrame([(12.0, 7.5, 5.0)], "a double, b double, c double")
    aligned = D.align(ref, cur, ["a", "b", "c"])
    got = {r.column_name: (r.delta_pct, r.mean_flagged) for r in D.mean_shift_and_ks(aligned, ["a", "b", "c"]).collect()}
    assert got["a"] == (pytest.approx(20.0), False)
    assert got["b"] == (pytest.approx(-25.0), True)
    assert got["c"] == (None, False)


def test_feature_maths(spark):
    base = spark.createDataFrame([(10.0, 90.0, 0.1, 20), (0.0, 0.0, 0.1, 20)],
                                 "wind_speed double, wind_direction double, turbulence_intensity double, num_turbines int")
    r, z = add_features(base).collect()
    assert r.wind_direction_sin == pytest.approx(1.0, abs=1e-9)
    assert r.wind_direction_cos == pytest.approx(0.0, abs=1e-9)
    assert (r.wind_speed_squared, r.wind_speed_cubed) == (100.0, 1000.0)
    assert r.wake_adjusted_wind == pytest.approx(9.0)
    assert (z.wind_speed_squared, z.wind_speed_cubed, z.wake_adjusted_wind) == (0.0, 0.0, 0.0)
    assert (z.wind_direction_sin, z.wind_direction_cos) == (0.0, 1.0)
    assert base.select(*model_feature_columns()).columns == [
        "wind_speed", "wind_direction", "turbulence_intensity", "num_turbines", "wind_direction_sin",
        "wind_direction_cos", "wind_speed_squared", "wind_speed_cubed", "wake_adjusted_wind"]
    with pytest.raises(ValueError):
        add_features(base, ["wind_power_density"])


def test_contract_enforcement_strict(spark):
    df = spark.createDataFrame([("L", "S", 60.0, 10.0, 0.1, 3, 5.0)],
                               "layout_id string, scenario_id string, wind_speed double, wind_direction double, "
                               "turbulence_intensity double, num_turbines int, total_power double")
    with pytest.raises(TC.ContractViolation):
        TC.enforce_contract(df, mode="strict")
    passing, violations = TC.enforce_contract(df, mode="lenient")
    assert passing.count() == 0 and violations.first().violation == "range"


def test_two_stage_sample_matches_full_ranking(spark):
    from pyspark.sql import Window

    rows = spark.range(14 * 8000).select(
        F.lit("train").alias("split"),
        F.format_string("L%04d", (F.col("id") % 14).cast("int")).alias("layout_id"),
        F.format_string("S%07d", "id").alias("scenario_id"),
    )
    got = two_stage_sample(rows, size=10000, seed=42)
    chosen = [r.layout_id for r in got.select("layout_id").distinct().collect()]
    w = Window.partitionBy("layout_id").orderBy(F.xxhash64(F.lit(42), F.col("layout_id"), F.col("scenario_id")),
                                                "scenario_id")
    want = (rows.where(F.col("layout_id").isin(chosen)).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= 3333).drop("_r"))
    assert len(chosen) == 3
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_pairs_of_samples_are_compared_over_many_buckets(spark):
    rng = np.random.default_rng(3)
    sides = {"x": rng.integers(0, 300, 700), "y": rng.integers(50, 350, 400), "z": rng.integers(0, 900, 500), "none": []}
    rows = [("g", s, float(v)) for s, values in sides.items() for v in values] + [("g", "x", None), ("g", "y", float("nan"))]
    long = spark.createDataFrame(rows, "g string, side string, value double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # so that every bucket stays apart
    try:
        got = {(r.a, r.b): r for r in ks_statistics(long, ["g"], "side", [("x", "y"), ("x", "z"), ("x", "none")]).collect()}
        quarters = exact_percentiles(long, ["side"], [0.25, 0.9]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(got) == {("x", "y"), ("x", "z")}
    for (a, b), r in got.items():
        every = np.arange(900)
        share = [np.searchsorted(np.sort(sides[s]), every, side="right") / len(sides[s]) for s in (a, b)]
        assert (r.n, r.m) == (len(sides[a]), len(sides[b]))
        assert abs(r.d - np.abs(share[0] - share[1]).max()) < 1e-12
    assert {r.side for r in quarters} == {"x", "y", "z"}
    for r in quarters:
        assert (r.p_0, r.p_1) == pytest.approx(tuple(np.quantile(sides[r.side], [0.25, 0.9])))
