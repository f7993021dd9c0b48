"""Which model serves, what it would have answered, and when traffic drifts. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from oracle import duck
from windcrest.functions import features
from windcrest.functions.contracts import FEATURES
from windcrest.operators import drift as D
from windcrest.operators import raw_checks, train
from windcrest.plans import monitoring, training
from windcrest.sources.models import ModelRegistry
from windcrest.sources.storage import run_folder, table_path

QUICK = train.TrainParams(forest_trees=2, forest_depth=3, boost_rounds=2)


@pytest.fixture(scope="module")
def own_registry(spark):
    """Models of these tests stay apart from those that other tests serve."""
    spark.conf.set("spark.windcrest.dir", run_folder(spark, "registry"))
    yield
    spark.conf.unset("spark.windcrest.dir")


def test_promoted_model_serves_in_a_later_session(spark, sf001, own_registry):
    promoted = training.training_run(spark, sf001, QUICK, min_r2=-1e9, max_smape=1e9)
    assert promoted.promoted_version == promoted.versions[promoted.best]
    failed = training.training_run(spark, sf001, QUICK, min_r2=2.0)
    assert failed.promoted_version is None
    later = spark.newSession()
    later.conf.set("spark.windcrest.dir", spark.conf.get("spark.windcrest.dir"))
    later.conf.set("spark.sql.session.timeZone", "UTC")
    source = table_path(sf001, "turbine_scenarios")
    models = training.registry(later).catalogue(source).collect()
    assert len(models) == 8 and sum(m.selected for m in models) == 2
    assert [m.version for m in models if m.serving] == [promoted.promoted_version]
    assert all(list(m.features) == FEATURES.model_order for m in models)
    assert training.registry(later).serving_version(source) == promoted.promoted_version
    assert training.registry(later).catalogue("other tables").isEmpty()


def test_partitions_for_training_come_from_the_session(spark):
    session = spark.newSession()
    assert training.session_params(session) == train.TrainParams()
    session.conf.set("spark.windcrest.trainingPartitions", "24")
    assert training.session_params(session) == train.TrainParams(partitions=24)


def test_registry_that_cannot_be_read_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ModelRegistry(spark, f"file://{tmp_path}/none").catalogue("any")
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "part.json").write_text('{"source": "any", "selec')
    with pytest.raises(Exception, match="MALFORMED"):
        ModelRegistry(spark, f"file://{tmp_path}").catalogue("any").collect()


def test_stored_model_keeps_its_formulas(spark, monkeypatch):
    registry = ModelRegistry(spark, run_folder(spark, "registry"))
    model = PipelineModel(stages=[SQLTransformer(statement="SELECT *, wind_speed_squared + num_turbines AS prediction FROM __THIS__")])
    version = registry.save(model, "square", FEATURES.model_order, formulas=features.feature_statement())
    monkeypatch.setitem(features.FORMULAS, "wind_speed_squared", "-1")
    inputs = spark.createDataFrame([("a", 3.0, 90.0, 0.5, 4)], "id string, wind_speed double, wind_direction double, turbulence_intensity double, num_turbines int")
    assert registry.load_scorer(version).transform(inputs).first()["prediction"] == 13.0


def test_importance_sums_squared_error(spark):
    nodes = [(0, (0, [10.0], 2.0, (0,))), (0, (1, [6.0], 1.0, (2,))), (0, (2, [4.0], -1.0, (-1,))), (1, (0, [10.0], 0.4, (2,)))]
    stored = spark.createDataFrame(nodes, "treeID int, nodeData struct<id:int,impurityStats:array<double>,gain:double,split:struct<featureIndex:int>>")
    got = train.importances(stored).collect()
    assert [(r.rank, r.feature) for r in got[:3]] == [(1, "wind_speed"), (2, "turbulence_intensity"), (3, "wind_direction")]
    assert [r.importance for r in got[:3]] == pytest.approx([20 / 30, 10 / 30, 0]) and len(got) == 9


def test_column_without_values_keeps_its_row(spark):
    rows = spark.createDataFrame([("reference", 1.0, None), ("current", float("nan"), None)], "side string, a double, b double")
    got = {r.column_name: r for r in D.mean_shift_and_ks(rows, ["a", "b"]).collect()}
    assert (got["a"].ref_rows, got["a"].cur_rows, got["b"].ref_rows, got["b"].drifted) == (1, 0, 0, False)


def test_group_without_a_flag_counts_as_missing(spark, sf001):
    groups = spark.createDataFrame([(1, "Layout1", None), (1, "Layout2", False), (1, "Metadata", None)], "file_id long, group_name string, has_scenarios boolean")
    scenarios = spark.read.parquet(table_path(sf001, "turbine_scenarios"))
    assert {r.rule: r["count"] for r in raw_checks.group_totals(groups, scenarios).collect()} == {"group_missing": 2}


def test_weekly_tests_match_sql(spark, sf01):
    con = duck(sf01)
    parsed = monitoring.parse_prediction_log(spark, sf01)
    entries = parsed.select("well_formed", "timestamp", *D.DRIFT_COLUMNS).toPandas()
    con.register("entries", entries)
    got = monitoring.weekly_drift_tests(spark, sf01)
    want = sorted(con.execute(monitoring.WEEKLY_DRIFT_TESTS_SQL).fetchall())
    rows = sorted(map(tuple, got.select("week_start", "column_name", "cur_rows", "ref_rows", "ks_d").collect()))
    assert [r[:4] for r in rows] == [w[:4] for w in want]
    assert [r[4] for r in rows] == pytest.approx([w[4] for w in want])


def test_drift_runs_are_dated_from_their_first_week(spark):
    monday, rows = dt.datetime(2026, 3, 2), []
    for week, speed in enumerate([5.0, 9.0, 9.0, None, 5.0, 9.0]):
        rows += [(True, monday + dt.timedelta(days=7 * week + i % 7), speed and speed + i / 100) for i in range(100)]
    parsed = spark.createDataFrame(rows, "well_formed boolean, timestamp timestamp_ntz, wind_speed double")
    baseline = spark.createDataFrame([(5 + i / 100,) for i in range(100)], "wind_speed double")
    got = D.weekly_tests(parsed, baseline, ["wind_speed"]).orderBy("week_start").collect()
    since = [r.drifted_since and (r.drifted_since - monday).days // 7 for r in got]
    assert [(r.week_start - monday).days // 7 for r in got] == [0, 1, 2, 4, 5] and since == [None, 1, 1, None, 5]
    none = D.weekly_tests(parsed, baseline.limit(0), ["wind_speed"]).collect()
    assert len(none) == 5 and all((r.ref_rows, r.ks_d, r.p_value, r.drifted) == (0, None, None, False) for r in none)


def test_training_rows_lie_in_equal_parts_by_wind_speed(spark):
    rows = spark.range(1000).selectExpr("string(id % 10) AS layout_id", "string(id) AS scenario_id", "float(id * 7 % 20) AS wind_speed")
    got = train.by_wind_speed(rows.repartition(5), 4).withColumn("part", F.spark_partition_id())
    parts = got.groupBy("part").agg(F.count("*").alias("n"), F.min("wind_speed").alias("low"), F.max("wind_speed").alias("high"))
    assert [tuple(r) for r in parts.orderBy("part").collect()] == [(0, 250, 0.0, 4.0), (1, 250, 5.0, 9.0), (2, 250, 10.0, 14.0), (3, 250, 15.0, 19.0)]
    again = train.by_wind_speed(rows, 4).withColumn("part", F.spark_partition_id())
    assert again.exceptAll(got).isEmpty() and got.drop("part").exceptAll(rows).isEmpty()


def test_large_forest_is_fitted_in_parts(spark):
    rows = spark.range(300).select(F.lit("a").alias("layout_id"), F.col("id").cast("string").alias("scenario_id"), F.lit("train").alias("split"),
                                   *[(F.col("id") * (i + 3) % 50).cast("float").alias(c) for i, c in enumerate(FEATURES.model_order)],
                                   (F.col("id") * 3 % 50 * 10).cast("float").alias("label"))
    model = train.fit_candidate("random_forest", rows, train.TrainParams(forest_trees=60, forest_depth=2))
    forests = [s for s in model.stages if hasattr(s, "trees")]
    assert [f.getNumTrees for f in forests] == [50, 10]
    registry = ModelRegistry(spark, run_folder(spark, "registry"))
    version = registry.save(model, "random_forest", FEATURES.model_order)
    assert registry.tree_nodes(version).where("nodeData.id = 0").count() == 60
    row = rows.limit(1)
    vector = model.stages[0].transform(row).first()["features"]
    every = [t.predict(vector) for f in forests for t in f.trees]
    assert train.predict(registry.load(version)[0], row).first()["prediction"] == pytest.approx(sum(every) / 60)


def test_models_are_fitted_side_by_side(spark, monkeypatch):
    candidates, parts = threading.Barrier(len(train.CANDIDATES), timeout=60), threading.Barrier(2, timeout=60)
    fit_candidate, fit = train.fit_candidate, RandomForestRegressor.fit
    monkeypatch.setattr(train, "fit_candidate", lambda *args: candidates.wait() < 0 or fit_candidate(*args))
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda forest, rows: parts.wait() < 0 or fit(forest, rows))
    rows = spark.range(300).select(*[(F.col("id") * (i + 3) % 50).cast("float").alias(c) for i, c in enumerate(FEATURES.model_order)],
                                   (F.col("id") * 3 % 50 * 10).cast("float").alias("label"))
    params = train.TrainParams(forest_trees=60, forest_depth=2, boost_rounds=2)
    together = train.fit_candidates(rows, params)
    assert tuple(together) == train.CANDIDATES
    monkeypatch.undo()
    for name, model in together.items():
        alone = train.fit_candidate(name, rows, params)
        got, want = ([r.prediction for r in train.predict(m, rows.limit(20)).collect()] for m in (model, alone))
        assert got == pytest.approx(want)


def test_rows_are_scored_in_order_of_wind_speed(spark):
    model = PipelineModel(stages=[SQLTransformer(statement="SELECT *, wind_speed * 2 AS prediction FROM __THIS__")])
    rows = spark.createDataFrame([("a", "1", 3.0, 1.0), ("a", "2", None, 2.0), ("b", "1", 2.0, 3.0)],
                                 "layout_id string, scenario_id string, wind_speed double, label double").coalesce(1)
    assert [tuple(r) for r in train.predict(model, rows).collect()] == [("a", "2", 2.0, None), ("b", "1", 3.0, 4.0), ("a", "1", 1.0, 6.0)]
