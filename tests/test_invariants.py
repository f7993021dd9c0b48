"""Laws of the jobs on the smallest table set: splits, repartitioning, streams, models."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from oracle import rows_of
from windcrest.operators import extract as X
from windcrest.operators import train as T
from windcrest.plans import scenarios, training


def test_splits_disjoint_and_complete(spark, sf001):
    s = scenarios.split_layouts(spark, sf001)
    per_layout = s.groupBy("layout_id").agg(F.count_distinct("split").alias("n")).collect()
    assert all(r.n == 1 for r in per_layout)
    assert s.count() == scenarios.clean(spark, sf001).count()


def test_clean_table_ignores_row_spread(spark, sf001):
    raw = scenarios.raw_scenarios(spark, sf001)
    shuffled = raw.repartition(7, "scenario_id").withColumn("file_id", F.lit(0).cast("long"))
    assert rows_of(X.clean_scenarios(raw)) == rows_of(X.clean_scenarios(shuffled))


def test_linear_model_matches_least_squares(spark, sf001):
    ts = training.training_rows(spark, sf001)
    pred = T.predict(T.fit_candidate("linear", ts.where("split = 'train'")), ts).toPandas()
    pdf = ts.toPandas()
    cols = T.FEATURES.model_order
    train = pdf[pdf.split == "train"]
    x = np.column_stack([np.ones(len(train)), train[cols].astype("float64").to_numpy()])
    beta, *_ = np.linalg.lstsq(x, train["label"].astype("float64").to_numpy(), rcond=None)
    full = np.column_stack([np.ones(len(pdf)), pdf[cols].astype("float64").to_numpy()])
    want = dict(zip(zip(pdf.layout_id, pdf.scenario_id), full @ beta))
    got = dict(zip(zip(pred.layout_id, pred.scenario_id), pred.prediction))
    scale = np.abs(pdf["label"]).max()
    assert all(abs(got[k] - want[k]) <= 1e-4 * scale for k in want)
