"""Inputs and restarts that jobs must survive. All requests and log lines are made up for these tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from windcrest.functions import requests as Q
from windcrest.operators.drift import parse_log_lines
from windcrest.sources.storage import stable_folder


def test_oversized_count_is_a_violation(spark):
    body = '{"wind_speed":8,"wind_direction":90,"turbulence_intensity":0.1,"num_turbines":3000000000}'
    rec = Q.parse_single(F.lit(body))
    row = spark.range(1).select(Q.record_violations(rec).alias("found"), *Q.record_values(rec)).first()
    assert row.found == ["range:num_turbines"] and row.num_turbines is None


def test_log_lines_with_white_space_or_trailing_text(spark):
    lines = ["\t", "\r", " ", '{"wind_speed":1.5}', '{"wind_speed":1},0]', '{"wind_speed":1}]', '{"wind_speed":1} x']
    table = spark.createDataFrame([("a", i, line) for i, line in enumerate(lines)], "log_file string, line_no long, line string")
    assert {r.line_no: r.well_formed for r in parse_log_lines(table).collect()} == {3: True, 4: False, 5: False, 6: False}


def test_registry_folder_follows_its_setting(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.windcrest.dir", folder)
    try:
        assert stable_folder(spark, "models") == f"{folder}/models"
    finally:
        spark.conf.unset("spark.windcrest.dir")
