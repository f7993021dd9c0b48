"""File readers, the service report, weak spots and the feature validation stage. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from oracle import rows_of
from windcrest.operators import train
from windcrest.plans.checks import StageFailure
from windcrest.sources import tables


def test_baseline_csv_goes_by_header_name(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("prediction_kw,num_turbines,wind_speed,wind_direction,turbulence_intensity\n1.5,12,NaN,,0.1\n,,-Infinity,3,\n")
    got = tables.read_baseline_csv(spark, str(good))
    assert got.columns == list(tables.BASELINE_TYPES)
    assert rows_of(got) == sorted([("NaN", None, 0.1, 12, 1.5), ("-inf", 3.0, None, None, None)], key=repr)
    bad = tmp_path / "bad.csv"
    bad.write_text("wind_speed,wind_direction,turbulence_intensity,num_turbines,prediction_kw\n1,2,0.1,3.5,1\n")
    with pytest.raises(Exception, match="num_turbines is no bigint"):
        tables.read_baseline_csv(spark, str(bad)).collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.read_baseline_csv(spark, str(tmp_path / "none.csv"))


def test_log_lines_are_numbered_across_blocks(spark, tmp_path):
    folder = tmp_path / "logs"
    (folder / "a b+c").mkdir(parents=True)
    long = [f"line {i}" if i % 7 else "" for i in range(1, 5001)]
    (folder / "a b+c" / "long.jsonl").write_text("\n".join(long) + "\n")
    (folder / "short.jsonl").write_bytes(b"one\rtwo\r\n\nfour")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.log_file, r.line_no): r.line for r in tables.read_log_files(spark, str(folder)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {("a b+c/long.jsonl", i + 1): x for i, x in enumerate(long)}
    assert got == want | {("short.jsonl", i + 1): x for i, x in enumerate(["one", "two", "", "four"])}
    os.mkdir(tmp_path / "empty")
    with pytest.raises(FileNotFoundError):
        tables.read_log_files(spark, str(tmp_path / "empty"))


def test_weak_spots_share_the_error(spark):
    rows = [("test", "A", 7.9, 100.0, 50.0), ("test", "A", 7.1, 100.0, 100.0), ("test", "B", 8.0, 10.0, -5.0)]
    got = {(r.dimension, r.bucket): r for r in train.weak_spots(
        spark.createDataFrame(rows, "split string, layout_id string, wind_speed double, label double, prediction double")).collect()}
    assert set(got) == {("wind_speed", "7"), ("wind_speed", "8"), ("layout", "A"), ("layout", "B")}
    assert (got["layout", "A"].rows, got["layout", "A"].bias, got["layout", "B"].rmse) == (2, 25.0, 10.0)
    assert got["wind_speed", "7"].smape_share == pytest.approx((2 / 3) / (2 / 3 + 2))


def test_nested_layouts_become_flat_rows(spark, tmp_path):
    path = f"file://{tmp_path}/nested"
    one = ("s1", 7.5, float("nan"), None, [1.0, None], [], None)
    rows = [(1, "Layout000", True, [one, one]), (1, "Layout001", True, []), (2, "notes", None, None)]
    spark.createDataFrame(rows, tables.NESTED_LAYOUT_SCHEMA).write.parquet(path)
    got = tables.read_nested_layouts(spark, path)
    assert got.columns == tables.RAW_SCENARIO_SCHEMA.fieldNames()
    assert rows_of(got) == rows_of(spark.createDataFrame([("Layout000", *one, 1)] * 2, tables.RAW_SCENARIO_SCHEMA))
