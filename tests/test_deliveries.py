"""Loading raw files one after another gives the table that all rows at once give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, rows_of
from windcrest.operators import extract as X
from windcrest.operators.deliveries import ScenarioStore
from windcrest.plans import deliveries, scenarios
from windcrest.sources.storage import run_folder
from windcrest.sources.tables import read_named


def test_ledger_matches_sql_and_table(spark, sf001):
    store = ScenarioStore(spark, run_folder(spark, "store"))
    assert_same(deliveries.load_raw_deliveries(spark, sf001, store), duck(sf001), deliveries.LOAD_RAW_DELIVERIES_SQL)
    assert_same(store.table(), duck(sf001), scenarios.EXTRACT_SCENARIOS_SQL)
    rejected = spark.read.parquet(f"{store.root}/quarantine")
    assert rows_of(rejected.groupBy("rule").count()) == rows_of(X.rejected_rows(scenarios.raw_scenarios(spark, sf001)).groupBy("rule").count())


@pytest.fixture(scope="module")
def dealt(spark, sf001):
    """The scenarios dealt to six files, of which file 5 isn't listed, with new versions of some keys in later files."""
    raw = scenarios.raw_scenarios(spark, sf001).limit(150)
    again = raw.where("pmod(hash(scenario_id), 5) = 0").withColumn("wind_speed", F.lit(7.5).cast("float"))
    rows = raw.union(raw.where("pmod(hash(scenario_id), 3) = 0")).union(again)
    rows = rows.withColumn("file_id", F.pmod(F.xxhash64("scenario_id", "wind_speed", F.monotonically_increasing_id()), F.lit(6)))
    return spark.createDataFrame(rows.collect(), rows.schema)


@pytest.mark.parametrize("order", [[3, 1, 4, 0, 2]])
def test_any_order_and_any_division_into_runs(spark, dealt, order):
    files = spark.createDataFrame([(f, f"2026-01-0{place + 1}") for place, f in enumerate(order)], "file_id long, at string").select(
        "file_id", F.col("at").cast("timestamp_ntz").alias("modified_at"))
    whole = ScenarioStore(spark, run_folder(spark, "store"))
    ledger = rows_of(whole.load(files, dealt))
    steps = ScenarioStore(spark, run_folder(spark, "store"))
    for known in (order[:1], order[:3], order):
        some = files.where(F.col("file_id").isin(known))
        last = known == order
        got = steps.load(some, dealt if last else dealt.where(F.col("file_id").isin(known)))
        clean = X.clean_scenarios(dealt if last else dealt.where(F.col("file_id").isin(known)))
        assert rows_of(steps.table()) == rows_of(clean)
        assert got.orderBy(F.desc("delivery")).first()["table_rows"] == clean.count()
    assert rows_of(got) == ledger and len(ledger) == 6
    parts = spark.read.parquet(f"{steps.root}/ledger").select("load").distinct().count()
    assert rows_of(steps.load(files, dealt)) == ledger and rows_of(steps.table()) == rows_of(X.clean_scenarios(dealt))
    assert spark.read.parquet(f"{steps.root}/ledger").select("load").distinct().count() == parts


def test_a_load_that_broke_off_leaves_no_trace(spark, dealt, monkeypatch):
    files = spark.createDataFrame([(f,) for f in range(6)], "file_id long").withColumn("modified_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    store = ScenarioStore(spark, run_folder(spark, "store"))
    with monkeypatch.context() as broken:
        broken.setattr(ScenarioStore, "_counted", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load(files, dealt)
    assert store.table().isEmpty() and store.ledger().isEmpty()
    store.load(files, dealt)
    assert rows_of(store.table()) == rows_of(X.clean_scenarios(dealt))


def test_no_files_and_empty_files(spark, dealt, sf001):
    store = ScenarioStore(spark, run_folder(spark, "store"))
    files = read_named(spark, sf001, "raw_files", ["file_id", "modified_at"])
    assert store.load(files.limit(0), dealt.limit(0)).isEmpty() and store.table().isEmpty()
    one = files.limit(1)
    assert [tuple(r)[2:] for r in store.load(one, dealt.limit(0)).collect()] == [(0, 0, 0, 0)] and store.table().isEmpty()
