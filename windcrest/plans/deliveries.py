"""The job that loads raw files into the scenario table as they are delivered."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from windcrest.operators.deliveries import ScenarioStore
from windcrest.plans.scenarios import VALID_RAW_SQL, raw_scenarios
from windcrest.sources.storage import stable_folder
from windcrest.sources.tables import read_named

LOAD_RAW_DELIVERIES_SQL = f"""
WITH rows AS (
    SELECT t.*, f.file_id AS listed, f.modified_at FROM turbine_scenarios t LEFT JOIN raw_files f USING (file_id)
),
deliveries AS (
    SELECT row_number() OVER (ORDER BY late, modified_at, file_id) AS delivery, file_id FROM (
        SELECT 0 AS late, modified_at, file_id FROM raw_files
        UNION ALL SELECT DISTINCT 1, NULL::TIMESTAMP, NULL::BIGINT FROM rows WHERE listed IS NULL)
),
delivered AS (
    SELECT r.*, d.delivery FROM rows r JOIN deliveries d ON r.listed IS NOT DISTINCT FROM d.file_id
),
versions AS (
    SELECT layout_id, scenario_id, min(delivery) AS delivery FROM delivered WHERE {VALID_RAW_SQL}
    GROUP BY layout_id, scenario_id, wind_speed, wind_direction, turbulence_intensity, turbine_power, turbine_wind_speed, yaw_angles
),
keys AS (
    SELECT list_sort(list(delivery))[1] AS first, list_sort(list(delivery))[2] AS second FROM versions GROUP BY layout_id, scenario_id
),
counted AS (
    SELECT delivery, d.file_id, (SELECT count(*) FROM delivered r WHERE r.delivery = d.delivery) AS raw_rows,
           (SELECT count(*) FROM keys WHERE first = d.delivery AND (second IS NULL OR second > first)) AS added,
           (SELECT count(*) FROM keys WHERE second = d.delivery AND second > first) AS withdrawn
    FROM deliveries d
)
SELECT delivery::INTEGER AS delivery, file_id, raw_rows, added, withdrawn,
       (sum(added - withdrawn) OVER (ORDER BY delivery))::BIGINT AS table_rows
FROM counted
"""


def scenario_store(spark: SparkSession, data_dir: str) -> ScenarioStore:
    """The store that keeps the scenario table of one folder of inputs; later sessions find it again."""
    return ScenarioStore(spark, f"{stable_folder(spark, 'deliveries')}/{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()}")


def load_raw_deliveries(spark: SparkSession, data_dir: str, store: ScenarioStore | None = None) -> DataFrame:
    """Load raw files that are new since the last run into the scenario table; the ledger tells what each one added or withdrew."""
    files = read_named(spark, data_dir, "raw_files", ["file_id", "modified_at"])
    return (store or scenario_store(spark, data_dir)).load(files, raw_scenarios(spark, data_dir))
