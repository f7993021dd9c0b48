"""Jobs that explain farms and follow scenarios: wake losses, yaw steering, and where raw rows end up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcrest.operators import wakes
from windcrest.operators.extract import is_valid_raw
from windcrest.plans import checks as CK
from windcrest.plans import scenarios as S
from windcrest.sources.storage import materialize, run_folder
from windcrest.sources.tables import write_report

CLEAN_ROWS_CTE = f"""
{S.CLEAN_SCENARIOS_CTE},
scenario AS (
    SELECT v.*, (floor((v.wind_direction::DOUBLE + 15) / 30)::INTEGER % 12)::INTEGER AS sector
    FROM clean_versions v JOIN clean_keys k USING (layout_id, scenario_id)
)"""

TURBINE_WAKE_LOSSES_SQL = f"""
WITH {CLEAN_ROWS_CTE},
turbine AS (
    SELECT *, unnest(range(least(len(turbine_power), len(turbine_wind_speed)))) AS turbine FROM scenario WHERE wind_speed > 0
)
SELECT layout_id, sector, turbine::INTEGER AS turbine, count(*) AS scenarios,
       avg(turbine_wind_speed[turbine + 1]::DOUBLE / wind_speed::DOUBLE) AS speed_ratio,
       CASE WHEN sum(list_max(turbine_power)::DOUBLE) <> 0
            THEN sum(turbine_power[turbine + 1]::DOUBLE) / sum(list_max(turbine_power)::DOUBLE) END AS power_ratio
FROM turbine GROUP BY ALL
"""


def turbine_wake_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much wind and power does each turbine lose to its neighbours' wakes, per wind sector?"""
    return wakes.wake_losses(S.raw_scenarios(spark, data_dir))


YAW_STEERING_GAIN_SQL = f"""
WITH {CLEAN_ROWS_CTE},
marked AS (
    SELECT layout_id, floor(wind_speed::DOUBLE) AS speed, sector, len(list_filter(yaw_angles, lambda a: a <> 0)) > 0 AS yawed,
           list_sum(list_transform(turbine_power, lambda x: x::DOUBLE)) AS power
    FROM scenario
),
cells AS (
    SELECT layout_id, count(*) FILTER (WHERE yawed) AS steered, count(*) FILTER (WHERE NOT yawed) AS unsteered,
           avg(power) FILTER (WHERE yawed) AS high, avg(power) FILTER (WHERE NOT yawed) AS low
    FROM marked GROUP BY layout_id, speed, sector HAVING steered > 0 AND unsteered > 0
),
means AS (
    SELECT layout_id, count(*) AS cells, sum(steered)::BIGINT AS steered, sum(unsteered)::BIGINT AS unsteered,
           sum(high * steered) / sum(steered) AS steered_power, sum(low * steered) / sum(steered) AS unsteered_power
    FROM cells GROUP BY ROLLUP (layout_id) HAVING count(*) > 0
)
SELECT *, CASE WHEN unsteered_power <> 0 THEN 100 * (steered_power - unsteered_power) / unsteered_power END AS gain_pct FROM means
"""


def yaw_steering_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does steering wakes by yawing turbines raise farm output under like wind?"""
    return wakes.steering_gain(S.raw_scenarios(spark, data_dir))


TRACE_SCENARIOS_TO_TRAINING_SQL = f"""
WITH {S.FEATURE_ROWS_CTE}, {CK.VERDICTS_CTE},
raw_keys AS (
    SELECT layout_id, scenario_id, count(*) AS rows, count(*) FILTER (WHERE {S.VALID_RAW_SQL}) AS valid_rows
    FROM turbine_scenarios GROUP BY ALL
)
SELECT r.*, CASE WHEN valid_rows = 0 THEN 'invalid' WHEN c.layout_id IS NULL THEN 'conflict'
                 WHEN v.failed THEN 'layout_failed' ELSE 'used' END AS fate, v.split
FROM raw_keys r LEFT JOIN clean c USING (layout_id, scenario_id) LEFT JOIN verdicts v ON v.layout_id = c.layout_id
"""


def trace_scenarios_to_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did each raw scenario reach the training set, and if not, which stage dropped it?

    The number of scenarios per fate is stored as a report in the run folder.
    """
    keys = ["layout_id", "scenario_id"]
    raw = S.raw_scenarios(spark, data_dir).groupBy(*keys).agg(
        F.count("*").alias("rows"), F.count_if(is_valid_raw()).alias("valid_rows"))
    features, verdicts = CK.validated(spark, data_dir)
    verdicts = materialize(verdicts.select("layout_id", "failed"), spark, "verdicts")
    kept = features.select(*keys, "split").join(verdicts, "layout_id")
    fate = (F.when(F.col("valid_rows") == 0, "invalid").when(F.col("split").isNull(), "conflict")
            .when(F.col("failed"), "layout_failed").otherwise("used"))
    traced = materialize(raw.join(kept, keys, "left").select(*keys, "rows", "valid_rows", fate.alias("fate"), "split"), spark, "fates")
    write_report(traced.groupBy("fate").agg(F.count("*").alias("scenarios")), run_folder(spark, "fate-report"))
    return traced
