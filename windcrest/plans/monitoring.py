"""Jobs that read the prediction log and compare it with the training baseline."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcrest.operators import drift as D
from windcrest.sources.storage import cut_lineage, run_folder
from windcrest.sources.tables import read_named, write_report

log = logging.getLogger(__name__)
MIN_CURRENT_ROWS = 50


class LogError(RuntimeError):
    """Raised when the prediction log has nothing usable."""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "prediction_log", ["log_file", "line_no", "line"])


def logged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every non-blank log line; a log without any is an error."""
    lines = _lines(spark, data_dir)
    if lines.where(F.col("line").rlike(r"\S")).isEmpty():
        raise LogError("the prediction log has no non-blank line")
    return D.parse_log_lines(lines)


def parse_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every non-blank log line; malformed lines are set aside in a quarantine table."""
    parsed = logged_lines(spark, data_dir)
    out = run_folder(spark, "log-quarantine")
    lines = _lines(spark, data_dir)
    lines.join(parsed.where(~F.col("well_formed")).select("log_file", "line_no"), ["log_file", "line_no"],
               "left_semi").write.mode("errorifexists").parquet(out)
    return parsed


def parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``parse_prediction_log`` but failing on any malformed line."""
    parsed = logged_lines(spark, data_dir)
    bad = parsed.where(~F.col("well_formed")).count()
    if bad:
        raise LogError(f"the prediction log has {bad} malformed line(s)")
    return parsed


def recent_predictions(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """The newest 10,000 well-formed log entries by logged time."""
    return D.recent(D.parse_log_lines(_lines(spark, data_dir)), n)


def _current(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    cur = cut_lineage(recent_predictions(spark, data_dir, n))
    rows = cur.count()
    if rows == 0:
        raise LogError("the prediction log has no well-formed line")
    if rows < MIN_CURRENT_ROWS:
        log.warning("only %d current rows for drift comparison (fewer than %d)", rows, MIN_CURRENT_ROWS)
    return cur


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    ref = read_named(spark, data_dir, "drift_baseline")
    return D.align(ref, _current(spark, data_dir))


def align_for_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and recent entries side by side on their shared columns, tagged by side; a report counts each side's rows."""
    both = aligned(spark, data_dir)
    write_report(both.groupBy("side").agg(F.count("*").alias("rows")), f"{run_folder(spark, 'drift-sides')}/rows")
    return both


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shift and two-sample KS drift test per input and for the prediction, written as a report."""
    drift = D.mean_shift_and_ks(aligned(spark, data_dir))
    out = run_folder(spark, "drift-report")
    write_report(drift, f"{out}/columns")
    write_report(D.drift_summary(spark.read.schema(drift.schema).json(f"{out}/columns")), f"{out}/summary")
    return spark.read.schema(drift.schema).json(f"{out}/columns")


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall verdict: drifted columns, their share and whether the dataset drifted."""
    return D.drift_summary(monitor_drift(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline beside current quality per column: missing, distinct, statistics, out-of-range values."""
    return D.quality_report(aligned(spark, data_dir), exact=True)


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """data_quality_report with approximate distinct counts for very large logs."""
    return D.quality_report(aligned(spark, data_dir), exact=False)


WEEKLY_DRIFT_TESTS_SQL = f"""
WITH long AS (
    UNPIVOT (SELECT date_trunc('week', timestamp) AS week_start, wind_speed, wind_direction, turbulence_intensity,
                    num_turbines::DOUBLE AS num_turbines, prediction_kw FROM entries WHERE well_formed AND timestamp IS NOT NULL)
    ON {', '.join(D.DRIFT_COLUMNS)} INTO NAME column_name VALUE value
),
base AS (
    UNPIVOT (SELECT wind_speed, wind_direction, turbulence_intensity, num_turbines::DOUBLE AS num_turbines, prediction_kw FROM drift_baseline)
    ON {', '.join(D.DRIFT_COLUMNS)} INTO NAME column_name VALUE value
),
points AS (
    SELECT week_start, column_name, value, 1 AS now, 0 AS ref FROM long WHERE NOT isnan(value)
    UNION ALL SELECT w.week_start, column_name, value, 0, 1 FROM base, (SELECT DISTINCT week_start FROM long) w WHERE NOT isnan(value)
),
steps AS (
    SELECT week_start, column_name, sum(now) OVER upto AS now, sum(ref) OVER upto AS ref, sum(now) OVER whole AS n, sum(ref) OVER whole AS m
    FROM points WINDOW upto AS (PARTITION BY week_start, column_name ORDER BY value), whole AS (PARTITION BY week_start, column_name)
)
SELECT week_start::TIMESTAMP AS week_start, column_name, max(n)::BIGINT AS cur_rows, max(m)::BIGINT AS ref_rows,
       max(abs(now / n - ref / m)) AS ks_d
FROM steps WHERE n > 0 GROUP BY ALL
"""


def weekly_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's logged inputs and predictions tested against the training baseline: since when does traffic drift?"""
    return D.weekly_tests(D.parse_log_lines(_lines(spark, data_dir)), read_named(spark, data_dir, "drift_baseline"))
