"""Jobs that build the scenario table, its splits and the feature table.

Each job takes ``(spark, data_dir)``: ``data_dir`` is a folder holding the raw
tables as ``<name>.parquet`` (``turbine_scenarios``, ``layout_groups``, ...).
Jobs that write keep their output in a fresh folder under the session's
shared folder (see ``windcrest.sources.storage``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcrest.functions.contracts import FEATURES, SCENARIO
from windcrest.functions.features import add_features
from windcrest.operators import extract as X
from windcrest.operators.split import assign_splits, hashed_split, split_groups
from windcrest.sources.storage import materialize, run_folder
from windcrest.sources.tables import read_named, read_table, write_partitioned

# ----------------------------------------------------------------- inputs


def raw_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "turbine_scenarios")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean scenario table, computed from the raw rows."""
    return X.clean_scenarios(raw_scenarios(spark, data_dir))


def stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean scenario table, written once for jobs that read it several times."""
    return materialize(clean(spark, data_dir), spark, "clean")


def with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_groups(stored_clean(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean scenario with its split and the five derived features."""
    df = with_splits(spark, data_dir)
    return add_features(df.select("layout_id", "scenario_id", "split", *SCENARIO.numeric), FEATURES.derived)


# ----------------------------------------------------------------- queries

VALID_RAW_SQL = """
    wind_speed IS NOT NULL AND NOT isnan(wind_speed) AND NOT isinf(wind_speed) AND wind_speed BETWEEN 0 AND 50
    AND wind_direction IS NOT NULL AND NOT isnan(wind_direction) AND NOT isinf(wind_direction)
        AND wind_direction BETWEEN 0 AND 360
    AND turbulence_intensity IS NOT NULL AND NOT isnan(turbulence_intensity) AND NOT isinf(turbulence_intensity)
        AND turbulence_intensity BETWEEN 0 AND 1
    AND turbine_power IS NOT NULL AND len(turbine_power) > 0
        AND len(list_filter(turbine_power, lambda x: x IS NULL OR isnan(x) OR isinf(x) OR x < 0)) = 0
    AND turbine_wind_speed IS NOT NULL AND len(turbine_wind_speed) > 0
        AND len(list_filter(turbine_wind_speed, lambda x: x IS NULL OR isnan(x) OR isinf(x) OR x < 0 OR x > 50)) = 0
    AND yaw_angles IS NOT NULL AND len(yaw_angles) > 0
        AND len(list_filter(yaw_angles, lambda x: x IS NULL OR isnan(x) OR isinf(x) OR x < -180 OR x > 180)) = 0
"""

CLEAN_SCENARIOS_CTE = f"""
clean_versions AS (
    SELECT DISTINCT layout_id, scenario_id, wind_speed, wind_direction, turbulence_intensity,
           turbine_power, turbine_wind_speed, yaw_angles
    FROM turbine_scenarios WHERE {VALID_RAW_SQL}
),
clean_keys AS (
    SELECT layout_id, scenario_id FROM clean_versions GROUP BY layout_id, scenario_id HAVING count(*) = 1
),
clean AS (
    SELECT v.layout_id, v.scenario_id,
           v.wind_speed::DOUBLE AS wind_speed, v.wind_direction::DOUBLE AS wind_direction,
           v.turbulence_intensity::DOUBLE AS turbulence_intensity,
           len(v.turbine_power)::INTEGER AS num_turbines,
           list_sum(list_transform(v.turbine_power, lambda x: x::DOUBLE)) AS total_power
    FROM clean_versions v JOIN clean_keys k USING (layout_id, scenario_id)
)"""

EXTRACT_SCENARIOS_SQL = f"WITH {CLEAN_SCENARIOS_CTE} SELECT * FROM clean"


def extract_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw rows to the clean scenario table and write it by layout.

    Rejected raw rows go to a quarantine table with the rule they failed. The
    table is written once per run folder (the default save mode refuses to
    overwrite) and returned as read back from storage.
    """
    out = run_folder(spark, "scenarios")
    return write_scenario_table(spark, raw_scenarios(spark, data_dir), out)


def write_scenario_table(spark: SparkSession, raw: DataFrame, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write the clean table under ``out/table`` and rejects under ``out/quarantine``.

    ``mode="overwrite"`` replaces an earlier run's table so a rerun leaves no
    duplicate rows; the default refuses to touch existing output.
    """
    table = X.clean_scenarios(raw)
    write_partitioned(table, f"{out}/table", ["layout_id"], mode=mode, cluster_by=["scenario_id"])
    X.rejected_rows(raw).write.mode(mode).parquet(f"{out}/quarantine")
    return spark.read.schema(table.schema).parquet(f"{out}/table").select(*SCENARIO.columns)


EXTRACT_DEVELOPMENT_SUBSET_SQL = f"""
WITH {CLEAN_SCENARIOS_CTE},
chosen AS (SELECT DISTINCT group_name FROM layout_groups ORDER BY group_name LIMIT 10)
SELECT * FROM clean WHERE layout_id IN (SELECT group_name FROM chosen)
"""


def extract_development_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development mode: clean scenarios of the first ten group keys in name order."""
    groups = read_named(spark, data_dir, "layout_groups", ["group_name"])
    table = X.development_subset(raw_scenarios(spark, data_dir), groups, 10)
    out = run_folder(spark, "development")
    write_partitioned(table, out, ["layout_id"], cluster_by=["scenario_id"])
    return spark.read.schema(table.schema).parquet(out).select(*SCENARIO.columns)


SPLIT_KEYS_CTE = """
layouts AS (SELECT DISTINCT layout_id FROM clean),
ranked AS (
    SELECT layout_id, row_number() OVER (ORDER BY md5('42:' || layout_id), layout_id) - 1 AS pos,
           count(*) OVER () AS n
    FROM layouts
),
splits AS (
    SELECT layout_id,
           CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
                WHEN pos < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
    FROM ranked
)"""

SPLIT_LAYOUTS_SQL = f"""
WITH {CLEAN_SCENARIOS_CTE}, {SPLIT_KEYS_CTE}
SELECT c.layout_id, c.scenario_id, s.split FROM clean c JOIN splits s USING (layout_id)
"""


def split_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean scenario with its layout's split, written partitioned by split."""
    table = with_splits(spark, data_dir).select("layout_id", "scenario_id", "split")
    out = run_folder(spark, "splits")
    write_partitioned(table, out, ["split"], cluster_by=["layout_id", "scenario_id"])
    return read_table(spark, out).select("layout_id", "scenario_id", "split")


HASHED_LAYOUT_SPLIT_SQL = f"""
WITH {CLEAN_SCENARIOS_CTE},
u AS (
    SELECT layout_id, scenario_id,
           ('0x' || substr(md5('42:' || layout_id), 1, 16))::UBIGINT::DOUBLE / 18446744073709551616.0 AS u
    FROM clean
)
SELECT layout_id, scenario_id,
       CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'validation' ELSE 'test' END AS split
FROM u
"""


def hashed_layout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by a per-layout hash threshold; needs no global ranking or shuffle."""
    return hashed_split(clean(spark, data_dir)).select("layout_id", "scenario_id", "split")


FEATURE_ROWS_CTE = f"""
{CLEAN_SCENARIOS_CTE}, {SPLIT_KEYS_CTE},
features AS (
    SELECT c.layout_id, c.scenario_id, s.split, c.wind_speed, c.wind_direction, c.turbulence_intensity,
           c.num_turbines, c.total_power,
           sin(radians(c.wind_direction)) AS wind_direction_sin,
           cos(radians(c.wind_direction)) AS wind_direction_cos,
           c.wind_speed * c.wind_speed AS wind_speed_squared,
           c.wind_speed * c.wind_speed * c.wind_speed AS wind_speed_cubed,
           c.wind_speed * (1 - c.turbulence_intensity) AS wake_adjusted_wind
    FROM clean c JOIN splits s USING (layout_id)
)"""

BUILD_FEATURE_SPLITS_SQL = f"WITH {FEATURE_ROWS_CTE} SELECT * FROM features"


def build_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table: clean scenarios, their split and five derived features."""
    table = feature_rows(spark, data_dir)
    out = run_folder(spark, "features")
    write_partitioned(table, out, ["split"], cluster_by=["layout_id", "scenario_id"])
    return read_table(spark, out).select(*table.columns)


def split_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct layouts and their split (one row per layout)."""
    return assign_splits(clean(spark, data_dir))
