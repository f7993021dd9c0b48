"""Jobs that check the scenario table and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcrest.functions.contracts import FEATURES, SCENARIO
from windcrest.functions.features import add_features
from windcrest.operators import extract as X
from windcrest.operators import feature_checks as FC
from windcrest.operators import table_checks as TC
from windcrest.plans import scenarios as S
from windcrest.sources.storage import run_folder
from windcrest.sources.tables import read_named, read_table, write_partitioned, write_report


class StageFailure(RuntimeError):
    """Raised when a stage's own check fails after its report is written."""


def projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row projected to scenario columns (and file_id), unfiltered."""
    return X.project(S.raw_scenarios(spark, data_dir))


PROJECTION_CTE = """
projection AS (
    SELECT layout_id, scenario_id, wind_speed::DOUBLE AS wind_speed, wind_direction::DOUBLE AS wind_direction,
           turbulence_intensity::DOUBLE AS turbulence_intensity, len(turbine_power)::INTEGER AS num_turbines,
           CASE WHEN turbine_power IS NOT NULL
                THEN coalesce(list_sum(list_transform(turbine_power, lambda x: x::DOUBLE)), 0) END AS total_power,
           file_id
    FROM turbine_scenarios
)"""


def _miss(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


def _range(c: str, lo, hi) -> str:
    parts = [f"{c} < {lo}" if lo is not None else None, f"{c} > {hi}" if hi is not None else None]
    return "(NOT isnan(" + c + ") AND (" + " OR ".join(p for p in parts if p) + "))"


_NUM = ["wind_speed", "wind_direction", "turbulence_intensity", "num_turbines", "total_power"]

VALIDATE_SCENARIO_TABLE_SQL = f"""
WITH {PROJECTION_CTE},
c AS (
    SELECT count(*)::BIGINT AS rows,
           (count(*) FILTER (WHERE layout_id IS NULL) + count(*) FILTER (WHERE scenario_id IS NULL)
            + {' + '.join(f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE))" for c in _NUM)})::BIGINT
               AS null_violations,
           ({' + '.join(f"count(*) FILTER (WHERE {_range(c, b.min, b.max)})" for c, b in SCENARIO.bounds.items())})::BIGINT
               AS range_violations,
           count(DISTINCT layout_id)::BIGINT AS partitions
    FROM projection
),
d AS (SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicates
      FROM (SELECT count(*) AS n FROM projection GROUP BY layout_id, scenario_id))
SELECT rows, duplicates, null_violations, range_violations, 0::BIGINT AS dtype_violations,
       0::BIGINT AS missing_columns, partitions,
       CASE WHEN duplicates > 0 THEN 'duplicates' WHEN null_violations > 0 THEN 'nulls'
            WHEN range_violations > 0 THEN 'ranges' ELSE 'PASS' END AS status
FROM c, d
"""


def validate_scenario_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven quality counters of the unfiltered scenario table and its status.

    The counters are written as a JSON report; ``check_scenario_table`` is the
    strict form that fails the run unless the status is PASS.
    """
    counters = TC.table_counters(projection(spark, data_dir))
    out = run_folder(spark, "table-validation")
    write_report(counters, out)
    return spark.read.schema(counters.schema).json(out)


def check_scenario_table(spark: SparkSession, data_dir: str) -> DataFrame:
    counters = validate_scenario_table(spark, data_dir)
    status = counters.first()["status"]
    if status != "PASS":
        raise StageFailure(f"scenario table check failed: {status}")
    return counters


def _violation_case() -> str:
    parts = ["WHEN layout_id IS NULL THEN {'column_name': 'layout_id', 'violation': 'null'}",
             "WHEN scenario_id IS NULL THEN {'column_name': 'scenario_id', 'violation': 'null'}"]
    for c in _NUM:
        parts.append(f"WHEN {c} IS NULL OR isnan({c}::DOUBLE) THEN {{'column_name': '{c}', 'violation': 'null'}}")
        if c in SCENARIO.bounds:
            b = SCENARIO.bounds[c]
            parts.append(f"WHEN {_range(c, b.min, b.max)} THEN {{'column_name': '{c}', 'violation': 'range'}}")
    return "CASE " + " ".join(parts) + " END"


ENFORCE_SCENARIO_CONTRACT_SQL = f"""
WITH {PROJECTION_CTE},
v AS (SELECT layout_id, scenario_id, file_id, {_violation_case()} AS v FROM projection)
SELECT layout_id, scenario_id, file_id, v.column_name AS column_name, v.violation AS violation
FROM v WHERE v IS NOT NULL
"""


def enforce_scenario_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every projection row that violates the scenario contract, with its first failed check.

    ``write_enforced`` is the writing form: strict mode aborts before writing
    when any violation exists; lenient mode writes passing rows and
    quarantines the rest.
    """
    return TC.contract_violations(projection(spark, data_dir))


def write_enforced(df: DataFrame, out: str, mode: str = "strict") -> DataFrame:
    passing, violations = TC.enforce_contract(df, SCENARIO, mode)
    write_partitioned(passing.select(*SCENARIO.columns), f"{out}/table", ["layout_id"], cluster_by=["scenario_id"])
    violations.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return violations


def check_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract columns missing from the stored raw table, and (exact mode) its extra columns.

    A schema check: only the table's footer schema is read.
    """
    problems = TC.column_problems(S.raw_scenarios(spark, data_dir), SCENARIO, exact=True)
    return spark.createDataFrame(problems, "column_name string, problem string")


CHECK_TABLE_COLUMNS_SQL = """
WITH have AS (SELECT column_name FROM (DESCRIBE turbine_scenarios)),
want AS (SELECT unnest(['layout_id', 'scenario_id', 'wind_speed', 'wind_direction', 'turbulence_intensity',
                        'num_turbines', 'total_power']) AS column_name)
SELECT column_name, 'missing' AS problem FROM want WHERE column_name NOT IN (SELECT column_name FROM have)
UNION ALL
SELECT column_name, 'extra' FROM have WHERE column_name NOT IN (SELECT column_name FROM want)
"""

DUPLICATE_SCENARIO_KEYS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM turbine_scenarios GROUP BY ALL)
SELECT layout_id, scenario_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions, (sum(n) - 1)::BIGINT AS surplus
FROM v GROUP BY layout_id, scenario_id HAVING sum(n) > 1
"""


def duplicate_scenario_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario keys stored more than once, with rows, distinct versions and surplus."""
    return TC.duplicate_keys(S.raw_scenarios(spark, data_dir), ["layout_id", "scenario_id"])


NULL_CELL_VIOLATIONS_SQL = f"""
WITH {PROJECTION_CTE}
SELECT 'layout_id' AS column_name, count(*) FILTER (WHERE layout_id IS NULL)::BIGINT AS violations FROM projection
UNION ALL SELECT 'scenario_id', count(*) FILTER (WHERE scenario_id IS NULL) FROM projection
""" + "".join(
    f"UNION ALL SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL OR isnan({c}::DOUBLE)) FROM projection\n" for c in _NUM
)


def null_cell_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells (null or NaN) per column of the unfiltered scenario table."""
    return TC.null_counts(projection(spark, data_dir))


def column_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario-table column's expected and actual type family (schema check)."""
    rows = TC.type_checks(projection(spark, data_dir))
    return spark.createDataFrame(rows, "column_name string, expected string, actual string, violation boolean")


COLUMN_TYPE_VIOLATIONS_SQL = """
SELECT * FROM (VALUES ('layout_id', 'string', 'string', false), ('scenario_id', 'string', 'string', false),
    ('wind_speed', 'floating', 'floating', false), ('wind_direction', 'floating', 'floating', false),
    ('turbulence_intensity', 'floating', 'floating', false), ('num_turbines', 'integer', 'integer', false),
    ('total_power', 'floating', 'floating', false)) t(column_name, expected, actual, violation)
"""

RANGE_CELL_VIOLATIONS_SQL = f"WITH {PROJECTION_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {'false' if b.min is None else f'NOT isnan({c}) AND {c} < {b.min}'})::BIGINT AS below, "
    f"count(*) FILTER (WHERE {'false' if b.max is None else f'NOT isnan({c}) AND {c} > {b.max}'})::BIGINT AS above, "
    f"(count(*) FILTER (WHERE {_range(c, b.min, b.max)}))::BIGINT AS violations FROM projection"
    for c, b in SCENARIO.bounds.items()
)


def range_cell_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells below the minimum and above the maximum per bounded column."""
    return TC.range_counts(projection(spark, data_dir))


_FEATURE_COLS = list(FEATURES.numerical) + [FEATURES.target] + list(FEATURES.derived)

FEATURE_FAILURES_SQL = f"""
WITH {PROJECTION_CTE},
f AS (
    SELECT *, sin(radians(wind_direction)) AS wind_direction_sin, cos(radians(wind_direction)) AS wind_direction_cos,
           wind_speed * wind_speed AS wind_speed_squared, wind_speed * wind_speed * wind_speed AS wind_speed_cubed,
           wind_speed * (1 - turbulence_intensity) AS wake_adjusted_wind
    FROM projection
)
""" + " UNION ALL ".join(
    [f"SELECT layout_id, scenario_id, '{c}' AS column_name, 'null' AS failure FROM f "
     f"WHERE {c} IS NULL OR isnan({c}::DOUBLE)" for c in _FEATURE_COLS]
    + ["SELECT layout_id, scenario_id, 'total_power', 'negative_target' FROM f WHERE total_power < 0"]
)


def feature_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-contract failure of the unfiltered table: missing values and negative targets."""
    df = add_features(projection(spark, data_dir).drop("file_id"), FEATURES.derived)
    return FC.feature_failures(df)


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and data files in each layout partition of the written scenario table."""
    table = S.extract_scenarios(spark, data_dir)
    return inventory(table)


def inventory(table: DataFrame, key: str = "layout_id") -> DataFrame:
    """Rows and distinct data files per partition value, from file metadata."""
    return table.select(key, F.col("_metadata.file_path").alias("_file")).groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct("_file").cast("long").alias("files")
    )


# ----------------------------------------------------------------- feature table checks

FEATURES_CTE = S.FEATURE_ROWS_CTE


def _verdict_sql() -> str:
    bad = " OR ".join(f"{c} IS NULL OR isnan({c}::DOUBLE)" for c in _FEATURE_COLS) + " OR total_power < 0"
    flat = " OR ".join(f"sd_{i} IS NULL OR isnan(sd_{i}) OR sd_{i} <= 1e-4" for i in range(3))
    return f"""
verdicts AS (
    SELECT split, layout_id, rows, (bad > 0 OR {flat}) AS failed FROM (
        SELECT split, layout_id, count(*) AS rows, count(*) FILTER (WHERE {bad}) AS bad,
               stddev_samp(wind_speed) AS sd_0, stddev_samp(wind_direction) AS sd_1,
               stddev_samp(turbulence_intensity) AS sd_2
        FROM features GROUP BY split, layout_id))"""


VERDICTS_CTE = _verdict_sql()

VALIDATE_FEATURE_SPLITS_SQL = f"""
WITH {FEATURES_CTE}, {VERDICTS_CTE}
SELECT split, count(*) FILTER (WHERE NOT failed)::BIGINT AS valid_layouts,
       count(*) FILTER (WHERE failed)::BIGINT AS failed_layouts,
       coalesce(sum(rows) FILTER (WHERE NOT failed), 0)::BIGINT AS valid_rows,
       coalesce(sum(rows) FILTER (WHERE failed), 0)::BIGINT AS failed_rows
FROM verdicts GROUP BY split
"""


def validated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(feature rows, per-layout verdicts) of the feature table."""
    rows = S.feature_rows(spark, data_dir)
    return rows, FC.layout_verdicts(rows)


def validate_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and failed layouts and rows per split of the feature table.

    ``profiles.run_feature_validation`` is the stage form that also writes validated
    copies, the profile, its fingerprint, similarity results and warnings, and
    fails when any layout failed.
    """
    _, verdicts = validated(spark, data_dir)
    return FC.split_validation(verdicts)


VALIDATED_FEATURE_ROWS_SQL = f"""
WITH {FEATURES_CTE}, {VERDICTS_CTE}
SELECT f.* FROM features f JOIN verdicts v USING (split, layout_id) WHERE NOT v.failed
"""


def validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, verdicts = validated(spark, data_dir)
    return FC.keep_valid_groups(rows, verdicts)


def validated_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of wholly valid layouts, written per split as the validated copy."""
    table = validated_rows(spark, data_dir)
    out = run_folder(spark, "validated")
    write_partitioned(table, out, ["split"], cluster_by=["layout_id", "scenario_id"])
    return read_table(spark, out).select(*table.columns)


CONSTANT_FEATURE_LAYOUTS_SQL = f"""
WITH {S.CLEAN_SCENARIOS_CTE}
SELECT layout_id, count(*)::BIGINT AS rows, stddev_samp(wind_speed) AS std_wind_speed,
       stddev_samp(wind_direction) AS std_wind_direction, stddev_samp(turbulence_intensity) AS std_turbulence,
       (stddev_samp(wind_speed) IS NULL OR stddev_samp(wind_speed) <= 1e-4
        OR stddev_samp(wind_direction) IS NULL OR stddev_samp(wind_direction) <= 1e-4
        OR stddev_samp(turbulence_intensity) IS NULL OR stddev_samp(turbulence_intensity) <= 1e-4) AS failed
FROM clean GROUP BY layout_id
"""


def constant_feature_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts whose raw inputs barely vary (sample std not above 1e-4)."""
    return FC.constant_features(S.clean(spark, data_dir))


LOW_VARIANCE_LAYOUTS_SQL = f"""
WITH {S.CLEAN_SCENARIOS_CTE}
SELECT layout_id, count(*)::BIGINT AS rows, stddev_samp(total_power) AS std, min(total_power) AS min,
       max(total_power) AS max
FROM clean GROUP BY layout_id HAVING stddev_samp(total_power) < 0.01
"""


def low_variance_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts whose total power hardly varies, with std, min and max."""
    return FC.low_variance_groups(S.clean(spark, data_dir))


LOW_VARIANCE_SPLITS_SQL = f"""
WITH {S.CLEAN_SCENARIOS_CTE}, {S.SPLIT_KEYS_CTE}
SELECT split, count(*)::BIGINT AS rows, stddev_pop(total_power) AS std, stddev_pop(total_power) < 0.01 AS critical
FROM clean JOIN splits USING (layout_id) GROUP BY split
"""


def low_variance_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: population std of total power and a critical alert when nearly constant."""
    return FC.low_variance_splits(S.with_splits(spark, data_dir))
