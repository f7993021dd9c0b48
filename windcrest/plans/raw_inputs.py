"""Jobs that check the raw inputs before extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from windcrest.functions.contracts import RAW
from windcrest.operators import extract as X
from windcrest.operators import raw_checks as R
from windcrest.sources.storage import run_folder
from windcrest.sources.tables import read_named, write_report


class RawValidationError(RuntimeError):
    """Raised when raw inputs have at least one error finding."""


def _raw(spark, data_dir):
    return read_named(spark, data_dir, "turbine_scenarios")


RAW_FILE_AUDIT_SQL = """
SELECT count(*)::BIGINT AS files, count(*) FILTER (WHERE length = 0)::BIGINT AS empty_files,
       coalesce(sum(length), 0)::BIGINT AS total_bytes,
       coalesce(sum(length), 0)::DOUBLE / 1048576 AS total_mib,
       coalesce(sum(length), 0)::DOUBLE / 1048576 >= 1000 AS meets_floor
FROM raw_files
"""


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count, empty files, total size and whether it meets the 1000 MiB floor."""
    return R.file_audit(read_named(spark, data_dir, "raw_files", ["file_id", "length"]))


LAYOUT_GROUP_CENSUS_SQL = """
SELECT f.file_id, count(g.group_name)::BIGINT AS total_keys,
       count(*) FILTER (WHERE regexp_matches(g.group_name, '^Layout'))::BIGINT AS layout_keys,
       count(*) FILTER (WHERE regexp_matches(g.group_name, '^Layout')) < 1 AS error
FROM raw_files f LEFT JOIN layout_groups g USING (file_id)
GROUP BY f.file_id
"""


def layout_group_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: group keys, layout keys and an error when it holds no layout."""
    files = read_named(spark, data_dir, "raw_files", ["file_id"])
    groups = read_named(spark, data_dir, "layout_groups", ["file_id", "group_name"])
    return R.group_census(files, groups)


LAYOUT_GROUP_FINDINGS_SQL = """
SELECT file_id, group_name, 'missing_scenarios' AS finding, 'error' AS severity
FROM layout_groups WHERE regexp_matches(group_name, '^Layout') AND NOT coalesce(has_scenarios, false)
UNION ALL
SELECT g.file_id, g.group_name, 'no_scenarios', 'error'
FROM layout_groups g
WHERE regexp_matches(g.group_name, '^Layout') AND g.has_scenarios
  AND NOT EXISTS (SELECT 1 FROM turbine_scenarios s WHERE s.file_id = g.file_id AND s.layout_id = g.group_name)
"""


def layout_group_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout groups whose scenario subgroup is missing or holds no scenarios."""
    groups = read_named(spark, data_dir, "layout_groups")
    return R.group_findings(groups, _raw(spark, data_dir).select("file_id", "layout_id"))


MISSING_FIELD_FINDINGS_SQL = """
SELECT layout_id, scenario_id, file_id,
       list_filter([CASE WHEN wind_speed IS NULL THEN 'wind_speed' END,
                    CASE WHEN wind_direction IS NULL THEN 'wind_direction' END,
                    CASE WHEN turbulence_intensity IS NULL THEN 'turbulence_intensity' END,
                    CASE WHEN turbine_power IS NULL THEN 'turbine_power' END,
                    CASE WHEN turbine_wind_speed IS NULL THEN 'turbine_wind_speed' END,
                    CASE WHEN yaw_angles IS NULL THEN 'yaw_angles' END], lambda x: x IS NOT NULL) AS missing
FROM turbine_scenarios
WHERE wind_speed IS NULL OR wind_direction IS NULL OR turbulence_intensity IS NULL
   OR turbine_power IS NULL OR turbine_wind_speed IS NULL OR yaw_angles IS NULL
"""


def missing_field_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One error row per raw row with absent required fields, listing them in order."""
    return R.missing_fields(_raw(spark, data_dir))


RAW_TYPE_SCHEMA = StructType(
    [StructField("field", StringType()), StructField("expected_type", StringType()),
     StructField("actual_type", StringType())]
)


def raw_type_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields whose stored type is not exactly float or array<float>.

    This is a schema check: it reads the table's footer schema, not its rows.
    """
    return spark.createDataFrame(R.raw_type_mismatches(_raw(spark, data_dir)), RAW_TYPE_SCHEMA)


EMPTY_ARRAY_FINDINGS_SQL = """
SELECT layout_id, scenario_id, file_id, f.field FROM turbine_scenarios,
LATERAL (SELECT unnest(list_filter([CASE WHEN len(turbine_power) = 0 THEN 'turbine_power' END,
                                    CASE WHEN len(turbine_wind_speed) = 0 THEN 'turbine_wind_speed' END,
                                    CASE WHEN len(yaw_angles) = 0 THEN 'yaw_angles' END],
                                   lambda x: x IS NOT NULL)) AS field) f
"""


def empty_array_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (row, array field) whose array has no elements; null arrays are not empty."""
    return R.empty_arrays(_raw(spark, data_dir))


def _scalar_case(c: str, lo: float, hi: float) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'nan' WHEN isinf({c}) THEN 'inf' "
            f"WHEN {c} < {lo} OR {c} > {hi} THEN 'range' END")


SCALAR_FINDINGS_SQL = " UNION ALL ".join(
    f"SELECT layout_id, scenario_id, file_id, '{c}' AS field, f AS finding, 'error' AS severity "
    f"FROM (SELECT *, {_scalar_case(c, b.min, b.max)} AS f FROM turbine_scenarios) WHERE f IS NOT NULL"
    for c, b in RAW.scalars.items()
)


def scalar_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw row and scalar: the first of nan, inf, range; nulls give no row."""
    return R.scalar_findings(_raw(spark, data_dir))


def _array_sql(c: str, lo, hi) -> str:
    cond = " OR ".join(x for x in [f"x < {lo}" if lo is not None else None,
                                    f"x > {hi}" if hi is not None else None] if x)
    n_out = f"len(list_filter({c}, lambda x: NOT isnan(x) AND ({cond})))"
    base = f"SELECT layout_id, scenario_id, file_id, '{c}' AS field"
    return (
        f"{base}, 'nan' AS finding, 'error' AS severity, 1 AS count FROM turbine_scenarios "
        f"WHERE len(list_filter({c}, lambda x: isnan(x))) > 0 UNION ALL "
        f"{base}, 'inf', 'error', 1 FROM turbine_scenarios WHERE len(list_filter({c}, lambda x: isinf(x))) > 0 "
        f"UNION ALL {base}, 'range', 'warning', {n_out} FROM turbine_scenarios WHERE {n_out} > 0"
    )


ARRAY_FINDINGS_SQL = " UNION ALL ".join(_array_sql(c, b.min, b.max) for c, b in RAW.arrays.items())


def array_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw row and array: nan and inf errors, and a warning counting out-of-range elements."""
    return R.array_findings(_raw(spark, data_dir))


def _totals_sql() -> str:
    parts = []
    for c in RAW.fields:
        parts.append(f"SELECT 'error' AS severity, 'missing' AS rule, '{c}' AS field, "
                     f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS count FROM turbine_scenarios")
    for c in RAW.arrays:
        parts.append(f"SELECT 'error', 'empty', '{c}', count(*) FILTER (WHERE len({c}) = 0) FROM turbine_scenarios")
    for c, b in RAW.scalars.items():
        for r in ("nan", "inf", "range"):
            parts.append(f"SELECT 'error', '{r}', '{c}', count(*) FILTER (WHERE {_scalar_case(c, b.min, b.max)} = '{r}') "
                         f"FROM turbine_scenarios")
    for c, b in RAW.arrays.items():
        cond = " OR ".join(x for x in [f"x < {b.min}" if b.min is not None else None,
                                        f"x > {b.max}" if b.max is not None else None] if x)
        parts.append(f"SELECT 'error', 'nan', '{c}', count(*) FILTER (WHERE len(list_filter({c}, lambda x: isnan(x))) > 0) "
                     f"FROM turbine_scenarios")
        parts.append(f"SELECT 'error', 'inf', '{c}', count(*) FILTER (WHERE len(list_filter({c}, lambda x: isinf(x))) > 0) "
                     f"FROM turbine_scenarios")
        parts.append(f"SELECT 'warning', 'range', '{c}', "
                     f"coalesce(sum(len(list_filter({c}, lambda x: NOT isnan(x) AND ({cond})))), 0) FROM turbine_scenarios")
    parts.append("SELECT 'error', 'file_size', NULL, CASE WHEN coalesce(sum(length), 0) / 1048576.0 < 1000 THEN 1 ELSE 0 END "
                 "FROM raw_files")
    parts.append("SELECT 'error', 'group_missing', NULL, count(*) FROM layout_groups "
                 "WHERE regexp_matches(group_name, '^Layout') AND NOT coalesce(has_scenarios, false)")
    parts.append("SELECT 'error', 'group_empty', NULL, count(*) FROM layout_groups g "
                 "WHERE regexp_matches(g.group_name, '^Layout') AND g.has_scenarios AND NOT EXISTS "
                 "(SELECT 1 FROM turbine_scenarios s WHERE s.file_id = g.file_id AND s.layout_id = g.group_name)")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE count > 0"


VALIDATE_RAW_INPUTS_SQL = _totals_sql()


def raw_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_named(spark, data_dir, "raw_files", ["file_id", "length"])
    groups = read_named(spark, data_dir, "layout_groups")
    return R.validate_raw(files, groups, _raw(spark, data_dir))


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and warning totals of every raw rule, written as a JSON report.

    The report also records PASS or FAIL; ``check_raw_inputs`` is the strict
    form that stops a run on any error.
    """
    findings = raw_findings(spark, data_dir)
    out = run_folder(spark, "raw-validation")
    write_report(findings, f"{out}/findings")
    status = R.raw_status(spark.read.json(f"{out}/findings"))
    write_report(spark.createDataFrame([(status,)], "status string"), f"{out}/status")
    return spark.read.schema("severity string, rule string, field string, count bigint").json(f"{out}/findings")


def check_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict raw validation: raise when any error count is positive."""
    findings = raw_findings(spark, data_dir).cache()
    if R.raw_status(findings) == "FAIL":
        errors = findings.where("severity = 'error'").collect()
        raise RawValidationError(f"raw inputs failed {len(errors)} error rule(s): "
                                 + ", ".join(f"{r.rule}:{r.field}={r['count']}" for r in errors[:10]))
    return findings


RAW_LAYOUT_PROFILE_SQL = """
SELECT layout_id, count(*)::BIGINT AS rows, count(DISTINCT scenario_id)::BIGINT AS scenarios,
       count(DISTINCT file_id)::BIGINT AS files, min(scenario_id) AS first_scenario_id,
       min(len(turbine_power))::INT AS min_power_len, max(len(turbine_power))::INT AS max_power_len,
       min(len(turbine_wind_speed))::INT AS min_speed_len, max(len(turbine_wind_speed))::INT AS max_speed_len,
       min(len(yaw_angles))::INT AS min_yaw_len, max(len(yaw_angles))::INT AS max_yaw_len
FROM turbine_scenarios GROUP BY layout_id
"""


def raw_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout: rows, distinct scenarios and files, first scenario, array-length ranges."""
    return R.layout_profile(_raw(spark, data_dir))


def _shape_sql() -> str:
    parts = []
    for c in RAW.scalars:
        parts.append(f"SELECT '{c}' AS field, 'scalar' AS shape, layout_id || '/Scenarios/' || scenario_id AS path "
                     f"FROM turbine_scenarios WHERE {c} IS NOT NULL")
    for c in RAW.arrays:
        parts.append(f"SELECT '{c}', len({c})::VARCHAR, layout_id || '/Scenarios/' || scenario_id "
                     f"FROM turbine_scenarios WHERE {c} IS NOT NULL")
    body = " UNION ALL ".join(parts)
    return f"""
WITH v AS ({body}),
c AS (SELECT field, shape, count(*)::BIGINT AS values FROM v GROUP BY ALL),
d AS (SELECT DISTINCT field, shape, path FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY field, shape ORDER BY path) AS rn FROM d),
e AS (SELECT field, shape, list(path ORDER BY path) AS examples FROM r WHERE rn <= 3 GROUP BY ALL)
SELECT c.field, c.shape, 'float32' AS dtype, c.values, e.examples FROM c JOIN e USING (field, shape)
"""


FIELD_SHAPE_CENSUS_SQL = _shape_sql()


def field_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values per raw field and shape, with three example paths each."""
    return R.shape_census(_raw(spark, data_dir))


MISSINGNESS_PATTERNS_SQL = """
SELECT list_filter([CASE WHEN layout_id IS NULL THEN 'layout_id' END,
                    CASE WHEN scenario_id IS NULL THEN 'scenario_id' END,
                    CASE WHEN wind_speed IS NULL OR isnan(wind_speed) THEN 'wind_speed' END,
                    CASE WHEN wind_direction IS NULL OR isnan(wind_direction) THEN 'wind_direction' END,
                    CASE WHEN turbulence_intensity IS NULL OR isnan(turbulence_intensity)
                         THEN 'turbulence_intensity' END,
                    CASE WHEN turbine_power IS NULL THEN 'turbine_power' END,
                    CASE WHEN turbine_wind_speed IS NULL THEN 'turbine_wind_speed' END,
                    CASE WHEN yaw_angles IS NULL THEN 'yaw_angles' END,
                    CASE WHEN file_id IS NULL THEN 'file_id' END], lambda x: x IS NOT NULL) AS pattern,
       count(*)::BIGINT AS rows
FROM turbine_scenarios GROUP BY ALL
"""


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per pattern of missing fields."""
    return R.missingness(_raw(spark, data_dir))


TURBINE_ARRAY_REDUCTIONS_SQL = " UNION ALL ".join(
    f"""SELECT layout_id, scenario_id, file_id, '{c}' AS field, len({c})::INT AS n,
           CASE WHEN {c} IS NOT NULL THEN coalesce(list_sum(list_transform({c}, lambda x: x::DOUBLE)), 0) END AS sum,
           CASE WHEN len({c}) > 0 THEN list_sum(list_transform({c}, lambda x: x::DOUBLE)) / len({c}) END AS mean,
           list_max({c})::DOUBLE AS max, list_min({c})::DOUBLE AS min
    FROM turbine_scenarios"""
    for c in RAW.arrays
)


def turbine_array_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, max and min of each turbine array of each raw row."""
    return X.array_reductions(_raw(spark, data_dir))


LAYOUT_PREVIEW_SQL = """
WITH firsts AS (SELECT layout_id, min(scenario_id) AS scenario_id FROM turbine_scenarios GROUP BY layout_id),
rows AS (
    SELECT DISTINCT t.layout_id, t.scenario_id, t.wind_speed, t.wind_direction, t.turbulence_intensity,
           t.turbine_power, t.turbine_wind_speed, t.yaw_angles
    FROM turbine_scenarios t JOIN firsts USING (layout_id, scenario_id)
)
SELECT layout_id, scenario_id, wind_speed, wind_direction, turbulence_intensity,
       turbine_power[1:5] AS turbine_power, turbine_wind_speed[1:5] AS turbine_wind_speed,
       yaw_angles[1:5] AS yaw_angles, len(turbine_power)::INT AS n_turbines
FROM rows
"""


def layout_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First scenario of each layout, arrays cut to their first five elements."""
    return X.preview(_raw(spark, data_dir), 5)
