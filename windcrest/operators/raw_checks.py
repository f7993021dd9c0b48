"""Checks of raw inputs against the raw contract.

Every row is checked (repeats included). Per-row findings are narrow
``explode``s of a rule array, with no shuffle; totals are one aggregate over
one scan, whatever the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.functions import columns as C
from windcrest.functions.contracts import RAW, RawContract
from windcrest.operators.common import join_small

MIB = 1024 * 1024
ROW_ID = ["layout_id", "scenario_id", "file_id"]


def _scalar_finding(name: str, c: Column, bound) -> Column:
    """First of nan, inf, range for a non-null value; null when it passes."""
    return (
        F.when(c.isNull(), F.lit(None))
        .when(F.isnan(c), F.lit("nan"))
        .when(C.is_inf(c), F.lit("inf"))
        .when(C.out_of_range(c, bound), F.lit("range"))
    )


def _explode_findings(df: DataFrame, findings: list[Column], keep: list[str]) -> DataFrame:
    """Explode an array of finding structs, dropping null entries."""
    arr = F.filter(F.array(*findings), lambda s: s.isNotNull())
    return df.select(*keep, F.explode(arr).alias("f")).select(*keep, "f.*")


def file_audit(files: DataFrame, min_mib: float = RAW.min_total_mib) -> DataFrame:
    """One row: file count, empty files, total bytes and MiB, and whether the floor is met.

    An empty listing is an error when the row is evaluated.
    """
    n = F.count(F.lit(1))
    agg = files.agg(
        F.when(n == 0, F.raise_error(F.lit("no raw files to audit"))).otherwise(n).cast("long").alias("files"),
        F.count_if(F.col("length") == 0).cast("long").alias("empty_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
    )
    mib = (F.col("total_bytes").cast("double") / F.lit(float(MIB)))
    return agg.select("*", mib.alias("total_mib"), (mib >= F.lit(min_mib)).alias("meets_floor"))


def group_census(files: DataFrame, groups: DataFrame, pattern: str = RAW.group_pattern,
                 min_layouts: int = RAW.min_layouts) -> DataFrame:
    """Per raw file: all group keys, layout keys, and an error when too few layouts."""
    per_file = groups.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_keys"),
        F.count_if(F.col("group_name").rlike(pattern)).alias("layout_keys"),
    )
    out = join_small(files.select("file_id"), per_file, ["file_id"], "left")
    return out.select(
        "file_id",
        F.coalesce("total_keys", F.lit(0)).cast("long").alias("total_keys"),
        F.coalesce("layout_keys", F.lit(0)).cast("long").alias("layout_keys"),
    ).withColumn("error", F.col("layout_keys") < F.lit(min_layouts))


def stored_groups(scenarios: DataFrame) -> DataFrame:
    """Distinct (file_id, layout_id) pairs that hold rows.

    A grouped aggregate collapses a hot layout map-side, so only one row per
    pair and task crosses the shuffle.
    """
    return scenarios.groupBy("file_id", "layout_id").agg(F.lit(1).alias("_present")).drop("_present")


def group_findings(groups: DataFrame, scenarios: DataFrame, pattern: str = RAW.group_pattern) -> DataFrame:
    """Layout groups whose scenario subgroup is missing, or present but empty."""
    layouts = groups.where(F.col("group_name").rlike(pattern))
    present = stored_groups(scenarios).withColumnRenamed("layout_id", "group_name")
    flagged = layouts.where(F.col("has_scenarios") == F.lit(True))
    empty = flagged.join(present, ["file_id", "group_name"], "left_anti").select(
        "file_id", "group_name", F.lit("no_scenarios").alias("finding")
    )
    missing = layouts.where(~F.coalesce(F.col("has_scenarios"), F.lit(False))).select(
        "file_id", "group_name", F.lit("missing_scenarios").alias("finding")
    )
    return missing.unionByName(empty).withColumn("severity", F.lit("error"))


def missing_fields(raw: DataFrame, contract: RawContract = RAW) -> DataFrame:
    """Rows with at least one required field absent (column missing or value null)."""
    names = [
        F.when(F.col(f).isNull(), F.lit(f)) if f in raw.columns else F.lit(f)
        for f in contract.fields
    ]
    missing = F.filter(F.array(*names), lambda s: s.isNotNull())
    return (
        raw.select(*ROW_ID, missing.alias("missing"))
        .where(F.array_size("missing") > 0)
    )


def raw_type_mismatches(raw: DataFrame, contract: RawContract = RAW) -> list[tuple[str, str, str]]:
    """(field, expected, actual) for present fields whose stored type differs exactly."""
    out = []
    for f in contract.fields:
        if f in raw.columns:
            expected = contract.expected_type(f).simpleString()
            actual = raw.schema[f].dataType.simpleString()
            if expected != actual:
                out.append((f, expected, actual))
    return out


def empty_arrays(raw: DataFrame, contract: RawContract = RAW) -> DataFrame:
    findings = [F.when(F.array_size(F.col(f)) == 0, F.struct(F.lit(f).alias("field"))) for f in contract.arrays]
    return _explode_findings(raw, findings, ROW_ID)


def scalar_findings(raw: DataFrame, contract: RawContract = RAW) -> DataFrame:
    findings = []
    for name, bound in contract.scalars.items():
        rule = _scalar_finding(name, F.col(name), bound)
        findings.append(F.when(rule.isNotNull(), F.struct(F.lit(name).alias("field"), rule.alias("finding"))))
    return _explode_findings(raw, findings, ROW_ID).withColumn("severity", F.lit("error"))


def array_findings(raw: DataFrame, contract: RawContract = RAW) -> DataFrame:
    findings = []
    for name, bound in contract.arrays.items():
        a = F.col(name)
        n_out = C.count_out_of_range(a, bound)

        def item(finding: str, severity: str, count: Column) -> Column:
            return F.struct(
                F.lit(name).alias("field"),
                F.lit(finding).alias("finding"),
                F.lit(severity).alias("severity"),
                count.cast("int").alias("count"),
            )

        findings += [
            F.when(C.any_nan(a), item("nan", "error", F.lit(1))),
            F.when(C.any_inf(a), item("inf", "error", F.lit(1))),
            F.when(n_out > 0, item("range", "warning", n_out)),
        ]
    return _explode_findings(raw, findings, ROW_ID)


def finding_totals(raw: DataFrame, contract: RawContract = RAW) -> DataFrame:
    """(severity, rule, field, count) totals of every row-level rule, in one scan."""
    aggs: list[tuple[str, str, str | None, Column]] = []
    for f in contract.fields:
        aggs.append(("error", "missing", f, F.count_if(F.col(f).isNull())))
    for f in contract.arrays:
        aggs.append(("error", "empty", f, F.count_if(F.array_size(F.col(f)) == 0)))
    for name, bound in contract.scalars.items():
        rule = _scalar_finding(name, F.col(name), bound)
        for r in ("nan", "inf", "range"):
            aggs.append(("error", r, name, F.count_if(rule == F.lit(r))))
    for name, bound in contract.arrays.items():
        a = F.col(name)
        aggs.append(("error", "nan", name, F.count_if(C.any_nan(a))))
        aggs.append(("error", "inf", name, F.count_if(C.any_inf(a))))
        aggs.append(("warning", "range", name, F.coalesce(F.sum(C.count_out_of_range(a, bound)), F.lit(0))))
    wide = raw.agg(*[agg.cast("long").alias(f"c{i}") for i, (_, _, _, agg) in enumerate(aggs)])
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(sev).alias("severity"),
                    F.lit(rule).alias("rule"),
                    F.lit(field).cast("string").alias("field"),
                    F.col(f"c{i}").alias("count"),
                )
                for i, (sev, rule, field, _) in enumerate(aggs)
            ]
        )
    )
    return wide.select(stack.alias("s")).select("s.*")


def group_totals(groups: DataFrame, scenarios: DataFrame, pattern: str = RAW.group_pattern) -> DataFrame:
    """Counts of missing groups (not flagged as having scenarios) and empty ones."""
    found = group_findings(groups, scenarios, pattern)
    return found.groupBy("finding").agg(F.count(F.lit(1)).cast("long").alias("count")).select(
        F.lit("error").alias("severity"),
        F.when(F.col("finding") == "missing_scenarios", "group_missing").otherwise("group_empty").alias("rule"),
        F.lit(None).cast("string").alias("field"),
        "count",
    )


def file_size_totals(files: DataFrame, min_mib: float = RAW.min_total_mib) -> DataFrame:
    audit = file_audit(files, min_mib)
    return audit.select(
        F.lit("error").alias("severity"),
        F.lit("file_size").alias("rule"),
        F.lit(None).cast("string").alias("field"),
        F.when(~F.col("meets_floor"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("count"),
    )


def validate_raw(files: DataFrame, groups: DataFrame, raw: DataFrame, contract: RawContract = RAW) -> DataFrame:
    """All raw findings with a positive count: (severity, rule, field, count)."""
    return (
        file_size_totals(files, contract.min_total_mib)
        .unionByName(group_totals(groups, raw, contract.group_pattern))
        .unionByName(finding_totals(raw, contract))
        .where(F.col("count") > 0)
    )


def raw_status(findings: DataFrame) -> str:
    """PASS when no error has a positive count; warnings never fail."""
    errors = findings.where((F.col("severity") == "error") & (F.col("count") > 0)).limit(1).count()
    return "FAIL" if errors else "PASS"


def layout_profile(raw: DataFrame) -> DataFrame:
    """Per layout: rows, distinct scenarios and files, first scenario, array-length ranges."""
    lens = {
        "power": F.array_size("turbine_power"),
        "speed": F.array_size("turbine_wind_speed"),
        "yaw": F.array_size("yaw_angles"),
    }
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("scenario_id").alias("scenarios"),
        F.count_distinct("file_id").alias("files"),
        F.min("scenario_id").alias("first_scenario_id"),
    ]
    for k, c in lens.items():
        aggs += [F.min(c).cast("int").alias(f"min_{k}_len"), F.max(c).cast("int").alias(f"max_{k}_len")]
    return raw.groupBy("layout_id").agg(*aggs)


def shape_census(raw: DataFrame, contract: RawContract = RAW, examples: int = 3) -> DataFrame:
    """Values per (field, shape) with the ``examples`` smallest distinct paths.

    The example paths come from a per-group dense-rank limit, which Spark
    applies partially before the shuffle, so no group's paths are collected.
    """
    path = F.concat(F.col("layout_id"), F.lit("/Scenarios/"), F.col("scenario_id"))
    items = [
        F.when(F.col(f).isNotNull(), F.struct(F.lit(f).alias("field"), F.lit("scalar").alias("shape")))
        for f in contract.scalars
    ] + [
        F.when(
            F.col(f).isNotNull(),
            F.struct(F.lit(f).alias("field"), F.array_size(F.col(f)).cast("string").alias("shape")),
        )
        for f in contract.arrays
    ]
    long = raw.select(path.alias("path"), F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("s"))
    long = long.select("s.field", "s.shape", "path")
    counts = long.groupBy("field", "shape").agg(F.count(F.lit(1)).alias("values"))
    from pyspark.sql import Window

    w = Window.partitionBy("field", "shape").orderBy("path")
    firsts = (
        long.withColumn("_r", F.dense_rank().over(w))
        .where(F.col("_r") <= F.lit(examples))
        .select("field", "shape", "path")
        .distinct()
        .groupBy("field", "shape")
        .agg(F.array_sort(F.collect_list("path")).alias("examples"))
    )
    return counts.join(firsts, ["field", "shape"]).select(
        "field", "shape", F.lit("float32").alias("dtype"), "values", "examples"
    )


def missingness(raw: DataFrame, scalars: tuple[str, ...] = tuple(RAW.scalars)) -> DataFrame:
    """Rows per pattern of missing columns (null, or NaN for the scalars), in table order."""
    names = []
    for c in raw.columns:
        miss = F.col(c).isNull()
        if c in scalars:
            miss = miss | F.coalesce(F.isnan(F.col(c)), F.lit(False))
        names.append(F.when(miss, F.lit(c)))
    pattern = F.filter(F.array(*names), lambda s: s.isNotNull())
    return raw.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))
