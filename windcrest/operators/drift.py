"""Prediction-log parsing and drift between a baseline and recent predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windcrest.functions import columns as C
from windcrest.functions import requests as Q
from windcrest.functions.stats import ks_p_value, pct_change
from windcrest.operators.common import join_small, unpivot_columns
from windcrest.operators.ranks import cumulative, ks_statistic
from windcrest.sources.storage import materialize

DRIFT_COLUMNS = ["wind_speed", "wind_direction", "turbulence_intensity", "num_turbines", "prediction_kw"]
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
LOG_SCHEMA = (
    "log_file string, line_no bigint, well_formed boolean, wind_speed double, wind_direction double, "
    "turbulence_intensity double, num_turbines int, prediction_kw double, model_version string, "
    "timestamp timestamp_ntz, request_id string, position int"
)


def _num(v: Column) -> Column:
    return F.when(Q.is_number_kind(Q.kind(v)), F.try_variant_get(v, "$", "double"))


def _int(v: Column) -> Column:
    return F.when(Q.kind(v).isin(*INTEGER_KINDS), F.try_variant_get(v, "$", "int"))


def _text(v: Column) -> Column:
    return F.when(Q.kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: well-formedness and the typed fields.

    Values take their declared JSON type only (a number sent as text is null);
    malformed lines keep their file and line number with every field null.
    """
    values = lines.where(F.col("line").rlike(r"\S")).select("log_file", "line_no", Q.parse_single(F.col("line")).alias("value"))
    well = F.coalesce(Q.kind(F.col("value")).startswith("OBJECT"), F.lit(False))

    def f(name):
        return Q.field(F.when(well, F.col("value")), name)

    return values.select(
        "log_file",
        "line_no",
        well.alias("well_formed"),
        _num(f("wind_speed")).alias("wind_speed"),
        _num(f("wind_direction")).alias("wind_direction"),
        _num(f("turbulence_intensity")).alias("turbulence_intensity"),
        _int(f("num_turbines")).alias("num_turbines"),
        _num(f("prediction_kw")).alias("prediction_kw"),
        _text(f("model_version")).alias("model_version"),
        _text(f("timestamp")).try_cast("timestamp_ntz").alias("timestamp"),
        _text(f("request_id")).alias("request_id"),
        _int(f("position")).alias("position"),
    )


def recent(parsed: DataFrame, n: int = 10000) -> DataFrame:
    """The newest ``n`` well-formed entries by logged time (a bounded top-k)."""
    return (
        parsed.where(F.col("well_formed"))
        .orderBy(F.desc_nulls_last("timestamp"), F.desc("log_file"), F.desc("line_no"))
        .limit(n)
        .drop("well_formed")
    )


def align(reference: DataFrame, current: DataFrame, cols: list[str] = DRIFT_COLUMNS) -> DataFrame:
    """Reference and current rows on their shared columns (baseline order), tagged by side."""
    shared = [c for c in reference.columns if c in current.columns and c in cols]

    def side(df, name):
        return df.select(
            F.lit(name).alias("side"),
            *[F.col(c).cast("bigint" if c == "num_turbines" else "double").alias(c) for c in shared],
        )

    return side(reference, "reference").unionByName(side(current, "current"))


def mean_shift_and_ks(aligned: DataFrame, cols: list[str] = DRIFT_COLUMNS, alpha: float = 0.05,
                      pct: float = 20.0) -> DataFrame:
    """Per column: non-null counts, means, percent shift, KS d and p-value, and the flags.

    A column without any value still has its row, with counts of 0.
    """
    long = unpivot_columns(aligned, ["side"], cols).withColumn("value", F.nanvl("value", F.lit(None)))
    means = long.groupBy("column_name").agg(
        F.count(F.when(F.col("side") == "reference", F.col("value"))).alias("ref_rows"),
        F.count(F.when(F.col("side") == "current", F.col("value"))).alias("cur_rows"),
        F.avg(F.when(F.col("side") == "reference", F.col("value"))).alias("ref_mean"),
        F.avg(F.when(F.col("side") == "current", F.col("value"))).alias("cur_mean"),
    )
    ks = ks_statistic(long, ["column_name"], "side", "reference", "current").select(
        "column_name", F.col("d").alias("ks_d"), F.col("n").alias("_n"), F.col("m").alias("_m")
    )
    delta = pct_change(F.col("cur_mean"), F.col("ref_mean"))
    out = means.join(ks, "column_name", "left").select(
        "column_name", "ref_rows", "cur_rows", "ref_mean", "cur_mean", delta.alias("delta_pct"),
        F.coalesce(F.abs(delta) > F.lit(pct), F.lit(False)).alias("mean_flagged"),
        "ks_d", ks_p_value(F.col("ks_d"), F.col("_n"), F.col("_m")).alias("p_value"),
    )
    return out.withColumn("drifted", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def weekly_tests(parsed: DataFrame, baseline: DataFrame, cols: list[str] = DRIFT_COLUMNS, alpha: float = 0.05) -> DataFrame:
    """KS test of each week's values (Monday to Sunday) against the whole baseline, per column.

    ``drifted_since`` is the first week of the unbroken run of drifted weeks
    that a row belongs to. Values are counted once for all weeks: a pivot of the
    weeks would need a column each, so every week meets the baseline's distinct
    values instead, which are bounded by the baseline.
    """
    entries = parsed.where("well_formed AND timestamp IS NOT NULL").withColumn("week_start", F.date_trunc("week", "timestamp").cast("timestamp_ntz"))
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    weeks = unpivot_columns(entries, ["week_start"], cols).where(ok).groupBy("week_start", "column_name", "value").agg(F.count("*").alias("cur"))
    base = unpivot_columns(baseline, [], cols).where(ok).groupBy("column_name", "value").agg(F.count("*").alias("ref"))
    weeks = materialize(weeks, parsed.sparkSession, "weekly-values")
    spread = join_small(weeks.select("week_start", "column_name").distinct(), base, ["column_name"])
    key = ["week_start", "column_name"]
    counts = weeks.withColumn("ref", F.lit(0).cast("long")).unionByName(spread.withColumn("cur", F.lit(0).cast("long"))).groupBy(*key, "value").agg(
        F.sum("cur").alias("cur"), F.sum("ref").alias("ref"))
    gap = F.abs(F.try_divide("cum_cur", "total_cur") - F.try_divide("cum_ref", "total_ref"))
    tests = cumulative(counts, key, "value", ["cur", "ref"]).groupBy(*key).agg(
        F.max("total_cur").alias("cur_rows"), F.max("total_ref").alias("ref_rows"), F.max(gap).alias("ks_d"))
    tests = tests.withColumn("p_value", ks_p_value(F.col("ks_d"), F.col("cur_rows"), F.col("ref_rows"))).withColumn(
        "drifted", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
    earlier = Window.partitionBy("column_name").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    calm = F.coalesce(F.max(F.when(~F.col("drifted"), F.col("week_start"))).over(earlier), F.lit("0001-01-01").cast("timestamp_ntz"))
    run = Window.partitionBy("column_name", "calm")
    since = F.min(F.when(F.col("drifted"), F.col("week_start"))).over(run)
    return tests.withColumn("calm", calm).withColumn("drifted_since", F.when(F.col("drifted"), since)).select(
        *key, "cur_rows", "ref_rows", "ks_d", "p_value", "drifted", "drifted_since")


def drift_summary(drift: DataFrame, share: float = 0.5) -> DataFrame:
    return drift.agg(
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.count_if(F.col("drifted")).cast("int").alias("drifted_columns"),
        F.max(F.when(F.col("column_name") == "prediction_kw", F.col("drifted"))).alias("prediction_drift"),
        F.count_if(F.col("mean_flagged")).cast("int").alias("flagged_means"),
    ).select(
        "columns", "drifted_columns",
        F.try_divide(F.col("drifted_columns").cast("double"), F.col("columns")).alias("drifted_share"),
        (F.try_divide(F.col("drifted_columns").cast("double"), F.col("columns")) >= F.lit(share)).alias("dataset_drift"),
        F.coalesce("prediction_drift", F.lit(False)).alias("prediction_drift"),
        "flagged_means",
    )


def quality_report(aligned: DataFrame, cols: list[str] = DRIFT_COLUMNS, exact: bool = True,
                   rsd: float = 0.01) -> DataFrame:
    """Per (column, side): rows, missing, distinct, mean, sample std, min, max, values outside the baseline range."""
    long = unpivot_columns(aligned, ["side"], cols)
    ok = ~C.is_missing(F.col("value"))
    ref_bounds = long.where(ok & (F.col("side") == "reference")).groupBy("column_name").agg(
        F.min("value").alias("_rmin"), F.max("value").alias("_rmax")
    )
    distinct = F.count_distinct(F.when(ok, F.col("value"))) if exact else F.approx_count_distinct(
        F.when(ok, F.col("value")), rsd)
    j = join_small(long, ref_bounds, ["column_name"], "left")
    outside = ok & (F.col("side") == "current") & ((F.col("value") < F.col("_rmin")) | (F.col("value") > F.col("_rmax")))
    return j.groupBy("column_name", "side").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(~ok).cast("long").alias("missing"),
        distinct.cast("long").alias("distinct"),
        F.avg(F.when(ok, F.col("value"))).alias("mean"),
        F.stddev_samp(F.when(ok, F.col("value"))).alias("std"),
        F.min(F.when(ok, F.col("value"))).alias("min"),
        F.max(F.when(ok, F.col("value"))).alias("max"),
        F.count_if(F.coalesce(outside, F.lit(False))).cast("long").alias("outside_reference_range"),
    )
