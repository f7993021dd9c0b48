"""Checks of the feature table, per layout and per split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.functions import columns as C
from windcrest.functions.contracts import FEATURES, FeatureSpec
from windcrest.operators.common import join_small

STD_MIN = 1e-4
TARGET_STD_MIN = 0.01


def numeric_columns(spec: FeatureSpec = FEATURES) -> list[str]:
    """The ten numeric columns of the feature table, in table order."""
    return list(spec.numerical) + [spec.target] + list(spec.derived)


def feature_failures(df: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """(layout_id, scenario_id, column_name, failure) for every failed cell.

    ``null`` for a null or NaN numeric value, ``negative_target`` for a
    negative target. When ids are not text or features not floating, one
    schema row with null ids is added.
    """
    cols = numeric_columns(spec)
    items = [
        F.when(C.is_missing(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("failure")))
        for c in cols
    ]
    items.append(
        F.when(
            F.col(spec.target) < 0,
            F.struct(F.lit(spec.target).alias("column_name"), F.lit("negative_target").alias("failure")),
        )
    )
    rows = df.select(
        "layout_id", "scenario_id", F.explode(F.filter(F.array(*items), lambda s: s.isNotNull())).alias("f")
    ).select("layout_id", "scenario_id", "f.column_name", "f.failure")
    from windcrest.operators.table_checks import family

    bad_ids = [c for c in ("layout_id", "scenario_id") if family(df.schema[c].dataType) != "string"]
    bad_feats = [c for c in list(spec.numerical[:3]) + list(spec.derived) if family(df.schema[c].dataType) != "floating"]
    if bad_ids or bad_feats:
        spark = df.sparkSession
        schema_row = spark.createDataFrame(
            [(None, None, ",".join(bad_ids + bad_feats), "schema")],
            "layout_id string, scenario_id string, column_name string, failure string",
        )
        rows = rows.unionByName(schema_row)
    return rows


def row_fails(spec: FeatureSpec = FEATURES) -> Column:
    """A row fails when any numeric value is null or NaN, or the target is negative."""
    bad = F.lit(False)
    for c in numeric_columns(spec):
        bad = bad | C.is_missing(F.col(c))
    return bad | F.coalesce(F.col(spec.target) < 0, F.lit(False))


def constant_features(df: DataFrame, by: str = "layout_id",
                      cols: tuple[str, ...] = ("wind_speed", "wind_direction", "turbulence_intensity"),
                      threshold: float = STD_MIN) -> DataFrame:
    """Per group: sample std of each raw input; failed unless each is above the threshold."""
    names = {"wind_speed": "std_wind_speed", "wind_direction": "std_wind_direction",
             "turbulence_intensity": "std_turbulence"}
    stds = [F.stddev_samp(c).alias(names.get(c, f"std_{c}")) for c in cols]
    out = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *stds)
    failed = F.lit(False)
    for c in cols:
        s = F.col(names.get(c, f"std_{c}"))
        failed = failed | s.isNull() | F.isnan(s) | (s <= F.lit(threshold))
    return out.withColumn("failed", failed)


def low_variance_groups(df: DataFrame, by: str = "layout_id", target: str = "total_power",
                        threshold: float = TARGET_STD_MIN) -> DataFrame:
    """Groups whose target sample std is below the threshold (one-row groups have none)."""
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"), F.stddev_samp(target).alias("std"),
             F.min(target).alias("min"), F.max(target).alias("max"))
        .where(F.col("std") < F.lit(threshold))
    )


def low_variance_splits(df: DataFrame, target: str = "total_power", threshold: float = TARGET_STD_MIN) -> DataFrame:
    """Per split: population std of the target and a critical flag (an alert, never a failure)."""
    return (
        df.groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.stddev_pop(target).alias("std"))
        .withColumn("critical", F.col("std") < F.lit(threshold))
    )


def layout_verdicts(df: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """Per (split, layout): rows and whether the layout fails validation.

    One partially aggregated pass: a bad-row count and the three sample
    standard deviations.
    """
    agg = df.groupBy("split", "layout_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(row_fails(spec)).alias("_bad"),
        *[F.stddev_samp(c).alias(f"_std_{c}") for c in ("wind_speed", "wind_direction", "turbulence_intensity")],
    )
    flat = F.lit(False)
    for c in ("wind_speed", "wind_direction", "turbulence_intensity"):
        s = F.col(f"_std_{c}")
        flat = flat | s.isNull() | F.isnan(s) | (s <= F.lit(STD_MIN))
    return agg.select("split", "layout_id", "rows", ((F.col("_bad") > 0) | flat).alias("failed"))


def split_validation(verdicts: DataFrame) -> DataFrame:
    """Valid and failed layouts and rows per split."""
    return verdicts.groupBy("split").agg(
        F.count_if(~F.col("failed")).cast("long").alias("valid_layouts"),
        F.count_if(F.col("failed")).cast("long").alias("failed_layouts"),
        F.coalesce(F.sum(F.when(~F.col("failed"), F.col("rows"))), F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce(F.sum(F.when(F.col("failed"), F.col("rows"))), F.lit(0)).cast("long").alias("failed_rows"),
    )


def keep_valid_groups(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of wholly valid layouts only; a failed layout passes no row."""
    failed = verdicts.where(F.col("failed")).select("split", "layout_id")
    return join_small(df, failed, ["split", "layout_id"], "left_anti").select(*df.columns)
