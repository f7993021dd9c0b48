"""Readers and writers of Parquet tables, nested layouts, reports, CSV baselines and log files."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.window import Window

from windcrest.operators.common import join_small, require_columns
from windcrest.sources.storage import materialize, table_path

RAW_SCENARIO_SCHEMA = StructType(
    [
        StructField("layout_id", StringType()),
        StructField("scenario_id", StringType()),
        StructField("wind_speed", FloatType()),
        StructField("wind_direction", FloatType()),
        StructField("turbulence_intensity", FloatType()),
        StructField("turbine_power", ArrayType(FloatType())),
        StructField("turbine_wind_speed", ArrayType(FloatType())),
        StructField("yaw_angles", ArrayType(FloatType())),
        StructField("file_id", LongType()),
    ]
)

# A nested raw file: one record per top-level group, holding its scenarios.
NESTED_SCENARIO = StructType([f for f in RAW_SCENARIO_SCHEMA.fields if f.name not in ("layout_id", "file_id")])
NESTED_LAYOUT_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("group_name", StringType()),
        StructField("has_scenarios", BooleanType()),
        StructField("scenarios", ArrayType(NESTED_SCENARIO)),
    ]
)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a (possibly partitioned) Parquet table, keeping only ``columns``.

    Selecting early lets Catalyst prune the scan to those columns. A path
    with no data files is an error rather than an empty result.
    """
    df = spark.read.parquet(path)
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"{path}: missing column(s) {missing}")
        df = df.select(*columns)
    return df


def read_named(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` tables."""
    return read_table(spark, table_path(data_dir, name), columns)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: list[str],
    mode: str = "errorifexists",
    max_records_per_file: int | None = None,
    cluster_by: list[str] | None = None,
) -> None:
    """Write Parquet under ``key=value/`` folders.

    Rows are clustered on the partition keys first so each task writes few
    files; the default save mode refuses to overwrite, and ``overwrite``
    replaces the whole table so a rerun never duplicates rows.
    """
    spread = list(keys) + list(cluster_by or [])
    # Range partitioning on (keys, cluster_by) packs small partitions into one
    # task and splits a hot partition value over several, so neither tiny files
    # nor one straggler task dominate.
    clustered = df.repartitionByRange(*spread) if cluster_by else df.repartition(*keys)
    writer = clustered.write.mode(mode).partitionBy(*keys)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store findings or metrics as JSON lines (one small file)."""
    df.coalesce(1).write.mode(mode).json(path)


def read_nested_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Flatten nested layout records to one row per scenario, with a declared schema."""
    nested = spark.read.schema(NESTED_LAYOUT_SCHEMA).parquet(path)
    return nested.select(
        F.col("group_name").alias("layout_id"),
        "file_id",
        F.explode("scenarios").alias("s"),
    ).select(
        "layout_id",
        "s.scenario_id",
        "s.wind_speed",
        "s.wind_direction",
        "s.turbulence_intensity",
        "s.turbine_power",
        "s.turbine_wind_speed",
        "s.yaw_angles",
        "file_id",
    )


BASELINE_TYPES = {
    "wind_speed": "double", "wind_direction": "double", "turbulence_intensity": "double", "num_turbines": "bigint",
    "prediction_kw": "double",
}


def read_baseline_csv(spark: SparkSession, path: str) -> DataFrame:
    """The drift monitor's baseline from CSV with a header; columns go by name, in any order.

    An empty field is null. A missing file or column, or a field that doesn't
    fit its column's type, is an error.
    """
    fields = spark.read.csv(path, header=True, inferSchema=False)
    require_columns(fields, list(BASELINE_TYPES), path)

    def typed(name, kind):
        text = F.col(name)
        wrong = F.raise_error(F.concat(F.lit(f"{name} is no {kind}: "), text)).cast(kind)
        return F.coalesce(text.try_cast(kind), F.when(text.isNotNull(), wrong)).alias(name)

    return fields.select(*[typed(n, k) for n, k in BASELINE_TYPES.items()])


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """(log_file, line_no, line) of every line of the text files at any depth below ``folder`` (an absolute path).

    Large files are read in blocks by several tasks: a line's number is its
    place in its block after the lines of the file's earlier blocks. Names that
    start with a dot or underscore are skipped; without any file it is an error.
    """
    text = spark.read.option("recursiveFileLookup", True).text(folder)
    if not text.inputFiles():
        raise FileNotFoundError(f"no log file in {folder}")
    lines = materialize(text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), spark, "log-lines")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    starts = blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    decoded = F.url_decode(F.replace(F.regexp_replace("path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    below = len(urlsplit(folder).path.rstrip("/")) + 2
    return join_small(lines, starts, ["path", "block"]).select(
        F.substring(decoded, below, 1 << 30).alias("log_file"), (F.col("place") + F.col("shift")).alias("line_no"), "line")
