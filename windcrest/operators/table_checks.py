"""Checks of the flat scenario table against its contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from windcrest.functions import columns as C
from windcrest.functions.contracts import FLOATING, INTEGER, SCENARIO, STRING, ScenarioContract


class ContractViolation(RuntimeError):
    """Raised by strict checks before anything is written."""


def family(t: DataType) -> str:
    if isinstance(t, StringType):
        return STRING
    if isinstance(t, (FloatType, DoubleType)):
        return FLOATING
    if isinstance(t, (ByteType, ShortType, IntegerType, LongType)):
        return INTEGER
    if isinstance(t, DecimalType) and t.scale == 0:
        return INTEGER
    return "other"


def column_problems(df: DataFrame, contract: ScenarioContract = SCENARIO, exact: bool = True) -> list[tuple[str, str]]:
    """(column, 'missing' | 'extra') for names in exactly one of table and contract."""
    have = list(df.columns)
    out = [(c, "missing") for c in contract.columns if c not in have]
    if exact:
        out += [(c, "extra") for c in have if c not in contract.columns]
    return out


def type_checks(df: DataFrame, contract: ScenarioContract = SCENARIO) -> list[tuple[str, str, str, bool]]:
    """(column, expected family, actual family, violation) for contract columns present."""
    out = []
    for c in contract.columns:
        if c in df.columns:
            actual = family(df.schema[c].dataType)
            expected = contract.families[c]
            out.append((c, expected, actual, expected != actual))
    return out


def _numeric(contract: ScenarioContract) -> list[str]:
    return [c for c in contract.columns if contract.families[c] != STRING]


def null_counts(df: DataFrame, contract: ScenarioContract = SCENARIO) -> DataFrame:
    """Missing cells (null, or NaN for numbers) per contract column, in one aggregate."""
    cols = [c for c in contract.columns if c in df.columns]

    def missing(c: str) -> Column:
        return C.is_missing(F.col(c)) if contract.families[c] != STRING else F.col(c).isNull()

    wide = df.agg(*[F.count_if(missing(c)).cast("long").alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "violations")


def range_counts(df: DataFrame, contract: ScenarioContract = SCENARIO) -> DataFrame:
    """Cells below the minimum and above the maximum per bounded column; missing cells never count."""
    aggs, stack = [], []
    for c, b in contract.bounds.items():
        aggs += [
            F.count_if(C.below(F.col(c), b)).cast("long").alias(f"{c}__below"),
            F.count_if(C.above(F.col(c), b)).cast("long").alias(f"{c}__above"),
        ]
        stack.append(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__below").alias("below"),
                              F.col(f"{c}__above").alias("above")))
    return (
        df.agg(*aggs)
        .select(F.explode(F.array(*stack)).alias("s"))
        .select("s.*")
        .withColumn("violations", F.col("below") + F.col("above"))
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys stored more than once: rows, distinct versions and surplus.

    Distinct full rows are counted first (hashing on the whole row spreads a
    hot key over many tasks), then rows and versions per key. NaN equals NaN
    and null equals null, as Spark normalises both in grouping keys. Arrays are
    told apart by size, two hashes and the places of their nulls, which hashes
    skip, so that no array is shuffled.
    """
    def digest(array: Column) -> Column:
        return F.struct(array.isNull(), F.size(array), F.xxhash64(array), F.xxhash64(F.lit("second"), array), F.xxhash64(F.transform(array, lambda x: x.isNull())))

    columns = [digest(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else f.name for f in df.schema]
    versions = df.select(*columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions"))
        .where(F.col("rows") > 1)
        .withColumn("surplus", F.col("rows") - 1)
    )


def surplus_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows beyond the first per key, over all partitions."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def table_counters(df: DataFrame, contract: ScenarioContract = SCENARIO) -> DataFrame:
    """The seven quality counters and a status that fails duplicates, nulls, ranges, dtypes in order."""
    present = [c for c in contract.columns if c in df.columns]
    missing_cols = len(contract.columns) - len(present)
    dtype_bad = sum(1 for *_, bad in type_checks(df, contract) if bad)

    def missing(c: str) -> Column:
        return C.is_missing(F.col(c)) if contract.families[c] != STRING else F.col(c).isNull()

    null_cells = sum((F.when(missing(c), 1).otherwise(0) for c in present), F.lit(0))
    range_cells = sum(
        (F.when(C.out_of_range(F.col(c), b), 1).otherwise(0) for c, b in contract.bounds.items() if c in present),
        F.lit(0),
    )
    part_key = contract.identifiers[0]
    counters = df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.sum(null_cells), F.lit(0)).cast("long").alias("null_violations"),
        F.coalesce(F.sum(range_cells), F.lit(0)).cast("long").alias("range_violations"),
        F.count_distinct(part_key).cast("long").alias("partitions"),
    )
    dups = surplus_rows(df, contract.primary_key)
    status = (
        F.when(F.col("duplicates") > 0, "duplicates")
        .when(F.col("null_violations") > 0, "nulls")
        .when(F.col("range_violations") > 0, "ranges")
        .when(F.col("dtype_violations") > 0, "dtypes")
        .otherwise("PASS")
    )
    return counters.crossJoin(dups).select(
        "rows",
        "duplicates",
        "null_violations",
        "range_violations",
        F.lit(dtype_bad).cast("long").alias("dtype_violations"),
        F.lit(missing_cols).cast("long").alias("missing_columns"),
        "partitions",
    ).withColumn("status", status)


def first_violation(contract: ScenarioContract = SCENARIO) -> Column:
    """Struct (column_name, violation) of a row's first failed check, or null."""
    expr = None
    for c in contract.columns:
        col = F.col(c)
        checks = [(col.isNull() if contract.families[c] == STRING else C.is_missing(col), "null")]
        if c in contract.bounds:
            checks.append((C.out_of_range(col, contract.bounds[c]), "range"))
        for cond, label in checks:
            val = F.struct(F.lit(c).alias("column_name"), F.lit(label).alias("violation"))
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def contract_violations(df: DataFrame, contract: ScenarioContract = SCENARIO) -> DataFrame:
    keep = [c for c in ["layout_id", "scenario_id", "file_id"] if c in df.columns]
    return (
        df.select(*keep, first_violation(contract).alias("v"))
        .where(F.col("v").isNotNull())
        .select(*keep, "v.column_name", "v.violation")
    )


def enforce_contract(df: DataFrame, contract: ScenarioContract = SCENARIO, mode: str = "strict"):
    """Split ``df`` into (passing rows, violations).

    In strict mode the violations are counted first and any violation raises,
    so nothing downstream is written. Lenient mode returns both parts for the
    caller to write and quarantine.
    """
    tagged = df.withColumn("_v", first_violation(contract))
    passing = tagged.where(F.col("_v").isNull()).drop("_v")
    violations = contract_violations(df, contract)
    if mode == "strict":
        n = violations.limit(1).count()
        if n:
            first = violations.first()
            raise ContractViolation(
                f"scenario contract violated, e.g. {first['column_name']}:{first['violation']} "
                f"at {first['layout_id']}/{first['scenario_id']}"
            )
    elif mode != "lenient":
        raise ValueError(f"mode must be 'strict' or 'lenient', not {mode!r}")
    return passing, violations
