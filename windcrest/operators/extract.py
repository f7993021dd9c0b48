"""Extraction: raw scenario rows to the flat scenario table.

The clean scenario table keeps raw rows that pass every raw-contract rule,
keeps exact repeats once, and drops any (layout, scenario) key that still has
two different valid versions. File boundaries never matter, so the same rows
spread differently over files give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.functions import columns as C
from windcrest.functions.contracts import RAW, SCENARIO, RawContract, ScenarioContract

VALUE_COLUMNS = [
    "wind_speed",
    "wind_direction",
    "turbulence_intensity",
    "turbine_power",
    "turbine_wind_speed",
    "yaw_angles",
]


def first_failed_rule(contract: RawContract = RAW) -> Column:
    """Name of the first raw rule a row fails, in field order; null for a valid row.

    Rules per scalar: ``null``, ``nan``, ``inf``, ``range``. Per array:
    ``null``, ``empty``, ``nan``, ``inf``, ``range``. The result reads
    ``<field>:<rule>``.
    """
    branches: list[tuple[Column, str]] = []
    for name, bound in contract.scalars.items():
        c = F.col(name)
        branches += [
            (c.isNull(), f"{name}:null"),
            (F.isnan(c), f"{name}:nan"),
            (C.is_inf(c), f"{name}:inf"),
            (~C.in_range(c, bound), f"{name}:range"),
        ]
    for name, bound in contract.arrays.items():
        a = F.col(name)
        branches += [
            (a.isNull(), f"{name}:null"),
            (F.array_size(a) == 0, f"{name}:empty"),
            (C.any_nan(a), f"{name}:nan"),
            (C.any_inf(a), f"{name}:inf"),
            (~C.all_finite_in_range(a, bound), f"{name}:range"),
        ]
    expr = None
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def is_valid_raw(contract: RawContract = RAW) -> Column:
    """True when the row passes every raw rule (null-safe)."""
    ok = F.lit(True)
    for name, bound in contract.scalars.items():
        ok = ok & C.finite_in_range(F.col(name), bound)
    for name, bound in contract.arrays.items():
        a = F.col(name)
        ok = ok & a.isNotNull() & (F.array_size(a) > 0) & F.coalesce(C.all_finite_in_range(a, bound), F.lit(False))
    return F.coalesce(ok, F.lit(False))


def present(contract: RawContract = RAW) -> Column:
    """Plain IS NOT NULL conjuncts of the raw fields.

    Kept apart from ``is_valid_raw`` so the Parquet scan receives them as
    pushed filters; the bounds stay in the full rule, since float statistics
    with NaN are not safe for skipping.
    """
    cond = None
    for name in contract.fields:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return cond


def projected(contract: ScenarioContract = SCENARIO) -> dict[str, Column]:
    """The scenario columns besides the ids, over raw rows.

    ``num_turbines`` is the element count of the target's source array and
    ``total_power`` its sum in double (both null for a null array; an empty
    array sums to 0).
    """
    return {
        **{c: F.col(c).cast("double") for c in contract.features if c != "num_turbines"},
        "num_turbines": C.element_count(F.col(contract.count_source)),
        contract.target: C.reduce_array(F.col(contract.target_source), contract.target_aggregation),
    }


def project(df: DataFrame, contract: ScenarioContract = SCENARIO) -> DataFrame:
    """Raw fields to scenario columns: ids, inputs as double, count and target. No row is filtered."""
    return df.select(
        *[F.col(c) for c in contract.identifiers],
        *[c.alias(n) for n, c in projected(contract).items()],
        *[F.col(c) for c in df.columns if c == "file_id"],
    )


def marked_versions(raw: DataFrame, values: dict[str, Column], contract: ScenarioContract = SCENARIO) -> DataFrame:
    """The valid raw rows as key, ``values`` and two 64-bit hashes of all raw values, which tell versions apart."""
    marks = {"_mark": F.xxhash64(*VALUE_COLUMNS), "_mark2": F.xxhash64(F.lit("second"), *VALUE_COLUMNS)}
    return raw.where(present()).where(is_valid_raw()).select(
        *contract.identifiers, *[c.alias(n) for n, c in (marks | values).items()])


def agreed_versions(versions: DataFrame, contract: ScenarioContract = SCENARIO) -> DataFrame:
    """One row per key whose rows of :func:`marked_versions` all agree: one partially aggregated shuffle on the key."""
    key = list(contract.identifiers)
    same = (F.min("_mark") == F.max("_mark")) & (F.min("_mark2") == F.max("_mark2"))
    names = [c for c in versions.columns if c not in (*key, "_mark", "_mark2")]
    per_key = versions.groupBy(*key).agg(same.alias("_same"), *[F.min(n).alias(n) for n in names])
    return per_key.where("_same").drop("_same")


def single_versions(raw: DataFrame, values: dict[str, Column], contract: ScenarioContract = SCENARIO) -> DataFrame:
    """One row per key whose valid raw rows all agree, with ``values`` of that version.

    No array crosses the shuffle unless one of ``values`` is an array.
    """
    return agreed_versions(marked_versions(raw, values, contract), contract)


def clean_scenarios(raw: DataFrame, contract: ScenarioContract = SCENARIO) -> DataFrame:
    """The clean scenario table (one row per kept key), in contract column order."""
    return single_versions(raw, projected(contract), contract).select(*contract.columns)


def rejected_rows(raw: DataFrame, contract: ScenarioContract = SCENARIO) -> DataFrame:
    """Raw rows that do not reach the clean table, with the rule they failed.

    Invalid rows carry their first failed raw rule; valid rows of a key with
    two different valid versions carry ``conflicting_versions``.
    """
    key = list(contract.identifiers)
    valid = raw.where(present()).where(is_valid_raw())
    mark = F.xxhash64(*VALUE_COLUMNS)
    conflicts = valid.groupBy(*key).agg((F.min(mark) != F.max(mark)).alias("_differ")).where("_differ").select(*key)
    invalid = raw.where(~is_valid_raw()).withColumn("rule", first_failed_rule())
    conflicting = valid.join(conflicts, key, "left_semi").withColumn("rule", F.lit("conflicting_versions"))
    return invalid.unionByName(conflicting)


def match_groups(groups: DataFrame, key: str = "group_name", pattern: str = RAW.group_pattern) -> DataFrame:
    """Group keys whose name matches ``pattern`` from its first character."""
    anchored = pattern if pattern.startswith("^") else "^" + pattern
    return groups.where(F.col(key).rlike(anchored))


def first_groups(groups: DataFrame, key: str = "group_name", n: int = 10) -> DataFrame:
    """The first ``n`` distinct group keys in binary string order (a top-k)."""
    return groups.select(key).distinct().orderBy(key).limit(n)


def development_subset(raw: DataFrame, groups: DataFrame, n: int = 10) -> DataFrame:
    """Clean scenarios of only the first ``n`` group keys, whatever their names.

    The chosen keys are at most ``n`` rows, so they are broadcast into a
    semi join; a key with no scenarios simply contributes nothing.
    """
    keys = first_groups(groups, "group_name", n).withColumnRenamed("group_name", "layout_id")
    subset = raw.join(F.broadcast(keys), "layout_id", "left_semi")
    return clean_scenarios(subset)


def preview(raw: DataFrame, k: int = 5) -> DataFrame:
    """First scenario (smallest scenario_id) of each layout, arrays cut to k elements.

    Distinct raw rows of that scenario are kept once each (a repeated row
    once, conflicting versions each once).
    """
    firsts = raw.groupBy("layout_id").agg(F.min("scenario_id").alias("scenario_id"))
    rows = raw.join(firsts, ["layout_id", "scenario_id"], "left_semi")
    cols = [
        "layout_id",
        "scenario_id",
        "wind_speed",
        "wind_direction",
        "turbulence_intensity",
        "turbine_power",
        "turbine_wind_speed",
        "yaw_angles",
    ]
    return rows.select(*cols).distinct().select(
        "layout_id",
        "scenario_id",
        "wind_speed",
        "wind_direction",
        "turbulence_intensity",
        *[F.slice(c, 1, k).alias(c) for c in ["turbine_power", "turbine_wind_speed", "yaw_angles"]],
        C.element_count(F.col("turbine_power")).alias("n_turbines"),
    )


def array_reductions(raw: DataFrame, fields: list[str] | None = None,
                     reductions: tuple[str, ...] = ("sum", "mean", "max", "min")) -> DataFrame:
    """One row per (raw row, array field): n and the requested reductions."""
    fields = fields or list(RAW.arrays)
    for how in reductions:
        if how not in C.REDUCTIONS:
            raise ValueError(f"unknown reduction {how!r}; expected one of {C.REDUCTIONS}")
    per_field = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    C.element_count(F.col(f)).alias("n"),
                    *[C.reduce_array(F.col(f), how).alias(how) for how in reductions],
                )
                for f in fields
            ]
        )
    )
    return raw.select("layout_id", "scenario_id", "file_id", per_field.alias("r")).select(
        "layout_id", "scenario_id", "file_id", "r.*"
    )
