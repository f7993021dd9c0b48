"""Physics-informed model features, defined once for training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.functions.contracts import FEATURES, FeatureSpec


# Formulas in SQL, so that a stored model can carry those it was trained with.
FORMULAS = {
    "wind_direction_sin": "sin(radians(wind_direction))",
    "wind_direction_cos": "cos(radians(wind_direction))",
    "wind_speed_squared": "wind_speed * wind_speed",
    "wind_speed_cubed": "wind_speed * wind_speed * wind_speed",
    "wake_adjusted_wind": "wind_speed * (1 - turbulence_intensity)",
}

REQUIRED_INPUTS = ("wind_speed", "wind_direction", "turbulence_intensity")


def derived_columns(names: tuple[str, ...] | list[str] = FEATURES.derived) -> list[Column]:
    unknown = [n for n in names if n not in FORMULAS]
    if unknown:
        raise ValueError(f"unknown feature(s) {unknown}; known: {sorted(FORMULAS)}")
    return [F.expr(FORMULAS[n]).cast("double").alias(n) for n in names]


def add_features(df: DataFrame, names: tuple[str, ...] | list[str] = FEATURES.derived) -> DataFrame:
    """Append the requested derived features, in order, after checking inputs exist."""
    missing = [c for c in REQUIRED_INPUTS if c not in df.columns]
    if missing:
        raise ValueError(f"missing input column(s) for features: {missing}")
    cols = derived_columns(names)
    return df.select("*", *cols)


def model_feature_columns(spec: FeatureSpec = FEATURES) -> list[Column]:
    """The model's inputs in model order, each as float (the training precision).

    Derived features are computed in double from the raw inputs and only then
    cast, so training rows and scored requests go through the same arithmetic.
    """
    out = [F.col(n).cast("double").cast("float").alias(n) for n in spec.numerical]
    out += [c.cast("float").alias(n) for c, n in zip(derived_columns(spec.derived), spec.derived)]
    return out


def feature_statement(spec: FeatureSpec = FEATURES) -> str:
    """SQL that turns raw inputs into the model's inputs, as :func:`model_feature_columns` does; other columns stay."""
    formulas = {n: n for n in spec.numerical} | {n: FORMULAS[n] for n in spec.derived}
    columns = ", ".join(f"CAST(CAST({f} AS DOUBLE) AS FLOAT) AS {n}" for n, f in formulas.items())
    return f"SELECT * EXCEPT ({', '.join(spec.numerical)}), {columns} FROM __THIS__"
