"""Declared contracts for raw scenarios, the scenario table, features and requests.

Every bound is inclusive. A ``None`` bound means "no bound on that side".
The contracts are plain frozen dataclasses so callers can pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Bound:
    """An inclusive numeric range; either side may be open."""

    min: float | None = None
    max: float | None = None


@dataclass(frozen=True)
class RawContract:
    """Raw per-scenario fields: three scalars and three per-turbine arrays."""

    key: tuple[str, ...] = ("layout_id", "scenario_id")
    scalars: dict[str, Bound] = field(
        default_factory=lambda: {
            "wind_speed": Bound(0.0, 50.0),
            "wind_direction": Bound(0.0, 360.0),
            "turbulence_intensity": Bound(0.0, 1.0),
        }
    )
    arrays: dict[str, Bound] = field(
        default_factory=lambda: {
            "turbine_power": Bound(0.0, None),
            "turbine_wind_speed": Bound(0.0, 50.0),
            "yaw_angles": Bound(-180.0, 180.0),
        }
    )
    group_pattern: str = "^Layout"
    min_layouts: int = 1
    min_total_mib: float = 1000.0

    @property
    def fields(self) -> list[str]:
        return list(self.scalars) + list(self.arrays)

    def expected_type(self, name: str) -> DataType:
        return FloatType() if name in self.scalars else ArrayType(FloatType())


# Type families of the scenario table: text, floating point or integer.
STRING, FLOATING, INTEGER = "string", "floating", "integer"


@dataclass(frozen=True)
class ScenarioContract:
    """The flat scenario table written by extraction."""

    identifiers: tuple[str, ...] = ("layout_id", "scenario_id")
    features: tuple[str, ...] = (
        "wind_speed",
        "wind_direction",
        "turbulence_intensity",
        "num_turbines",
    )
    target: str = "total_power"
    families: dict[str, str] = field(
        default_factory=lambda: {
            "layout_id": STRING,
            "scenario_id": STRING,
            "wind_speed": FLOATING,
            "wind_direction": FLOATING,
            "turbulence_intensity": FLOATING,
            "num_turbines": INTEGER,
            "total_power": FLOATING,
        }
    )
    bounds: dict[str, Bound] = field(
        default_factory=lambda: {
            "wind_speed": Bound(0.0, 50.0),
            "wind_direction": Bound(0.0, 360.0),
            "turbulence_intensity": Bound(0.0, 1.0),
            "total_power": Bound(0.0, None),
        }
    )
    # Raw source of each derived column and how the target reduces its array.
    count_source: str = "turbine_power"
    target_source: str = "turbine_power"
    target_aggregation: str = "sum"

    @property
    def columns(self) -> list[str]:
        return list(self.identifiers) + list(self.features) + [self.target]

    @property
    def primary_key(self) -> list[str]:
        return list(self.identifiers)

    @property
    def numeric(self) -> list[str]:
        return list(self.features) + [self.target]

    def schema(self) -> StructType:
        types = {STRING: StringType(), FLOATING: DoubleType(), INTEGER: IntegerType()}
        return StructType([StructField(c, types[self.families[c]]) for c in self.columns])


@dataclass(frozen=True)
class FeatureSpec:
    """Model inputs: raw numerical features, then derived ones, in model order."""

    numerical: tuple[str, ...] = (
        "wind_speed",
        "wind_direction",
        "turbulence_intensity",
        "num_turbines",
    )
    derived: tuple[str, ...] = (
        "wind_direction_sin",
        "wind_direction_cos",
        "wind_speed_squared",
        "wind_speed_cubed",
        "wake_adjusted_wind",
    )
    target: str = "total_power"
    label: str = "label"
    # Watts to kilowatts.
    label_scale: float = 1000.0

    @property
    def model_order(self) -> list[str]:
        return list(self.numerical) + list(self.derived)


@dataclass(frozen=True)
class RequestContract:
    """What the scoring service accepts for one record."""

    fields: tuple[str, ...] = (
        "wind_speed",
        "wind_direction",
        "turbulence_intensity",
        "num_turbines",
    )
    bounds: dict[str, Bound] = field(
        default_factory=lambda: {
            "wind_speed": Bound(0.0, None),
            "wind_direction": Bound(0.0, 360.0),
            "turbulence_intensity": Bound(0.0, 1.0),
            "num_turbines": Bound(1.0, None),
        }
    )
    integer_fields: tuple[str, ...] = ("num_turbines",)
    max_batch: int | None = 500


RAW = RawContract()
SCENARIO = ScenarioContract()
FEATURES = FeatureSpec()
REQUEST = RequestContract()

SPLITS = ("train", "validation", "test")
