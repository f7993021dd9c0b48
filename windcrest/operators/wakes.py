"""How turbines of a farm take wind from each other, and what steering the wakes gains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windcrest.functions import columns as C
from windcrest.operators.extract import single_versions


def sector(direction: Column) -> Column:
    """One of twelve 30-degree sectors; sector 0 is centred on north."""
    return (F.floor((direction.cast("double") + 15) / 30) % 12).cast("int")


def wake_losses(raw: DataFrame) -> DataFrame:
    """Per layout, wind sector and turbine: its wind speed relative to the free stream, and its power to the best turbine's.

    Each clean scenario with wind counts once. ``power_ratio`` is null where no
    turbine gave power.
    """
    scenarios = single_versions(raw, {
        "speed": F.col("wind_speed").cast("double"), "sector": sector(F.col("wind_direction")),
        "powers": F.col("turbine_power"), "speeds": F.col("turbine_wind_speed")}).where("speed > 0")
    both = F.least(F.size("powers"), F.size("speeds"))
    turbines = scenarios.select("layout_id", "sector", "speed", F.array_max("powers").cast("double").alias("best"), F.posexplode(
        F.arrays_zip(F.slice("powers", 1, both).alias("power"), F.slice("speeds", 1, both).alias("wind"))).alias("turbine", "at"))
    power, best = F.sum(F.col("at.power").cast("double")), F.sum("best")
    return turbines.groupBy("layout_id", "sector", "turbine").agg(
        F.count("*").alias("scenarios"), F.avg(F.col("at.wind").cast("double") / F.col("speed")).alias("speed_ratio"),
        F.when(best != 0, F.try_divide(power, best)).alias("power_ratio"))


def steering_gain(raw: DataFrame) -> DataFrame:
    """Farm output of scenarios with yawed turbines against those without, under like wind.

    Like wind is the same layout, whole m/s and sector; only such cells with
    both kinds count. One row per layout, and one with a null layout over all.
    """
    scenarios = single_versions(raw, {
        "speed": F.floor(F.col("wind_speed").cast("double")), "sector": sector(F.col("wind_direction")),
        "steered": F.exists("yaw_angles", lambda a: a != 0), "power": C.reduce_array(F.col("turbine_power"), "sum")})
    cells = scenarios.groupBy("layout_id", "speed", "sector").agg(
        F.count_if("steered").alias("steered"), F.count_if(~F.col("steered")).alias("unsteered"),
        F.sum(F.when(F.col("steered"), F.col("power"))).alias("power"), F.avg(F.when(~F.col("steered"), F.col("power"))).alias("usual"))
    totals = cells.where("steered > 0 AND unsteered > 0").rollup("layout_id").agg(
        F.count("*").alias("cells"), F.sum("steered").alias("steered"), F.sum("unsteered").alias("unsteered"),
        (F.sum("power") / F.sum("steered")).alias("steered_power"),
        (F.sum(F.col("usual") * F.col("steered")) / F.sum("steered")).alias("unsteered_power"))
    gain = F.when(F.col("unsteered_power") != 0, 100 * F.try_divide(F.col("steered_power") - F.col("unsteered_power"), F.col("unsteered_power")))
    return totals.where("cells > 0").withColumn("gain_pct", gain)
