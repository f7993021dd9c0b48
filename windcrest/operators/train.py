"""Training set assembly, candidate models and their evaluation.

Candidates are Spark ML pipelines over the nine float features in model order
(the ``VectorAssembler`` carries that order). Metrics are plain grouped
aggregates, so every split is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windcrest.functions.contracts import FEATURES, FeatureSpec
from windcrest.functions.features import model_feature_columns
from windcrest.operators.common import join_small
from windcrest.operators.ranks import cumulative

CANDIDATES = ("baseline", "linear", "random_forest", "gradient_boosting")
FOREST_PART = 50
PARTS_AT_ONCE = 2


# ----------------------------------------------------------------- data


def training_set(rows: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """Ids, split, the nine features as float in model order, and the kW label as float."""
    label = (F.col(spec.target).cast("double") / F.lit(spec.label_scale)).cast("float").alias(spec.label)
    return rows.select("layout_id", "scenario_id", "split", *model_feature_columns(spec), label)


def align_xy(x: DataFrame, y: DataFrame, keys: list[str], spec: FeatureSpec = FEATURES) -> DataFrame:
    """Pair features with labels by key; per split count mismatches, unpaired rows and NaN.

    A full outer join on the key (hash-partitioned on the whole key, so no
    layout-level skew).
    """
    fx = x.withColumn("_fx", F.lit(True))
    ly = y.withColumn("_ly", F.lit(True))
    j = fx.join(ly.withColumnRenamed("split", "_ysplit"), keys, "full_outer")
    split = F.coalesce(F.col("split"), F.col("_ysplit"))
    paired = F.col("_fx").isNotNull() & F.col("_ly").isNotNull()
    bad_feat = F.lit(False)
    for c in spec.model_order:
        bad_feat = bad_feat | F.col(c).isNull() | F.isnan(F.col(c))
    bad_label = F.col(spec.label).isNull() | F.isnan(F.col(spec.label))
    out = j.groupBy(split.alias("split")).agg(
        F.count_if(F.col("_fx").isNotNull()).cast("long").alias("feature_rows"),
        F.count_if(F.col("_ly").isNotNull()).cast("long").alias("label_rows"),
        F.count_if(paired).cast("long").alias("paired"),
        F.count_if(F.col("_fx").isNotNull() & F.col("_ly").isNull()).cast("long").alias("unpaired_features"),
        F.count_if(F.col("_ly").isNotNull() & F.col("_fx").isNull()).cast("long").alias("unpaired_labels"),
        F.count_if(paired & bad_feat).cast("long").alias("nan_features"),
        F.count_if(paired & bad_label).cast("long").alias("nan_labels"),
    )
    ok = (
        (F.col("feature_rows") == F.col("label_rows"))
        & (F.col("unpaired_features") == 0)
        & (F.col("unpaired_labels") == 0)
        & (F.col("nan_features") == 0)
        & (F.col("nan_labels") == 0)
    )
    return out.withColumn("ok", ok)


def dataset_summary(ts: DataFrame, n_features: int = len(FEATURES.model_order)) -> DataFrame:
    """Layouts, rows and feature count per split, plus a total row with a null split."""
    return ts.rollup("split").agg(
        F.count_distinct("layout_id").cast("long").alias("layouts"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    ).select("split", "layouts", "rows", F.lit(n_features).cast("int").alias("n_features"))


def by_wind_speed(train: DataFrame, partitions: int) -> DataFrame:
    """``train`` in ``partitions`` equally large parts, ordered by wind speed.

    Trees split by wind speed first. Where similar speeds lie together, the rows
    of a deep node share one or two parts, and the other parts have next to
    nothing to send for it. Ranks are exact, so every run gives the same parts.
    """
    keys = ["wind_speed", "layout_id", "scenario_id"]
    ranked = cumulative(train.withColumn("place", F.struct(*keys)).withColumn("rows", F.lit(1)), [], "place", ["rows"])
    part = F.floor((F.col("cum_rows") - 1) * partitions / F.col("total_rows")).cast("int")
    return ranked.repartitionById(partitions, part).sortWithinPartitions(*keys).select(*train.columns)


# ----------------------------------------------------------------- models


@dataclass(frozen=True)
class TrainParams:
    forest_trees: int = 200
    forest_depth: int = 10
    forest_min_instances: int = 2
    boost_rounds: int = 100
    boost_depth: int = 3
    boost_step: float = 0.1
    max_bins: int = 256
    seed: int = 42
    partitions: int = 8  # raise it with the cluster; it decides the forest's samples, so it never follows the row count


def _assembler(spec: FeatureSpec) -> VectorAssembler:
    return VectorAssembler(inputCols=spec.model_order, outputCol="features", handleInvalid="keep")


def _side_by_side(spark: SparkSession, fits: list[Callable], at_once: int) -> list:
    """The results of ``fits``, of which ``at_once`` run at a time.

    One fit has a task per partition of its rows and none while it picks its
    splits; the others take the cores that it leaves free.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPool(at_once) as pool:
        return pool.map(lambda fit: fit(), [inherit(fit) for fit in fits], chunksize=1)


def _fit_forest(data: DataFrame, params: TrainParams, spec: FeatureSpec) -> PipelineModel:
    """A random forest, fitted ``FOREST_PART`` trees at a time; it predicts the mean of all trees.

    While Spark fits a forest, it keeps with every row how often each tree drew
    it, and reads all of that again for every group of nodes. With few trees at
    a time, large training sets still stay in memory. ``PARTS_AT_ONCE`` such
    parts share the cores.
    """
    assembler = _assembler(spec)
    vectors = assembler.transform(data).select("features", spec.label)
    sizes = [min(FOREST_PART, params.forest_trees - first) for first in range(0, params.forest_trees, FOREST_PART)]
    names = [f"_part{i}" for i in range(len(sizes))] if len(sizes) > 1 else ["prediction"]
    forests = [
        RandomForestRegressor(
            featuresCol="features", labelCol=spec.label, predictionCol=name, numTrees=trees, maxDepth=params.forest_depth,
            minInstancesPerNode=params.forest_min_instances, featureSubsetStrategy="all", bootstrap=True,
            subsamplingRate=1.0, maxBins=params.max_bins, impurity="variance",
            seed=params.seed + 1000 * i,  # far apart, as Spark adds each partition's number
        )
        for i, (name, trees) in enumerate(zip(names, sizes))
    ]
    parts = _side_by_side(data.sparkSession, [partial(forest.fit, vectors) for forest in forests], PARTS_AT_ONCE)
    if len(parts) == 1:
        return PipelineModel(stages=[assembler, *parts])
    total = " + ".join(f"{trees} * {name}" for name, trees in zip(names, sizes))
    mean = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}), ({total}) / {params.forest_trees} AS prediction FROM __THIS__")
    return PipelineModel(stages=[assembler, *parts, mean])


def fit_candidate(name: str, train: DataFrame, params: TrainParams = TrainParams(),
                  spec: FeatureSpec = FEATURES) -> PipelineModel:
    """Fit one candidate on ``train``; the model maps feature rows to ``prediction``."""
    label = spec.label
    data = train.withColumn(label, F.col(label).cast("double"))
    mean = data.agg(F.avg(label)).first()[0]
    if name == "baseline":
        stage = SQLTransformer(statement=f"SELECT *, CAST({float(mean)!r} AS DOUBLE) AS prediction FROM __THIS__")
        return PipelineModel(stages=[stage])
    if name == "linear":
        est = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                               solver="normal", standardization=False, fitIntercept=True)
        return Pipeline(stages=[_assembler(spec), est]).fit(data)
    if name == "random_forest":
        return _fit_forest(data, params, spec)
    if name == "gradient_boosting":
        # Boost the residual from the mean label, so the ensemble starts at the mean.
        centred = data.withColumn("_centred", F.col(label) - F.lit(float(mean)))
        est = GBTRegressor(
            featuresCol="features", labelCol="_centred", predictionCol="_boost", maxIter=params.boost_rounds,
            maxDepth=params.boost_depth, stepSize=params.boost_step, lossType="squared", subsamplingRate=1.0,
            maxBins=params.max_bins, seed=params.seed,
        )
        fitted = Pipeline(stages=[_assembler(spec), est]).fit(centred)
        shift = SQLTransformer(
            statement=f"SELECT *, _boost + CAST({float(mean)!r} AS DOUBLE) AS prediction FROM __THIS__"
        )
        return PipelineModel(stages=[*fitted.stages, shift])
    raise ValueError(f"unknown model {name!r}; expected one of {CANDIDATES}")


def fit_candidates(train: DataFrame, params: TrainParams = TrainParams()) -> dict[str, PipelineModel]:
    """All candidates by name, fitted side by side on ``train``."""
    fits = [partial(fit_candidate, name, train, params) for name in CANDIDATES]
    return dict(zip(CANDIDATES, _side_by_side(train.sparkSession, fits, len(fits))))


def predict(model: PipelineModel, rows: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """ids, split, label (double) and the raw prediction (double) of every row.

    Rows of similar wind speed take similar ways through the trees. Scored one
    after the other, they find those nodes in the processor's cache.
    """
    keep = [c for c in ("layout_id", "scenario_id", "split") if c in rows.columns]
    out = model.transform(rows.sortWithinPartitions("wind_speed"))
    return out.select(*keep, F.col(spec.label).cast("double").alias("label"),
                      F.col("prediction").cast("double").alias("prediction"))


def importances(nodes: DataFrame, spec: FeatureSpec = FEATURES) -> DataFrame:
    """(rank, feature, importance) from the stored nodes of a forest.

    A feature's importance is the squared error that its splits take away,
    summed over all trees; the importances add up to 1. Equal ones keep the
    model's feature order.
    """
    split = nodes.select("nodeData.*").where("split.featureIndex >= 0").groupBy(F.col("split.featureIndex").alias("place")).agg(
        F.sum(F.col("gain") * F.col("impurityStats")[0]).alias("gain"))
    names = nodes.sparkSession.createDataFrame(list(enumerate(spec.model_order)), "place int, feature string")
    every = names.join(split, "place", "left").select("place", "feature", F.coalesce("gain", F.lit(0.0)).alias("gain"))
    order = F.row_number().over(Window.orderBy(F.desc("gain"), "place"))
    whole = F.sum("gain").over(Window.partitionBy())
    return every.select(order.alias("rank"), "feature", F.coalesce(F.try_divide("gain", whole), F.lit(0.0)).alias("importance"))


# ----------------------------------------------------------------- metrics


def _clip(p: Column) -> Column:
    return F.greatest(F.lit(0.0), p)


def regression_metrics(df: DataFrame, by: list[str] | None = None, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE, R2, residual mean and population std, and SMAPE on clipped predictions.

    For a constant label R2 is 1 when every residual is 0, else 0.
    """
    by = by or ["split"]
    y = F.col(label)
    p = _clip(F.col(prediction))
    r = y - p
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.max(F.abs(r)).alias("_maxr"),
        F.avg(r).alias("mean_residual"),
        F.stddev_pop(r).alias("std_residual"),
        (F.lit(100.0) * F.avg(F.lit(2.0) * F.abs(r) / (F.abs(y) + F.abs(p) + F.lit(1e-8)))).alias("smape"),
    )
    r2 = (
        F.when(F.col("_sst") == 0, F.when(F.col("_maxr") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    )
    return agg.select(*by, "rows", "rmse", "mae", r2.alias("r2"), "mean_residual", "std_residual", "smape")


def prediction_issues(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per split, on raw predictions: NaN and negative counts, and extreme errors beyond 3 std."""
    r = F.col(label) - F.col(prediction)
    spread = df.groupBy("split").agg(F.stddev_pop(r).alias("_s"))
    j = join_small(df, spread, ["split"])
    out = j.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.isnan(F.col(prediction))).cast("long").alias("nan_count"),
        F.count_if(F.col(prediction) < 0).cast("long").alias("negative_count"),
        F.count_if(F.abs(r) > F.lit(3.0) * F.col("_s")).cast("long").alias("extreme_count"),
    )
    return out.withColumn("extreme_flag", F.col("extreme_count") > F.lit(0.01) * F.col("rows"))


def overfit_gap(runs: DataFrame, threshold: float = 0.1) -> DataFrame:
    wide = runs.groupBy("model").pivot("split", ["train", "validation"]).agg(F.first("r2"))
    return wide.select(
        "model", F.col("train").alias("train_r2"), F.col("validation").alias("validation_r2"),
        (F.col("train") - F.col("validation")).alias("gap"),
    ).withColumn("overfit", F.col("gap") > F.lit(threshold))


def candidate_position(model: Column) -> Column:
    return F.array_position(F.array(*[F.lit(c) for c in CANDIDATES]), model)


def select_best(runs: DataFrame) -> DataFrame:
    """The highest non-NaN validation R2; ties go to the earlier candidate; no row if none."""
    val = runs.where((F.col("split") == "validation") & F.col("r2").isNotNull() & ~F.isnan("r2"))
    return (
        val.orderBy(F.desc("r2"), candidate_position(F.col("model")))
        .limit(1)
        .select("model", F.col("r2").alias("validation_r2"), F.col("smape").alias("validation_smape"))
    )


def promotion_gate(best: DataFrame, min_r2: float = 0.85, max_smape: float = 20.0) -> DataFrame:
    r2_ok = F.col("validation_r2") >= F.lit(min_r2)
    smape_ok = F.col("validation_smape") <= F.lit(max_smape)
    return best.select("model", "validation_r2", "validation_smape", r2_ok.alias("r2_ok"),
                       smape_ok.alias("smape_ok"), (r2_ok & smape_ok).alias("promoted"))


def clipped_kw(p: Column) -> Column:
    """Serving output: clipped at 0 (NaN as 0), rounded half-even to 2 decimals; null stays null."""
    return F.when(p.isNotNull(), F.bround(F.greatest(F.lit(0.0), F.nanvl(p, F.lit(0.0))), 2))


def weak_spots(scored: DataFrame) -> DataFrame:
    """Errors of clipped predictions per split by whole m/s of wind speed and by layout.

    ``scored`` has split, layout_id, wind_speed, label and prediction.
    ``smape_share`` is a bucket's part of its split's summed relative errors.
    """
    label, p = F.col("label"), _clip(F.col("prediction"))
    kinds = F.array(F.struct(F.lit("wind_speed").alias("dimension"), F.floor("wind_speed").cast("string").alias("bucket")),
                    F.struct(F.lit("layout").alias("dimension"), F.col("layout_id").alias("bucket")))
    rows = scored.select("split", "label", (label - p).alias("r"), (2 * F.abs(label - p) / (F.abs(label) + F.abs(p) + 1e-8)).alias("e"),
                         F.inline(kinds))
    buckets = rows.groupBy("split", "dimension", "bucket").agg(
        F.count("*").alias("rows"), F.avg("label").alias("mean_label"), F.avg("r").alias("bias"),
        F.sqrt(F.avg(F.col("r") * F.col("r"))).alias("rmse"), (100 * F.avg("e")).alias("smape"), F.sum("e").alias("total"))
    whole = F.sum("total").over(Window.partitionBy("split", "dimension"))
    return buckets.withColumn("smape_share", F.when(whole != 0, F.try_divide("total", whole))).drop("total")
