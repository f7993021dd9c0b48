"""Jobs that assemble the training set, fit and gate the models.

A training run fits the four candidates on the train split, scores every
split, saves each fitted model as a new registry version, writes the run
table, and promotes the winner only when it passes the gate. The run is
recorded under a key of its input files and parameters, so jobs that need
the promoted model (scoring, power curves) load it instead of refitting.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windcrest.functions.contracts import FEATURES
from windcrest.functions.features import feature_statement
from windcrest.functions.stats import equal_width_bin
from windcrest.operators import train as T
from windcrest.plans import checks as CK
from windcrest.plans import scenarios as S
from windcrest.sources.models import ModelRegistry
from windcrest.sources.storage import cut_lineage, file_facts, run_folder, stable_folder, table_path
from windcrest.sources.tables import read_table, write_partitioned, write_report

RUN_SCHEMA = (
    "model string, split string, rmse double, mae double, r2 double, mean_residual double, std_residual double, "
    "smape double, n_features int, n_train_rows bigint, is_best boolean, promoted boolean"
)
KEYS = ["layout_id", "scenario_id"]


class GateFailure(RuntimeError):
    """Raised by strict training when the selected model fails the promotion gate."""


def registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, stable_folder(spark, "model-registry"))


# ----------------------------------------------------------------- training set


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set of validated layouts, checkpointed once for the fits that reuse it."""
    return cut_lineage(T.training_set(CK.validated_rows(spark, data_dir)))


TRAINING_SET_CTE = f"""
{S.FEATURE_ROWS_CTE}, {CK.VERDICTS_CTE},
training AS (
    SELECT f.layout_id, f.scenario_id, f.split,
           {', '.join(f'f.{c}::DOUBLE::FLOAT AS {c}' for c in FEATURES.model_order)},
           (f.total_power::DOUBLE / 1000)::FLOAT AS label
    FROM features f JOIN verdicts v USING (split, layout_id) WHERE NOT v.failed
)"""

BUILD_TRAINING_SET_SQL = f"WITH {TRAINING_SET_CTE} SELECT * FROM training"


def write_training_set(ts: DataFrame, out: str) -> None:
    """Features and labels as two keyed tables per split, plus the summary report."""
    x = ts.select(*KEYS, "split", *FEATURES.model_order)
    y = ts.select(*KEYS, "split", FEATURES.label)
    write_partitioned(x, f"{out}/X", ["split"], cluster_by=KEYS)
    write_partitioned(y, f"{out}/y", ["split"], cluster_by=KEYS)
    write_report(T.dataset_summary(ts), f"{out}/summary")


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine float features and the kW label of every validated scenario, written per split.

    Unpaired rows and missing values in what was stored are an error.
    """
    ts = training_rows(spark, data_dir)
    out = run_folder(spark, "training-set")
    write_training_set(ts, out)
    x, y = read_table(spark, f"{out}/X"), read_table(spark, f"{out}/y")
    check_alignment(T.align_xy(x, y, KEYS))
    return x.join(y.drop("split"), KEYS).select(*ts.columns)


ALIGN_FEATURES_LABELS_SQL = f"""
WITH {TRAINING_SET_CTE}
SELECT split, count(*)::BIGINT AS feature_rows, count(*)::BIGINT AS label_rows, count(*)::BIGINT AS paired,
       0::BIGINT AS unpaired_features, 0::BIGINT AS unpaired_labels,
       count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL OR isnan({c})' for c in FEATURES.model_order)})::BIGINT
           AS nan_features,
       count(*) FILTER (WHERE label IS NULL OR isnan(label))::BIGINT AS nan_labels,
       count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL OR isnan({c})' for c in FEATURES.model_order)}
                        OR label IS NULL OR isnan(label)) = 0 AS ok
FROM training GROUP BY split
"""


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair stored features with stored labels by key and report per split.

    ``check_alignment`` is the strict form that stops training when a split
    is not ok.
    """
    ts = training_rows(spark, data_dir)
    out = run_folder(spark, "training-set")
    write_training_set(ts, out)
    return T.align_xy(read_table(spark, f"{out}/X"), read_table(spark, f"{out}/y"), KEYS)


def check_alignment(report: DataFrame) -> None:
    bad = report.where(~F.col("ok")).collect()
    if bad:
        raise CK.StageFailure("features and labels do not pair: " + ", ".join(r["split"] for r in bad))


DATASET_SUMMARY_SQL = f"""
WITH {TRAINING_SET_CTE}
SELECT split, count(DISTINCT layout_id)::BIGINT AS layouts, count(*)::BIGINT AS rows, 9 AS n_features
FROM training GROUP BY ROLLUP (split)
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts, rows and feature count per split of the training set, with a total row."""
    return T.dataset_summary(training_rows(spark, data_dir))


# ----------------------------------------------------------------- single models


def _fit_and_predict(spark, data_dir, name):
    ts = training_rows(spark, data_dir)
    model = T.fit_candidate(name, ts.where(F.col("split") == "train"))
    return T.predict(model, ts)


FIT_MEAN_BASELINE_SQL = f"""
WITH {TRAINING_SET_CTE}
SELECT layout_id, scenario_id, split, label::DOUBLE AS label,
       (SELECT avg(label::DOUBLE) FROM training WHERE split = 'train') AS prediction
FROM training
"""


def fit_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean train label for every scenario of every split."""
    return _fit_and_predict(spark, data_dir, "baseline")


def fit_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised least squares with intercept on the nine features, applied to every split."""
    return _fit_and_predict(spark, data_dir, "linear")


def _run_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Predictions of the training run's saved ``name`` model on every split.

    The training run fits each candidate once with the same parameters and saves
    it with its feature order, so these jobs load that version instead of
    fitting it again.
    """
    run = training_run(spark, data_dir)
    model, meta = registry(spark).load(run.versions[name])
    if meta["feature_order"] != FEATURES.model_order:
        raise CK.StageFailure(f"saved {name} model has feature order {meta['feature_order']}")
    return T.predict(model, training_rows(spark, data_dir))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (200 trees, depth 10, seed 42) fit on train, saved, predicting every split."""
    return _run_predictions(spark, data_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 3, step 0.1) from the mean label, saved, predicting every split."""
    return _run_predictions(spark, data_dir, "gradient_boosting")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R2, residual mean and spread and SMAPE per split of the linear model."""
    return T.regression_metrics(fit_linear_model(spark, data_dir))


def prediction_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN, negative and extreme raw predictions of the linear model per split."""
    return T.prediction_issues(fit_linear_model(spark, data_dir))


# ----------------------------------------------------------------- the training run


@dataclass
class TrainingRun:
    key: str
    runs_path: str
    versions: dict
    best: str | None
    promoted_version: str | None

    def run_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RUN_SCHEMA).json(self.runs_path)


def _run_key(spark: SparkSession, data_dir: str, params: T.TrainParams, gate: tuple[float, float]) -> str:
    """Names a run by its input files (with size and time, so that replaced data counts as new), parameters, gate and features."""
    files = file_facts(spark, table_path(data_dir, "turbine_scenarios"))
    text = json.dumps({"files": files, "params": asdict(params), "gate": gate,
                       "features": feature_statement()}, sort_keys=True)
    return hashlib.md5(text.encode()).hexdigest()


def _load_run(spark: SparkSession, key: str) -> TrainingRun | None:
    path = f"{stable_folder(spark, 'training-runs')}/{key}"
    try:
        row = spark.read.schema("record string").json(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if row is None:
        return None
    return TrainingRun(**json.loads(row["record"]))


def session_params(spark: SparkSession) -> T.TrainParams:
    """The usual parameters, with as many partitions as the session sets in ``spark.windcrest.trainingPartitions``."""
    usual = T.TrainParams()
    return replace(usual, partitions=int(spark.conf.get("spark.windcrest.trainingPartitions", str(usual.partitions))))


def training_run(spark: SparkSession, data_dir: str, params: T.TrainParams | None = None,
                 min_r2: float = 0.85, max_smape: float = 20.0) -> TrainingRun:
    """Fit, score, select and gate once per input and parameters; later calls reuse the run."""
    params = params or session_params(spark)
    key = _run_key(spark, data_dir, params, (min_r2, max_smape))
    found = _load_run(spark, key)
    if found is not None:
        return found
    reg = registry(spark)
    ts = training_rows(spark, data_dir)
    check_alignment(T.align_xy(ts.drop(FEATURES.label), ts.select(*KEYS, "split", FEATURES.label), KEYS))
    train = cut_lineage(ts.where(F.col("split") == "train"))
    n_train = train.count()
    # The forest draws its samples row by row in each partition: the same rows in the same places give the same forest.
    train = cut_lineage(T.by_wind_speed(train, params.partitions))
    metrics, versions = [], {}
    for name, model in T.fit_candidates(train, params).items():
        versions[name] = reg.save(model, name, FEATURES.model_order, {"data_key": key, "params": asdict(params)}, feature_statement())
        scored = T.predict(model, ts)
        metrics.append(T.regression_metrics(scored).withColumn("model", F.lit(name)))
    table = metrics[0]
    for m in metrics[1:]:
        table = table.unionByName(m)
    table = cut_lineage(table)
    best_row = T.select_best(table).first()
    best = best_row["model"] if best_row else None
    gate = T.promotion_gate(T.select_best(table), min_r2, max_smape).first() if best else None
    promoted = bool(gate and gate["promoted"])
    runs = table.select(
        "model", "split", "rmse", "mae", "r2", "mean_residual", "std_residual", "smape",
        F.lit(len(FEATURES.model_order)).cast("int").alias("n_features"),
        F.lit(n_train).cast("long").alias("n_train_rows"),
        (F.col("model") == F.lit(best)).alias("is_best"),
        ((F.col("model") == F.lit(best)) & F.lit(promoted)).alias("promoted"),
    )
    runs_path = f"{stable_folder(spark, 'training-runs')}/{key}-table"
    write_report(runs, runs_path, mode="overwrite")
    write_report(T.overfit_gap(runs), f"{runs_path}-overfit", mode="overwrite")
    promoted_version = versions[best] if promoted else None
    scores = {r["model"]: r for r in table.where("split = 'validation'").collect()}
    reg.record_run(table_path(data_dir, "turbine_scenarios"), [
        {"model": name, "version": version, "features": list(FEATURES.model_order), "validation_r2": scores[name]["r2"],
         "validation_smape": scores[name]["smape"], "selected": name == best, "promoted": name == best and promoted}
        for name, version in versions.items()])
    run = TrainingRun(key=key, runs_path=runs_path, versions=versions, best=best, promoted_version=promoted_version)
    record = spark.createDataFrame([(json.dumps(asdict(run)),)], "record string")
    record.coalesce(1).write.mode("overwrite").json(f"{stable_folder(spark, 'training-runs')}/{key}")
    return run


def train_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four regressors, score all splits, pick the best on validation and gate it."""
    return training_run(spark, data_dir).run_table(spark)


def train_strict(spark: SparkSession, data_dir: str) -> TrainingRun:
    """As ``training_run`` but raising when the winner fails the gate."""
    run = training_run(spark, data_dir)
    if run.promoted_version is None:
        raise GateFailure(f"model {run.best!r} failed the promotion gate; nothing promoted")
    return run


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train R2 minus validation R2 per model of the run, flagged above 0.1."""
    return T.overfit_gap(training_run(spark, data_dir).run_table(spark))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's best model by validation R2 (ties to the earlier candidate, never NaN)."""
    return T.select_best(training_run(spark, data_dir).run_table(spark))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the selected model passes validation R2 >= 0.85 and SMAPE <= 20."""
    return T.promotion_gate(select_best_model(spark, data_dir))


def serving_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """The model that answers requests, which takes their raw inputs, and its version.

    The newest promoted version; while none has ever passed the gate, the latest
    run's selected model, so that scoring can still run.
    """
    run = training_run(spark, data_dir)
    reg = registry(spark)
    version = reg.serving_version(table_path(data_dir, "turbine_scenarios"))
    if version is None:
        raise GateFailure(f"run {run.key} selected no model; nothing can serve")
    return reg.load_scorer(version), version


def list_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model ever trained on these tables, with its scores and gate result, and the one that serves."""
    training_run(spark, data_dir)
    return registry(spark).catalogue(table_path(data_dir, "turbine_scenarios")).select(
        "model", "version", "features", "validation_r2", "validation_smape", "selected", "promoted", "serving")


def selected_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    run = training_run(spark, data_dir)
    version = run.versions[run.best]
    model, _ = registry(spark).load(version)
    return model, version


def feature_importance(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top five features of the run's random forest by the squared error that their splits take away."""
    run = training_run(spark, data_dir)
    return T.importances(registry(spark).tree_nodes(run.versions["random_forest"])).where(F.col("rank") <= k)


def residual_analysis(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50-bin residual histogram of the selected model on the test split."""
    model, _ = selected_model(spark, data_dir)
    ts = training_rows(spark, data_dir).where(F.col("split") == "test")
    scored = T.predict(model, ts).withColumn("p", F.greatest(F.lit(0.0), F.col("prediction")))
    scored = scored.withColumn("r", F.col("label") - F.col("p"))
    return residual_bins(scored, bins)


def find_model_weak_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does the selected model err most, by wind speed and by layout?"""
    model, _ = selected_model(spark, data_dir)
    rows = training_rows(spark, data_dir)
    speeds = S.clean(spark, data_dir).select(*KEYS, "wind_speed")
    return T.weak_spots(T.predict(model, rows).join(speeds, KEYS))


def residual_bins(scored: DataFrame, bins: int = 50) -> DataFrame:
    bounds = scored.agg(F.min("r").alias("_a"), F.max("r").alias("_b"))
    j = scored.crossJoin(F.broadcast(bounds))
    width = (F.col("_b") - F.col("_a")) / F.lit(float(bins))
    return j.withColumn("bin", equal_width_bin(F.col("r"), F.col("_a"), F.col("_b"), bins)).groupBy("bin").agg(
        F.first("_a").alias("_a"), F.first("_b").alias("_b"), F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg("label").alias("mean_label"), F.avg("p").alias("mean_prediction"),
    ).select(
        "bin", (F.col("_a") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(F.col("_a") + F.col("bin") * width).alias("upper"),
        "rows", "mean_label", "mean_prediction",
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the selected model as a new version, reload it and compare predictions bit for bit.

    The copy goes to a registry of its own, so that the list of trained models stays as it is.
    """
    model, version = selected_model(spark, data_dir)
    _, meta = registry(spark).load(version)
    copies = ModelRegistry(spark, run_folder(spark, "model-copies"))
    copy_version = copies.save(model, meta["name"], meta["feature_order"], {"copy_of": version})
    reloaded, found = copies.load(copy_version)
    if (found["version"], found["feature_order"]) != (copy_version, FEATURES.model_order):
        raise CK.StageFailure(f"the reloaded model reports version {found['version']} and features {found['feature_order']}")
    ts = training_rows(spark, data_dir)
    a = T.predict(model, ts).select(*KEYS, "prediction")
    b = T.predict(reloaded, ts).select(*KEYS, F.col("prediction").alias("reloaded_prediction"))
    return a.join(b, KEYS).withColumn(
        "same", F.coalesce(F.col("prediction") == F.col("reloaded_prediction"), F.lit(False))
    )
