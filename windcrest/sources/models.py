"""A versioned model registry in a shared folder.

Every fitted model is saved under a new version and never overwritten, with
the formulas that turn raw inputs into its features. Its metadata (feature
order, data key) sits beside it as JSON. Each training run adds a record of its
models to ``runs/``: their scores, which one it selected and whether that one
passed the gate. Everything goes through Spark's own readers and writers, so
the registry works on any file system Spark can reach.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

META_SCHEMA = "version string, name string, feature_order array<string>, info string, saved_at timestamp_ntz"
RUN_SCHEMA = (
    "source string, finished_at timestamp_ntz, model string, version string, features array<string>, validation_r2 double, "
    "validation_smape double, selected boolean, promoted boolean"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self, name: str) -> str:
        return f"{name}-{_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def save(self, model: PipelineModel, name: str, feature_order: list[str], info: dict | None = None,
             formulas: str | None = None) -> str:
        """Store ``model`` under a new version; refuses to write over an existing one.

        ``formulas`` is the SQL statement that turns raw inputs into its features.
        """
        version = self.new_version(name)
        model.write().save(f"{self.root}/versions/{version}/model")
        if formulas:
            SQLTransformer(statement=formulas).write().save(f"{self.root}/versions/{version}/formulas")
        meta = [(version, name, list(feature_order), json.dumps(info or {}, sort_keys=True), _now())]
        self.spark.createDataFrame(meta, META_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/versions/{version}/meta"
        )
        return version

    def load(self, version: str) -> tuple[PipelineModel, dict]:
        model = PipelineModel.load(f"{self.root}/versions/{version}/model")
        row = self.spark.read.schema(META_SCHEMA).json(f"{self.root}/versions/{version}/meta").first()
        meta = {"version": row["version"], "name": row["name"], "feature_order": list(row["feature_order"]),
                "info": json.loads(row["info"])}
        return model, meta

    def tree_nodes(self, version: str) -> DataFrame:
        """Every node of a stored forest, with its split, gain and row count."""
        return self.spark.read.parquet(f"{self.root}/versions/{version}/model/stages/*/data")

    def load_scorer(self, version: str) -> PipelineModel:
        """The model behind its stored formulas: it takes raw inputs."""
        formulas = SQLTransformer.load(f"{self.root}/versions/{version}/formulas")
        return PipelineModel(stages=[formulas, *self.load(version)[0].stages])

    def record_run(self, source: str, models: list[dict]) -> None:
        """Note the models of a finished training run on the tables named by ``source``."""
        rows = self.spark.createDataFrame([{"source": source, "finished_at": _now()} | m for m in models], RUN_SCHEMA)
        rows.coalesce(1).write.mode("append").json(f"{self.root}/runs")

    def catalogue(self, source: str) -> DataFrame:
        """The models of all finished runs on ``source``, with ``serving`` true for the one that answers requests.

        That is the newest promoted one or, while none was ever promoted, the
        latest run's selected one. Records that can't be read are an error.
        """
        runs = self.spark.read.schema(RUN_SCHEMA).json(f"{self.root}/runs", mode="FAILFAST").where(F.col("source") == source)
        first = runs.where("selected").orderBy(F.desc("promoted"), F.desc("finished_at"), F.desc("version")).limit(1)
        serving = first.select("version", F.lit(True).alias("serving"))
        return runs.join(F.broadcast(serving), "version", "left").withColumn("serving", F.coalesce("serving", F.lit(False)))

    def serving_version(self, source: str) -> str | None:
        """The version that answers requests; None before any run has selected a model."""
        try:
            row = self.catalogue(source).where("serving").select("version").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row["version"] if row else None
