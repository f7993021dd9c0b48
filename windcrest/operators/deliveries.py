"""Upkeep of the clean scenario table as raw files arrive, with work that follows the new rows.

The table lives in a folder that only grows. Each load adds a sub-folder
``load=<id>`` to:

* ``table``      -- scenarios that the load added, by layout;
* ``withdrawn``  -- keys that have two different valid versions since this load;
* ``files``      -- the files it read;
* ``quarantine`` -- raw rows it rejected, with the rule they failed;
* ``ledger``     -- what each delivery added and withdrew, written last.

A load counts once its ledger is there. One that broke off left no ledger, so
its other folders are never read, and the next load reads the same files again.
Only one load may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windcrest.functions.contracts import SCENARIO
from windcrest.operators import extract as X
from windcrest.operators.common import join_small
from windcrest.operators.ranks import cumulative
from windcrest.sources.storage import materialize
from windcrest.sources.tables import write_partitioned

KEY = list(SCENARIO.identifiers)
LEDGER = "delivery int, file_id bigint, raw_rows bigint, added bigint, withdrawn bigint, table_rows bigint"
FILES = "file_id bigint, delivery int"
WITHDRAWN = "layout_id string, scenario_id string, delivery int"


class ScenarioStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _stored(self, part: str, schema: str) -> DataFrame:
        """Rows of all finished loads; empty before the first one."""
        try:
            rows = self.spark.read.schema(f"{schema}, load string").parquet(f"{self.root}/{part}")
            loads = self.spark.read.schema(f"{LEDGER}, load string").parquet(f"{self.root}/ledger").select("load").distinct()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        return rows.where(F.col("load").isin([r["load"] for r in loads.collect()])).drop("load")

    def ledger(self) -> DataFrame:
        """One row per delivery so far."""
        return self._stored("ledger", LEDGER)

    def versions(self) -> DataFrame:
        """Scenarios ever added, with the marks of their raw values and the delivery that brought them."""
        columns = {c: "double" for c in SCENARIO.columns} | {c: "string" for c in KEY} | {"num_turbines": "int"}
        return self._stored("table", ", ".join(f"{c} {t}" for c, t in columns.items()) + ", _mark bigint, _mark2 bigint, delivery int")

    def table(self) -> DataFrame:
        """The clean scenario table after the last delivery."""
        return self.versions().join(self._stored("withdrawn", WITHDRAWN), KEY, "left_anti").select(*SCENARIO.columns)

    def load(self, files: DataFrame, raw: DataFrame) -> DataFrame:
        """Bring the table up to date with all files not loaded yet, and return the ledger.

        ``files`` lists file_id and modified_at; each file is a delivery, the
        earliest first. Rows of ``raw`` whose file isn't listed come last, as one
        delivery without file_id. A file is read once: rows that it gets later
        don't count. Without new files nothing is written.
        """
        known, before = self._stored("files", FILES), self.ledger()
        last = before.agg(F.coalesce(F.max("delivery"), F.lit(0)), F.coalesce(F.max_by("table_rows", "delivery"), F.lit(0))).first()
        listed = files.join(known, "file_id", "left_anti").select("file_id", F.struct(F.lit(0).alias("late"), "modified_at", "file_id").alias("order"))
        read = raw.select("file_id").distinct().join(files, "file_id", "left_anti").join(known, "file_id", "left_anti")
        no_time = F.lit(None).cast(files.schema["modified_at"].dataType)
        unlisted = read.select("file_id", F.struct(F.lit(1).alias("late"), no_time.alias("modified_at"), F.lit(None).cast("bigint").alias("file_id")))
        new = materialize(listed.union(unlisted), self.spark, "new-files")
        if new.isEmpty():
            return before
        turns = cumulative(new.groupBy(F.lit(0).alias("all"), "order").agg(F.lit(1).alias("n")), ["all"], "order", ["n"])
        new = materialize(new.join(turns, "order").select("file_id", "order", (F.col("cum_n") + last[0]).cast("int").alias("delivery")), self.spark, "deliveries")
        rows = materialize(join_small(raw, new.select("file_id", "delivery"), ["file_id"]), self.spark, "delivered")
        found = materialize(self._settled(rows), self.spark, "settled")

        load = uuid.uuid4().hex
        added = found.where("first > 0 AND second IS NULL").withColumnRenamed("first", "delivery")
        write_partitioned(added.drop("second"), f"{self.root}/table/load={load}", ["layout_id"], cluster_by=["scenario_id"])
        conflicts = found.where("second IS NOT NULL").select(*KEY, F.col("second").alias("delivery"))
        conflicts.write.parquet(f"{self.root}/withdrawn/load={load}")
        new.select("file_id", "delivery").write.parquet(f"{self.root}/files/load={load}")
        gone = self.spark.read.schema(WITHDRAWN).parquet(f"{self.root}/withdrawn/load={load}").union(self._stored("withdrawn", WITHDRAWN))
        invalid = rows.where(~X.is_valid_raw()).withColumn("rule", X.first_failed_rule())
        clashing = rows.where(X.is_valid_raw()).join(gone, KEY, "left_semi").withColumn("rule", F.lit("conflicting_versions"))
        invalid.unionByName(clashing).write.parquet(f"{self.root}/quarantine/load={load}")
        self._counted(new, rows, found, last[1]).write.parquet(f"{self.root}/ledger/load={load}")
        return self.ledger()

    def _settled(self, rows: DataFrame) -> DataFrame:
        """New keys and keys that the new rows withdraw: the first version's values, and when it (``first``) and another one (``second``) came.

        ``first`` is 0 for keys already in the table, and null where both came
        at once, so that the key never got into the table.
        """
        values = X.projected() | {"delivery": F.col("delivery")}
        new = X.marked_versions(rows, values).groupBy(*KEY, "_mark", "_mark2").agg(*[F.min(v).alias(v) for v in values])
        new = materialize(new.join(self._stored("withdrawn", WITHDRAWN), KEY, "left_anti"), self.spark, "new-versions")
        old = self.versions().join(new.select(*KEY), KEY, "left_semi").withColumn("delivery", F.lit(0))
        # The two earliest versions of a key decide. Spark keeps no more of them before the shuffle already.
        order = F.row_number().over(Window.partitionBy(*KEY).orderBy("delivery", "_mark", "_mark2"))
        every = new.unionByName(old).groupBy(*KEY, "_mark", "_mark2").agg(*[F.min(v).alias(v) for v in values])
        two = every.withColumn("place", order).where("place <= 2")
        one = F.col("place") == 1
        per_key = two.groupBy(*KEY).agg(
            *[F.max(F.when(one, F.col(v))).alias(v) for v in (*values, "_mark", "_mark2")],
            F.max(F.when(~one, F.col("delivery"))).alias("second"))
        first = F.when(F.col("second").isNull() | (F.col("second") > F.col("delivery")), F.col("delivery"))
        return per_key.withColumn("first", first).drop("delivery").where("first IS NULL OR first > 0 OR second IS NOT NULL")

    def _counted(self, new: DataFrame, rows: DataFrame, found: DataFrame, table_rows: int) -> DataFrame:
        listed = new.groupBy("delivery").agg(F.max("order.file_id").alias("file_id"))
        brought = rows.groupBy("delivery").agg(F.count("*").alias("raw_rows"))
        added = found.where("first > 0").groupBy(F.col("first").alias("delivery")).agg(F.count("*").alias("added"))
        withdrawn = found.where("first IS NOT NULL AND second IS NOT NULL").groupBy(F.col("second").alias("delivery")).agg(F.count("*").alias("withdrawn"))
        each = listed.join(brought, "delivery", "left").join(added, "delivery", "left").join(withdrawn, "delivery", "left").na.fill(
            0, ["raw_rows", "added", "withdrawn"]).withColumn("all", F.lit(0)).withColumn("change", F.col("added") - F.col("withdrawn"))
        total = (F.col("cum_change") + table_rows).alias("table_rows")
        return cumulative(each, ["all"], "delivery", ["change"]).select("delivery", "file_id", "raw_rows", "added", "withdrawn", total)
