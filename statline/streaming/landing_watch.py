"""Watch which request contexts have not delivered by the end of a business day.

Landed observation files are read as a stream. Each micro-batch brings its contexts' earliest landing into a
table partitioned by day, and moves the clock, which is the latest landing seen. Alerts follow from both: one is
raised for each context that is missing when its day ends, and withdrawn when the context lands after all.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.calendar import business_date
from statline.session import stored
from statline.sources.sinks import overwrite_fact_partitions
from statline.sources.tables import SCHEMAS, Tables, table_path
from statline.streaming.incremental import path_exists

CONTEXT = ["snapshot_date", "platform", "region", "queue", "tier"]
LANDINGS, ALERTS, CLOCK = "landings", "landing_alerts", "landing_clock"
ALERT_SCHEMA = "snapshot_date date, platform string, region string, queue int, tier string, event string"
CLOCK_SCHEMA = "latest timestamp, first_day date, last_day date"


class LandingWatch:
    """Landings per context, alerts and the clock, all stored under one folder."""

    def __init__(self, spark: SparkSession, root: str, dim_context: DataFrame, dim_scenario: DataFrame, zone: str):
        self.spark, self.root, self.zone = spark, root.rstrip("/"), zone
        # A product of short lists of values: which contexts every day should deliver.
        queues = spark.createDataFrame([(0,), (1,)], "queue int")
        self.contexts = stored(dim_context.select("platform", "tier").distinct().crossJoin(dim_scenario.select("region").distinct()).crossJoin(queues))

    def _stored(self, name: str, schema: str) -> DataFrame:
        path = table_path(self.root, name)
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def landings(self) -> DataFrame:
        return self._stored(LANDINGS, "platform string, region string, queue int, tier string, first_landed timestamp, snapshot_date date")

    def alerts(self) -> DataFrame:
        """Raised and withdrawn alerts, with the micro-batch that told of them as ``batch``."""
        return self._stored(ALERTS, f"{ALERT_SCHEMA}, batch int")

    def _clock(self, before: int | None = None) -> tuple[date | None, date | None, date | None]:
        """The business date of the latest landing, and the first and last day seen, in all micro-batches or those before one."""
        clock = self._stored(CLOCK, f"{CLOCK_SCHEMA}, batch int")
        clock = clock if before is None else clock.where(F.col("batch") < before)
        return tuple(clock.agg(business_date(F.max("latest"), self.zone), F.min("first_day"), F.max("last_day")).first())

    def _expected(self, first: date, last: date) -> DataFrame:
        """Every context on each day from the first to the last."""
        days = [(first + timedelta(days=i),) for i in range((last - first).days + 1)]
        return self.spark.createDataFrame(days, "snapshot_date date").crossJoin(self.contexts)

    def _missing(self, expected: DataFrame, landings: DataFrame, in_time: Column) -> DataFrame:
        """Expected contexts without a landing that counts."""
        a, b = expected.alias("a"), landings.where(in_time).alias("b")
        same = F.lit(True)
        for c in CONTEXT:
            same &= F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        return a.join(b, same, "left_anti").select(*CONTEXT)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch; a repeated one replaces what it wrote and changes nothing else."""
        fresh = stored(batch.groupBy(*CONTEXT).agg(F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("latest")))
        # One value per calendar day.
        days = [r[0] for r in fresh.select("snapshot_date").distinct().collect()]
        if not days:
            return
        touched = F.col("snapshot_date").isin(days)
        old = stored(self.landings())
        clock = fresh.agg(F.max("latest").alias("latest"), F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"))
        clock.write.mode("overwrite").parquet(f"{table_path(self.root, CLOCK)}/batch={batch_id}")
        merged = stored(old.where(touched).unionByName(fresh.drop("latest")).groupBy(*CONTEXT).agg(F.min("first_landed").alias("first_landed")))

        target = f"{table_path(self.root, ALERTS)}/batch={batch_id}"
        if not path_exists(self.spark, f"{target}/_SUCCESS"):
            self._new_alerts(old, merged.unionByName(old.where(~touched)), batch_id).write.mode("overwrite").parquet(target)
        # Landings come last: once they are stored, a repeated batch no longer shows what was missing before.
        overwrite_fact_partitions(merged, self.root, LANDINGS)

    def _new_alerts(self, old: DataFrame, landings: DataFrame, batch_id: int) -> DataFrame:
        """Alerts for days that ended since the last micro-batch, and withdrawals for contexts that have landed since."""
        (then, first_then, last_then), (now, first, last) = self._clock(batch_id), self._clock()
        ended = self._expected(first, min(last, now - timedelta(days=1))) if first < now else self._expected(first, first).limit(0)
        known = F.lit(False) if then is None else (F.col("snapshot_date") < F.lit(then)) & F.col("snapshot_date").between(F.lit(first_then), F.lit(last_then))
        on_time = business_date(F.col("first_landed"), self.zone) <= F.col("snapshot_date")
        raised = self._missing(ended.where(~known), landings, on_time)
        waiting = self.alerts().groupBy(*CONTEXT).agg(F.count("*").alias("events")).where("events = 1").select(*CONTEXT).unionByName(raised)
        still = self._missing(waiting, landings, F.lit(True))
        withdrawn = self._missing(waiting, still, F.lit(True))
        return raised.withColumn("event", F.lit("raised")).unionByName(withdrawn.withColumn("event", F.lit("withdrawn")))

    def status(self) -> DataFrame:
        """Every context of each day that has ended: when it landed first, and whether that was on time, late or never."""
        now, first, last = self._clock()
        if first is None or first >= now:
            return self.landings().limit(0).select(*CONTEXT, "first_landed", F.lit("").alias("status"))
        a, b = self._expected(first, min(last, now - timedelta(days=1))).alias("a"), self.landings().alias("b")
        same = F.lit(True)
        for c in CONTEXT:
            same &= F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        status = F.when(F.col("first_landed").isNull(), "missing").when(business_date(F.col("first_landed"), self.zone) <= F.col("a.snapshot_date"), "on_time").otherwise("late")
        return a.join(b, same, "left").select(*[F.col(f"a.{c}") for c in CONTEXT], "first_landed", status.alias("status"))

    def run(self, landing: str, checkpoint: str, files_per_batch: int = 64) -> None:
        """Process every landed file not yet in the checkpoint, then stop."""
        stream = self.spark.readStream.schema(SCHEMAS["raw_observations"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
        query = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def watch_landings(spark: SparkSession, root: str, landing: str, out: str, zone: str = "America/Merida", files_per_batch: int = 64) -> DataFrame:
    """Stream every landed file, then return the status of all contexts of ended days.

    ``out`` receives landings, alerts and the checkpoint, so running again with it goes on where the last run ended.
    """
    tables = Tables(spark, root)
    watch = LandingWatch(spark, out, tables.dim_context, tables.dim_scenario, zone)
    watch.run(landing, f"{out.rstrip('/')}/_checkpoint", files_per_batch)
    return watch.status()
