"""A managed warehouse folder: whole-table replacement and a date-partitioned fact.

Whole tables (dimensions, reports) are replaced by writing a complete new
copy to a staging folder and then moving it into place; the previous copy is
moved to ``_history`` rather than deleted. A stop at any point leaves either
the old or the new table readable, and ``recover`` finishes an interrupted
swap. Fact rows are written with dynamic partition overwrite, which commits
each date folder only when its files are complete, so a date either has all
of a load's rows or none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.sources.sinks import overwrite_fact_partitions
from statline.sources.tables import SCHEMAS, FACT_PARTITION, read_table, table_path

DIMENSIONS = ["dim_hero", "dim_context", "dim_scenario", "dim_time"]
REFERENCE = ["roster", "hero_baselines", "rate_adjustments"]


FACTS = ["fact_rates", "fact_combat"]


class Store:
    """Read and replace tables under one warehouse root.

    With ``base``, a folder of exported tables, whatever the store doesn't have
    yet is read there in place: whole tables, and of facts the days that were
    not written here. ``base`` is never changed.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._Path(self.path(name)))

    def read(self, name: str) -> DataFrame:
        if self.base is None:
            return read_table(self.spark, self.root, name)
        if name not in FACTS:
            return read_table(self.spark, self.root if self.exists(name) else self.base, name)
        rest = dated_fact(self.spark, self.base, name)
        if not self.exists(name):
            return rest
        # One folder per day written here.
        folders = [s.getPath().getName() for s in self._fs.listStatus(self._Path(self.path(name)))]
        days = [f.split("=", 1)[1] for f in folders if "=" in f]
        day = F.coalesce(F.col(FACT_PARTITION).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        return rest.where(~day.isin(days)).unionByName(read_table(self.spark, self.root, name))

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the whole new table ``name`` and return it as stored."""
        tag = uuid.uuid4().hex[:12]
        staging = f"{self.root}/_staging/{name}-{tag}"
        df.write.mode("overwrite").parquet(staging)
        target = self._Path(self.path(name))
        if self._fs.exists(target):
            history = self._Path(f"{self.root}/_history/{name}-{tag}")
            self._fs.mkdirs(history.getParent())
            self._fs.rename(target, history)
        self._fs.rename(self._Path(staging), target)
        schema = SCHEMAS.get(name, df.schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def recover(self) -> None:
        """Move in the newest complete staged copy of any table whose folder is missing."""
        staging = self._Path(f"{self.root}/_staging")
        if not self._fs.exists(staging):
            return
        latest: dict[str, tuple[int, object]] = {}
        for status in self._fs.listStatus(staging):
            p = status.getPath()
            name = p.getName().rsplit("-", 1)[0]
            if self._fs.exists(self._Path(p, "_SUCCESS")):
                t = status.getModificationTime()
                if name not in latest or t > latest[name][0]:
                    latest[name] = (t, p)
        for name, (_, p) in latest.items():
            target = self._Path(self.path(name))
            if not self._fs.exists(target):
                self._fs.rename(p, target)

    def write_fact_days(self, rows: DataFrame, name: str = "fact_rates") -> None:
        """Replace the date partitions present in ``rows`` (which carry ``snapshot_date``)."""
        overwrite_fact_partitions(rows, self.root, name)


def dated_fact(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An exported fact with ``snapshot_date`` through its time id; null for rows without a calendar entry."""
    fact = read_table(spark, root, name)
    if FACT_PARTITION in fact.columns:
        return fact
    days = read_table(spark, root, "dim_time").select("time_id", FACT_PARTITION)
    return fact.join(days, "time_id", "left").select(*fact.columns, FACT_PARTITION)


def import_star_schema(spark: SparkSession, source: str, target: str,
                       facts=("fact_rates",)) -> Store:
    """Bring an exported star schema under management at ``target``.

    Dimensions and reference lists are copied as they are; each fact gains
    ``snapshot_date`` (through its time id; orphans go to the null-date
    partition) and is partitioned by it.
    """
    store = Store(spark, target)
    for name in DIMENSIONS + REFERENCE:
        store.replace(read_table(spark, source, name), name)
    for name in facts:
        store.write_fact_days(dated_fact(spark, source, name), name)
    return store
