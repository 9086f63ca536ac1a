"""The history of records that a source keeps sending in changed versions.

Each version replaces the one before it. A history row is the longest period in which a record
existed with the same values. Periods that have ended never change again, so a later sync reads
only the open periods and the new versions, and adds what has ended since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import new_shared_path


def _compared(values: list[str]):
    return F.struct("present", *(F.when(F.col("present"), F.col(value)).alias(value) for value in values))


def advance(state: DataFrame, versions: DataFrame, values: list[str]) -> DataFrame:
    """Periods of every record touched or still open, given its open state and new versions.

    ``versions`` has ``id``, ``at``, ``present`` (false: deleted at the source) and ``values``;
    rows equal in ``id`` and ``at`` are copies. ``state`` has the same columns and ``seen_at``,
    the record's last version; versions that are no later were counted before. Returns
    ``id``, ``present``, ``values``, ``valid_from``, ``valid_to`` (null while open) and ``seen_at``.
    """
    known = state.select("id", F.col("seen_at").alias("_known"))
    new = versions.dropDuplicates(["id", "at"]).join(known, "id", "left").where(
        F.col("_known").isNull() | (F.col("at") > F.col("_known"))).drop("_known").withColumn("seen_at", F.col("at"))
    in_order = Window.partitionBy("id").orderBy("at")
    rows = state.unionByName(new).withColumn("_now", _compared(values))
    changes = rows.withColumn("_before", F.lag("_now").over(in_order)).withColumn(
        "seen_at", F.max("seen_at").over(Window.partitionBy("id"))).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return changes.withColumn("valid_to", F.lead("at").over(in_order)).select(
        "id", "present", *values, F.col("at").alias("valid_from"), "valid_to", "seen_at")


class HistoryStore:
    """A history kept in a folder: ended periods, added to by each sync, and the state after it."""

    def __init__(self, spark, folder: str, values: dict[str, str]):
        self.spark, self.folder, self.values = spark, folder.rstrip("/"), values
        columns = ", ".join(f"{name} {kind}" for name, kind in values.items())
        self.state_schema = f"id long, at timestamp, present boolean, {columns}, seen_at timestamp"
        self.period_schema = f"id long, {columns}, valid_from timestamp, valid_to timestamp"

    def _syncs(self) -> list[int]:
        """The numbers of finished syncs; one small row each."""
        try:
            return sorted(row.sync for row in self.spark.read.schema("id long, sync int").parquet(
                f"{self.folder}/finished").select("sync").distinct().collect())
        except AnalysisException:
            return []

    def _paths(self, kind: str, syncs: list[int]) -> list[str]:
        finished = self.spark.read.schema("id long, sync int, run string").parquet(f"{self.folder}/finished")
        runs = {row.sync: row.run for row in finished.groupBy("sync").agg(F.min("run").alias("run")).collect()}
        return [f"{self.folder}/{kind}/sync={sync}/run={runs[sync]}" for sync in syncs]

    def _state(self) -> DataFrame:
        syncs = self._syncs()
        if not syncs:
            return self.spark.createDataFrame([], self.state_schema)
        return self.spark.read.schema(self.state_schema).parquet(*self._paths("state", syncs[-1:]))

    def sync(self, versions: DataFrame) -> None:
        """Add the versions of one sync. They must be later than those that came before, per record."""
        number, run = len(self._syncs()), new_shared_path(self.spark, "sync").rsplit("-", 1)[1]
        values = list(self.values)
        work = new_shared_path(self.spark, "periods")
        advance(self._state(), versions, values).write.parquet(work)
        periods = self.spark.read.parquet(work)
        periods.where(F.col("valid_to").isNotNull() & F.col("present")).select(
            "id", *values, "valid_from", "valid_to").write.parquet(f"{self.folder}/ended/sync={number}/run={run}")
        periods.where(F.col("valid_to").isNull()).select(
            "id", F.col("valid_from").alias("at"), "present", *values, "seen_at").write.parquet(
            f"{self.folder}/state/sync={number}/run={run}")
        self.spark.range(1).write.parquet(f"{self.folder}/finished/sync={number}/run={run}")

    def current(self) -> DataFrame:
        """Records that exist now, with their typed values."""
        return self._state().where("present").select("id", *self.values, F.col("at").alias("valid_from"))

    def history(self) -> DataFrame:
        """All periods; the open ones have no ``valid_to``."""
        open_ones = self.current().withColumn("valid_to", F.lit(None).cast("timestamp"))
        syncs = self._syncs()
        if not syncs:
            return open_ones
        return self.spark.read.schema(self.period_schema).parquet(*self._paths("ended", syncs)).unionByName(open_ones)
