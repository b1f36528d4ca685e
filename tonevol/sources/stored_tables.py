"""Incrementally updated Parquet tables, partitioned by month. Each supports a single writer."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.operators.frames import dedup_first
from tonevol.runtime import cached
from tonevol.sources.schemas import to_ddl
from tonevol.sources.storage import Location

# A month partition is compacted once its delta rows exceed this fraction of its base rows, or
# after this many upserts.
MAX_CHANGED_FRACTION = 0.25
MAX_REVISIONS = 100

_PENDING, _APPLIED = "_PENDING", "_APPLIED"


def _month_key() -> Column:
    return F.year("date") * 100 + F.month("date")


def distinct_months(df: DataFrame) -> list[int]:
    """Return the distinct months in the ``date`` column as yyyymm integers."""
    return [month for (month,) in df.select(_month_key()).distinct().collect()]


class MonthlyTable:
    """A table stored under ``<folder>/rows``, partitioned by month of ``date`` and sorted by ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Mapping[str, str],
        keys: Sequence[str],
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._rows = Location(spark, f"{folder}/rows")

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._rows.exists()

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read the table, optionally only the given months. The result is valid until the next write."""
        if not self.exists():
            return self._no_rows()
        df = self._load(self._rows)
        return (df if months is None else df.filter(F.col("month").isin(months))).drop(
            "month"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._clustered(df).write.parquet(
            self._rows.path, "append", partitionBy="month"
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by month and sort, avoiding small files while splitting large months across tasks."""
        # Rebalancing requires adaptive query execution, which a streaming query's session disables.
        # Unioning onto an empty DataFrame plans the query in the table's session instead.
        rebound = self._no_rows().unionByName(df.select(*self._schema))
        rebalanced = rebound.withColumn("month", _month_key()).hint(
            "rebalance", "month"
        )
        return rebalanced.sortWithinPartitions("month", *self._keys)

    def _no_rows(self) -> DataFrame:
        return self._spark.createDataFrame([], to_ddl(self._schema)).limit(0)

    def _load(self, location: Location) -> DataFrame:
        return self._spark.read.schema(
            to_ddl({**self._schema, "month": "int"})
        ).parquet(location.path)


class KeyedTable(MonthlyTable):
    """A merge-on-read table with one row per key, where the key includes ``date``.

    Upserts append rows under a new ``revision``, and reads return the latest revision per key. A
    month partition is compacted (rewritten as revision 0) only once enough changes accumulate.
    Spark does not commit atomically across partitions, so writes are fully staged first and an
    interrupted write is replayed on the next access.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Mapping[str, str],
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, folder, {**schema, "revision": "int"}, keys)
        self._columns = list(schema)
        self._staging = Location(spark, f"{folder}/staging")

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        self._finish_interrupted_write()
        df = super().read(months)
        changes = df.filter("revision > 0")
        unchanged = df.filter("revision = 0").join(
            changes.select(*self._keys), self._keys, "left_anti"
        )
        latest = dedup_first(
            changes.withColumn("revision", -F.col("revision")), self._keys, ["revision"]
        )
        return unchanged.unionByName(latest).select(*self._columns)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows by key. ``changes`` must not contain duplicate keys."""
        self._finish_interrupted_write()
        changes = changes.select(*self._columns)
        if not self.exists():
            # The initial load skips staging because there is no existing data to protect.
            self._write(
                self._clustered(changes.withColumn("revision", F.lit(0))), "overwrite"
            )
            return
        with cached(changes):
            if revisions := self._next_revisions(changes):
                self._store(changes, revisions)

    def compact(self) -> None:
        """Compact partitions that have delta rows, so external readers see one row per key."""
        self._finish_interrupted_write()
        if months := distinct_months(super().read().filter("revision > 0")):
            self._stage_and_apply(
                {"overwrite": self.read(months).withColumn("revision", F.lit(0))}
            )

    def _next_revisions(self, changes: DataFrame) -> dict[int, int]:
        """Return the next revision for each affected month, or 0 if it is new or due for compaction."""
        incoming_counts = dict(changes.groupBy(_month_key()).count().collect())
        revision = F.col("revision")
        agg_exprs = F.count_if(revision == 0), F.count_if(revision > 0), F.max(revision)
        partition_stats = (
            super()
            .read(list(incoming_counts))
            .groupBy(_month_key())
            .agg(*agg_exprs)
            .collect()
        )
        return dict.fromkeys(incoming_counts, 0) | {
            month: latest_revision + 1
            for month, base_count, delta_count, latest_revision in partition_stats
            if delta_count + incoming_counts[month] <= MAX_CHANGED_FRACTION * base_count
            and latest_revision < MAX_REVISIONS
        }

    def _store(self, changes: DataFrame, revisions: Mapping[int, int]) -> None:
        revision = F.map_from_arrays(
            F.lit(list(revisions)), F.lit(list(revisions.values()))
        )[_month_key()]
        versioned = changes.withColumn("revision", revision)
        dfs_by_mode = {}
        if months_to_compact := [
            month for month, next_revision in revisions.items() if next_revision == 0
        ]:
            unchanged = self.read(months_to_compact).join(
                changes.select(*self._keys), self._keys, "left_anti"
            )
            upserts = versioned.filter("revision = 0")
            dfs_by_mode["overwrite"] = unchanged.withColumn(
                "revision", F.lit(0)
            ).unionByName(upserts)
        if any(revisions.values()):
            dfs_by_mode["append"] = versioned.filter("revision > 0")
        self._stage_and_apply(dfs_by_mode)

    def _stage_and_apply(self, dfs_by_mode: Mapping[str, DataFrame]) -> None:
        staging_dir = self._staging / uuid.uuid4().hex
        for mode, df in dfs_by_mode.items():
            self._clustered(df).write.parquet((staging_dir / mode).path)
        (staging_dir / _PENDING).touch()
        self._apply(staging_dir)
        staging_dir.remove()

    def _apply(self, staging_dir: Location) -> None:
        for mode in ("overwrite", "append"):
            if (staging_dir / mode).exists():
                self._write(self._load(staging_dir / mode), mode)
        (staging_dir / _PENDING).rename(_APPLIED)

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._rows.path, mode, partitionBy="month")

    def _finish_interrupted_write(self) -> None:
        for name in self._staging.names():
            if (self._staging / name / _PENDING).exists():
                self._apply(self._staging / name)
