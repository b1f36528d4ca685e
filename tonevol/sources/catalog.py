"""Catalog of input tables in a directory, each named ``<table>.parquet``, ``.csv`` or ``.json``."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.sources import schemas
from tonevol.sources.panel_files import READ_OPTIONS
from tonevol.sources.storage import Location

# Below this many stored bytes per core, a table has too few row groups to use all cores.
SPREAD_BYTES_PER_CORE = 16 * 1024 * 1024
# Spark's default maximum input split size per scan task.
SPLIT_BYTES = 128 * 1024 * 1024


class Catalog:
    """Reads tables from one directory. A table may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._formats: dict[str, list[str]] = {}

    def _stored_formats(self, name: str) -> list[str]:
        if name not in self._formats:
            locations = {
                fmt: Location(self.spark, f"{self.folder}/{name}.{fmt}")
                for fmt in READ_OPTIONS
            }
            self._formats[name] = [
                fmt for fmt, location in locations.items() if location.exists()
            ]
        return self._formats[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists. An empty file or directory counts as missing."""
        return bool(self._stored_formats(name)) and not self.is_smaller_than(name, 1)

    def locate(self, name: str) -> tuple[str, str]:
        """Return the table's path and file format."""
        formats = self._stored_formats(name)
        if not formats:
            raise FileNotFoundError(f"{self.folder} holds no table named {name}")
        if len(formats) > 1:
            raise ValueError(
                f"{self.folder} holds {name} as {' and as '.join(formats)}"
            )
        return f"{self.folder}/{name}.{formats[0]}", formats[0]

    def is_smaller_than(self, name: str, limit: int) -> bool:
        """Return whether the table is known to be smaller than ``limit`` bytes."""
        return Location(self.spark, self.locate(name)[0]).is_smaller_than(limit)

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        path, fmt = self.locate(name)
        schema = schemas.to_ddl(schemas.TABLES[name])
        return self.spark.read.load(path, fmt, schema, **READ_OPTIONS[fmt])

    def read_as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for feeds whose schema varies."""
        path, fmt = self.locate(name)
        return self.spark.read.load(path, fmt, inferSchema=True, **READ_OPTIONS[fmt])

    def read_stream(
        self, name: str, files_per_batch: int, schema: str | None = None
    ) -> DataFrame:
        """Stream the table's existing and new files, using the declared schema by default."""
        _, fmt = self.locate(name)
        # The file source requires a directory or a glob, and a glob can also match a single file.
        return self.spark.readStream.load(
            f"{self.folder}/{{{name}.{fmt}}}",
            fmt,
            schema or schemas.to_ddl(schemas.TABLES[name]),
            maxFilesPerTrigger=files_per_batch,
            **READ_OPTIONS[fmt],
        )

    def spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a small text table across all cores before parsing and scoring.

        Large tables already have enough input splits and are skipped, which bounds the shuffle size.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = self.is_smaller_than(name, num_cores * SPREAD_BYTES_PER_CORE)
        return df.repartition(num_cores) if is_small else df


class ArrivalWindowCatalog(Catalog):
    """A catalog that filters rows to those with ``fetched_at`` in ``[start, end)``, in UTC.

    Tables without a ``fetched_at`` column are not filtered.
    """

    def __init__(
        self, spark: SparkSession, folder: str, start: date | None, end: date | None
    ) -> None:
        super().__init__(spark, folder)
        self.start, self.end = start, end

    def read(self, name: str) -> DataFrame:
        return self._arrived(super().read(name))

    def read_as_stored(self, name: str) -> DataFrame:
        return self._arrived(super().read_as_stored(name))

    def spread(self, name: str, df: DataFrame) -> DataFrame:
        """Also repartition a small subset of a large table, unless it fills one input split per core.

        Rows fetched together tend to be stored together, which skews them into a few scan tasks.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        if self.is_smaller_than(name, num_cores * SPREAD_BYTES_PER_CORE):
            return super().spread(name, df)
        fraction = df.count() / max(super().read_as_stored(name).count(), 1)
        is_small_subset = 0 < fraction < 0.5 and self.is_smaller_than(
            name, int(num_cores * SPLIT_BYTES / fraction)
        )
        return df.repartition(num_cores) if is_small_subset else df

    def _arrived(self, df: DataFrame) -> DataFrame:
        if "fetched_at" in df.columns and self.start:
            df = df.filter(
                F.col("fetched_at") >= datetime.combine(self.start, time(), UTC)
            )
        if "fetched_at" in df.columns and self.end:
            df = df.filter(
                F.col("fetched_at") < datetime.combine(self.end, time(), UTC)
            )
        return df
