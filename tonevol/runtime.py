"""Shared helpers for Spark sessions, working directories, checkpointing, caching and concurrency."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tonevol.sources.storage import Location

K = TypeVar("K")
V = TypeVar("V")

logger = logging.getLogger(__name__)

OUTPUT_DIR_CONF_KEY = "spark.tonevol.outputDir"
MAX_CONCURRENT_JOBS = 8
_checkpoint_setup_lock = threading.Lock()


def create_session(
    app_name: str = "tonevol", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults; resource sizing is left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A build generates about 200 classes, twice the default size of Spark's codegen cache.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Recording the call site of every column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _temporary_folder(spark: SparkSession) -> str:
    folder = tempfile.mkdtemp(prefix="tonevol-")
    Location(spark, folder).remove_at_exit()
    return folder


def application_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    A cluster must name a shared folder there. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or _temporary_folder(spark))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate files under the application's checkpoint directory."""
    return f"{application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, output_name: str) -> str:
    """Resolve and log a job's output directory.

    If ``output_dir`` is not given, returns a unique path under ``spark.tonevol.outputDir``, which defaults
    to the warehouse directory on a cluster and to the system temp directory in local mode.
    """
    default_root = (
        tempfile.gettempdir()
        if _is_local(spark)
        else spark.conf.get("spark.sql.warehouse.dir")
    )
    root = spark.conf.get(OUTPUT_DIR_CONF_KEY, default_root)
    folder = output_dir or f"{root}/tonevol-{output_name}-{uuid.uuid4().hex}"
    logger.info("writing the %s output to %s", output_name, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, for results that are read several times."""
    application_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Unlike a checkpoint, this preserves its partitioning."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def concurrently(spark: SparkSession, tasks: Mapping[K, Callable[[], V]]) -> dict[K, V]:
    """Run independent Spark actions in a thread pool to make use of idle executor cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
        return {key: future.result() for key, future in futures.items()}
