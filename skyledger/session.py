"""Spark session setup, shared scratch storage and helpers for jobs that run multiple actions."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A frequently polled city can skew a join; split its partition even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Hourly readings compress to a few bytes each, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A run or micro-batch has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds custom classes, and per-session class loaders would recompile the same code for each session.
    "spark.sql.artifact.isolation.enabled": "false",
}

# With dynamic allocation, a cluster may have very few executors when its parallelism is checked.
MIN_CLUSTER_CORES = 200

# On-disk size of about a million hourly readings, which a task can sort without spilling.
READING_BYTES_PER_TASK = 2**22


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any Spark 4 session produces the same results."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def expected_cores(spark: SparkSession) -> int:
    """Return the expected number of concurrent tasks."""
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local(spark) else max(cores, MIN_CLUSTER_CORES)


def tune_task_size_for_readings(spark: SparkSession, stored_bytes: int) -> None:
    """Reduce input and shuffle partition sizes for a table of hourly readings, unless already small enough.

    Spark sizes tasks by on-disk bytes, but a reading takes about 40x as much space in a sort as in Parquet.
    """
    if stored_bytes <= READING_BYTES_PER_TASK:
        return
    limits = {
        "maxPartitionBytes": READING_BYTES_PER_TASK,
        "openCostInBytes": READING_BYTES_PER_TASK // 8,
    }
    for name, limit in limits.items():
        if _parse_byte_size(spark.conf.get(f"spark.sql.files.{name}")) > limit:
            spark.conf.set(f"spark.sql.files.{name}", limit)
    num_partitions = stored_bytes // (2 * READING_BYTES_PER_TASK)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage, survives executor loss and later changes to the inputs, and gives the
    optimizer accurate size statistics for choosing a join strategy. Adaptive query execution (AQE) can also
    split skewed partitions in a join with a materialized aggregate, but not with one computed in the same query.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, shuffled: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context; cached blocks are recomputed after executor loss.

    AQE does not coalesce the shuffle partitions of a cached result, however small. Set ``shuffled``
    to coalesce them to one partition per core.
    """
    rows = rows.coalesce(expected_cores(rows.sparkSession)) if shuffled else rows
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def rebalance(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance ``rows`` by ``columns`` into evenly sized partitions; a no-op if AQE is disabled."""
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return rows.hint("rebalance", *columns) if aqe_enabled else rows


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so the package need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
