"""Utilities for reading directories as streams and running streaming jobs.

On restart from a checkpoint, Spark replays the last micro-batch with the same rows and load ID. Every job
here writes idempotently, so a replay completes any missing writes without creating duplicates.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.session import expected_cores, scratch_path
from skyledger.sources.files import Folder
from skyledger.sources.inputs import (
    INPUT_SCHEMAS,
    tune_task_size,
    input_path,
    read_input,
)
from skyledger.sources.tables import COMPRESSION, TableLayout, Warehouse

Trigger = Mapping[str, object]

# Process all available data, then stop. For a long-running job, pass {"processingTime": "1 minute"}.
AVAILABLE_NOW: Trigger = {"availableNow": True}

BATCH_BYTES = 64 * 2**30
BATCHES_PER_REPACK = 60

_ARRIVAL_ORDER = {
    "api_responses": ("fetched_at", "response_id"),
    "reading_feed": ("received_at", "message_id"),
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_shuffle_partitions_lock = threading.Lock()


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream with a fixed schema, splitting any backlog into ``batch_bytes`` batches.

    Files that land together have no guaranteed order, so jobs that depend on arrival order should pass
    None to process all available files in one micro-batch.
    """
    tune_task_size(spark, table, input_path(data_dir, table))
    # Read any partition directories recursively, without inferring partition columns.
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return reader.parquet(input_path(data_dir, f"{{{table}}}"))


def start_job(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle_batch: Callable[[DataFrame, str], None],
    trigger: Trigger,
    output_mode: str = "append",
    appends_to: Sequence[TableLayout] = (),
) -> StreamingQuery:
    """Call ``handle_batch(batch_df, load_id)`` for each micro-batch, resuming from the job's checkpoint.

    Every batch adds files to the tables in ``appends_to``, which slows down reads, so partitions with many
    small files are compacted periodically.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_REPACK == 0:
            for layout in appends_to:
                warehouse[layout].repack_small_files()
        handle_batch(batch_df, f"{name}-{batch_id}")

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .foreachBatch(run_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_store_per_core(spark: SparkSession) -> Iterator[None]:
    """Limit stateful queries first started in this context to at most one state store per core.

    Otherwise a query permanently keeps one store per shuffle partition, a count sized for the entire raw store,
    and commits all of them in every micro-batch. A query snapshots the session config when it starts.
    """
    with _shuffle_partitions_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(
            _SHUFFLE_PARTITIONS, min(int(original_partitions), expected_cores(spark))
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame], StreamingQuery],
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay an unordered archived table through a job that depends on arrival order.

    The archive is range-partitioned once into evenly sized files, which also splits up bursts. The files are landed
    in batches of ``batch_bytes``; after each batch, ``start`` resumes the job, which runs until it has caught up.
    """
    _, total_bytes = Folder(spark, input_path(data_dir, table)).usage()
    num_batches = 1 + total_bytes // batch_bytes
    files_per_batch = expected_cores(spark)
    archive_df = read_input(spark, data_dir, table)
    landing_dir = Folder(spark, scratch_path(spark, "landing"))
    partitioned_df = archive_df.repartitionByRange(
        num_batches * files_per_batch, *_ARRIVAL_ORDER[table]
    )
    partitioned_df.write.parquet(f"{landing_dir.path}/waiting", compression=COMPRESSION)

    files = sorted(
        landing_dir.matching("waiting/part-*"), key=lambda name: int(name.split("-")[1])
    )
    for batch in batched(files, files_per_batch):
        for name in batch:
            landing_dir.move(name, name.replace("waiting", f"{table}.parquet"))
        start(
            stream_input(spark, landing_dir.path, table, batch_bytes=None)
        ).awaitTermination()
