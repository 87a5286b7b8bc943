"""DataFrame helpers for the corpus operators: memory-bounded text UDFs, bounded sampling and broadcast joins."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import run_start_mask
from skyledger.operators.combine import union_all
from skyledger.session import materialize

# Bytes of text a task processes at a time. A single text longer than this is processed whole.
SLICE_BYTES = 2**21

# Maximum number of keys to broadcast (a few tens of megabytes).
MAX_BROADCAST_KEYS = 1_000_000

# Per-row overhead added to the text size, so slices and blocks of very short texts also stay small.
ROW_BYTES = 64


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def text() -> Column:
    """Return the text column cast to string, since an all-null column may have been stored as another type."""
    return F.col("text").cast("string")


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts into consecutive slices of about ``slice_bytes``."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    slice_starts = np.flatnonzero(run_start_mask(end_offsets // slice_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to slices of the text column as an Arrow UDF. It must return one result per text."""

    def apply_by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_slices(texts):
                yield func(texts[chunk])

    return F.arrow_udf(apply_by_slice, return_type)(text())


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and ``columns`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(2**52)) / 2**52


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample the ``limit`` rows with the smallest key hashes. The result is independent of partitioning.

    A pre-filter keeps about twice the limit, which bounds the input to the final top-k task.
    """
    priority = seeded_uniform(0, *key_cols)
    return (
        df.where(priority < (2 * limit + 100) / max(df.count(), 1))
        .orderBy(priority, *key_cols)
        .limit(limit)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Embed a few rows in the query plan via Arrow. Passing a list would start extra Python workers on executors."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(to_arrow_schema(schema)))),
        schema,
    )


def broadcast_if_small(keys: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow table of join keys and broadcast it if it has few rows; otherwise allow a shuffle join."""
    keys = materialize(keys, label)
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: int, per_label: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``limit`` documents, in total or per label.

    ``labels`` has ``doc_id`` and ``label``; values other than 0 and 1 are ignored. Ids are deduplicated,
    keeping the maximum label and text. Only the sampled texts are shuffled.
    """
    docs = docs.select(doc_id().alias("doc_id"), text().alias("text"))
    valid_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    valid_labels = materialize(valid_labels.join(docs, "doc_id", "left_semi"), "labels")
    strata = (
        [valid_labels.where("label = 0"), valid_labels.where("label = 1")]
        if per_label
        else [valid_labels]
    )
    sample = union_all([bounded_sample(stratum, limit, "doc_id") for stratum in strata])
    return (
        docs.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
