"""Repeated passage deduplication, using a count-min sketch to skip the exact comparison for most windows.

The sketch must grow with the corpus to stay selective, so it is sharded and never collected in one place. A window's
hash determines the shard that holds all of its counters. Texts are shuffled once into blocks, and each block is read
in three passes:

1. Each block builds a sketch of its windows. Each shard merges its part of all block sketches and reports back which
   windows have an estimated count of at least two. The sketch never underestimates, so there are no false negatives.
2. Each block emits one 128-bit fingerprint per distinct candidate window. Each shard groups by fingerprint and flags
   all occurrences except the first. The probability of any collision among 10^13 windows is below 10^-12.
3. Each block removes the flagged windows from its texts.

A shard receives at most one entry per block for each distinct window, so frequent passages do not cause data skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_lengths,
    collect_lists_by_key,
    mix64,
    lengths_to_offsets,
    reduce_lists,
    run_start_mask,
)
from skyledger.llm.frames import ROW_BYTES, doc_id, text
from skyledger.llm.words import WordSpans, tokenize_whitespace, window_hashes
from skyledger.session import expected_cores

# Every block emits one row per shard. To keep each row covering this much text, the block size scales with the square
# root of the corpus size, within the limits below.
TEXT_BYTES_PER_ROW = 2000
MIN_BLOCK_BYTES = 2**22
MAX_BLOCK_BYTES = 2**26

SKETCH_DEPTH = 4

# Counters per window in each row of a shard's sketch; gives a false positive rate of about 1 in 400.
SKETCH_WIDTH_PER_WINDOW = 4

_SKETCH_SCHEMA = "shard int, probes array<int>, counts array<tinyint>, block int"
_ESTIMATES_SCHEMA = "block int, shard int, repeated array<boolean>"
_CANDIDATES_SCHEMA = "shard int, high array<long>, low array<long>, rank array<long>, start array<int>, settled array<int>, block int"
_REPEATS_SCHEMA = "block int, start array<int>"


def remove_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int | None = None
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_words`` (the original word count) and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing whitespace are
    removed if it belongs to a sequence of ``window`` words that also starts earlier in the input, either in a document
    with a smaller id or earlier in the same document.

    All rows and columns are preserved, so empty input gives empty output. Null texts and texts shorter than a window
    are unchanged. Null ids sort last, rows with the same id are ordered by a hash of their text, and among identical
    rows one is treated as the first occurrence.

    A task needs memory of about 25 times ``block_bytes``, or 25 times its longest text. The default block size is
    4 to 64 MB, depending on corpus size. It does not affect the results, but larger blocks reduce shuffle overhead.
    """
    docs = docs.drop("n_words", "n_removed")
    return _deduplicate_passages(docs, window, block_bytes).toDF(
        *docs.columns, "n_words", "n_removed"
    )


def drop_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int | None = None
) -> DataFrame:
    """Like :func:`remove_repeats`, but return only the input columns and drop rows whose words were all removed."""
    deduplicated = _deduplicate_passages(docs, window, block_bytes).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated.drop("n_words", "n_removed").toDF(*docs.columns)


def count_min_estimates(
    probes: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Merge sparse sketches (probes and counts) into one count-min sketch and return each probe's estimated count."""
    probes = probes.astype(np.uint32).astype(np.uint64)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(probes), np.iinfo(np.uint32).max, np.uint32)
    for row in range(SKETCH_DEPTH):
        buckets = (mix64(probes + (row << 32)) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _deduplicate_passages(
    docs: DataFrame, window: int, block_bytes: int | None
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length(text()), F.lit(0)) + ROW_BYTES)
        ).first()[0]
        or 0
    )
    block_bytes = block_bytes or np.clip(
        math.sqrt(total_bytes * TEXT_BYTES_PER_ROW), MIN_BLOCK_BYTES, MAX_BLOCK_BYTES
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )

    # Alias passthrough columns by position to avoid name collisions with the internal columns.
    aliases = [
        name if name in ("doc_id", "text") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    # Range-partition rows into blocks by the tiebreaker hash, so block order matches tiebreaker order.
    tiebreaker = F.shiftrightunsigned(F.xxhash64(doc_id(), text()), 1)
    block_id = F.expr(f"int(tie div {(2**63 - 1) // num_blocks + 1})")
    rank = F.coalesce(doc_id(), F.lit(2**63 - 1))
    df = (
        docs.toDF(*aliases)
        .withColumns({"text": text(), "rank": rank, "tie": tiebreaker})
        .withColumn("block", block_id)
    )
    output_schema = (
        StructType(df.select(aliases).schema.fields)
        .add("n_words", "long")
        .add("n_removed", "long")
    )

    num_partitions = min(
        num_blocks,
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), expected_cores(spark)),
    )

    def group_by(key: str, input_df: DataFrame) -> GroupedData:
        """Group by ``key``, assigning groups round-robin instead of by hash as blocks and shards are evenly sized."""
        return input_df.repartitionById(num_partitions, key).groupBy(key)

    blocks = group_by("block", df)
    sketches = blocks.applyInArrow(
        lambda block: _sketch_block(block, window, num_blocks), _SKETCH_SCHEMA
    )
    estimates = group_by("shard", sketches).applyInArrow(
        _estimate_shard, _ESTIMATES_SCHEMA
    )
    candidates = blocks.cogroup(group_by("block", estimates)).applyInArrow(
        lambda block, block_estimates: _fingerprint_candidates(
            block, block_estimates, window, num_blocks
        ),
        _CANDIDATES_SCHEMA,
    )
    repeats = group_by("shard", candidates).applyInArrow(_find_repeats, _REPEATS_SCHEMA)
    return blocks.cogroup(group_by("block", repeats)).applyInArrow(
        lambda block, block_repeats: _remove_block_repeats(
            block, block_repeats, window
        ),
        output_schema,
    )


def _sort_and_tokenize(block: pa.Table) -> tuple[pa.Table, WordSpans]:
    """Sort a block's rows from earliest to latest and tokenize them, so word indices are the same in every pass."""
    block = block.sort_by([("rank", "ascending"), ("tie", "ascending")])
    return block, tokenize_whitespace(block["text"])


def _shard_probe_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return a key per window: its shard in the high bits, and the probe that selects its counters in the low 32."""
    return (hashes % (num_shards << 32)).view(np.int64)


def _with_block_id(block: pa.Table, table: pa.Table) -> pa.Table:
    return table.append_column("block", pa.repeat(block["block"][0], len(table)))


def _sketch_block(block: pa.Table, window: int, num_shards: int) -> pa.Table:
    """Build a block's sparse sketch, one row per shard. Counts are capped at two, which is enough to detect repeats."""
    block, words = _sort_and_tokenize(block)
    hashes = window_hashes(words.hashes(), window)[words.window_starts(window)]
    keys, counts = np.unique(_shard_probe_keys(hashes, num_shards), return_counts=True)
    shard_ids = (keys >> 32).astype(np.int32)
    probes = keys.astype(np.int32)
    return _with_block_id(
        block,
        collect_lists_by_key(
            "shard",
            shard_ids,
            probes=probes,
            counts=np.minimum(counts, 2).astype(np.int8),
        ),
    )


def _estimate_shard(sketches: pa.Table) -> pa.Table:
    probes = flatten_lists(sketches["probes"])
    estimates = count_min_estimates(
        probes, flatten_lists(sketches["counts"]), SKETCH_WIDTH_PER_WINDOW * len(probes)
    )
    repeated = to_list_array(
        estimates >= 2, lengths_to_offsets(list_lengths(sketches["probes"]))
    )
    return sketches.select(["block", "shard"]).append_column("repeated", repeated)


def _fingerprint_candidates(
    block: pa.Table, estimates: pa.Table, window: int, num_shards: int
) -> pa.Table:
    """Fingerprint candidate windows and group them by shard. Duplicates within the block go directly to ``settled``."""
    block, words = _sort_and_tokenize(block)
    starts = words.window_starts(window)
    high = window_hashes(words.hashes(), window)
    _, key_indices = np.unique(
        _shard_probe_keys(high[starts], num_shards), return_inverse=True
    )
    starts = starts[
        np.flatnonzero(
            flatten_lists(estimates.sort_by("shard")["repeated"])[key_indices]
        )
    ]
    high = high[starts].view(np.int64)
    low = window_hashes(words.hashes(seed=2), window)[starts].view(np.int64)

    is_first = _is_first_occurrence(high, low)
    row_indices = np.searchsorted(words.offsets, starts[is_first], "right") - 1
    candidates = collect_lists_by_key(
        "shard",
        (low[is_first] % num_shards).astype(np.int32),
        high=high[is_first],
        low=low[is_first],
        rank=block["rank"].to_numpy()[row_indices],
        start=starts[is_first].astype(np.int32),
    )
    local_repeats = pa.table(
        {
            "shard": block["block"][:1],
            "settled": pa.array([starts[~is_first]], pa.list_(pa.int32())),
        }
    )
    return _with_block_id(
        block, pa.concat_tables([candidates, local_repeats], promote_options="default")
    )


def _find_repeats(suspects: pa.Table) -> pa.Table:
    """Return the starting word indices of windows that have an earlier occurrence, grouped by block."""
    block_ids = suspects["block"].to_numpy()
    source_blocks = np.repeat(block_ids, list_lengths(suspects["start"]))
    is_repeat = ~_is_first_occurrence(
        *[flatten_lists(suspects[name]) for name in ("high", "low", "rank")],
        source_blocks,
    )
    local_repeat_blocks = np.repeat(block_ids, list_lengths(suspects["settled"]))
    starts = np.concatenate(
        [
            flatten_lists(suspects["start"])[is_repeat],
            flatten_lists(suspects["settled"]),
        ]
    )
    return collect_lists_by_key(
        "block",
        np.concatenate([source_blocks[is_repeat], local_repeat_blocks]),
        start=starts,
    )


def _is_first_occurrence(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the first window per fingerprint, ordered by ``sort_keys`` and then by input position."""
    order = np.lexsort((*reversed(sort_keys), low, high))
    is_first = np.empty(len(order), bool)
    is_first[order] = run_start_mask(high[order], low[order])
    return is_first


def _remove_block_repeats(block: pa.Table, repeats: pa.Table, window: int) -> pa.Table:
    block, words = _sort_and_tokenize(block)
    starts = flatten_lists(repeats["start"])
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    n_removed = reduce_lists(np.add, is_removed, words.offsets, np.int64)

    texts = block["text"].cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(n_removed):
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        # Split the text wherever ``is_removed`` changes; the segments alternate between kept and removed.
        transitions = (
            words.starts[word_slice][np.diff(is_removed[word_slice], prepend=False)]
            - words.text_starts[row]
        )
        bounds = [0, *transitions.tolist(), len(texts[row])]
        texts[row] = b"".join(
            texts[row][start:end] for start, end in zip(bounds[0::2], bounds[1::2])
        )

    deduped = pa.array(texts, pa.large_binary()).cast(block["text"].type)
    block = block.set_column(
        block.column_names.index("text"), "text", deduped
    ).drop_columns(["rank", "tie", "block"])
    return block.append_column("n_words", pa.array(words.counts)).append_column(
        "n_removed", pa.array(n_removed)
    )
