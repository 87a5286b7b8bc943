"""Approximate nearest neighbour search by cosine similarity, using a distributed inverted multi-index.

Adjacent cells are packed into shards of bounded size, and an oversized cell is split across several. A query probes
cells, nearest first, until they cover its budget of entries, and is routed to their shards. Each task holds one shard
in memory, streams through its queries and ranks the entries of the probed cells by exact cosine similarity.

Identical vectors and identical queries are deduplicated before the search. Their ids are joined back onto the top
results at the end, so the cost of a group of duplicates is linear in its size rather than quadratic.

The number of cells to probe depends on how clustered the vectors are, so the budget is calibrated from the data: a
sample of the queries is answered by brute force, and the smallest budget that reaches the target recall is used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    collect_lists_by_key,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from skyledger.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    create_local_dataframe,
)
from skyledger.llm.multi_index import Codebooks, as_matrix
from skyledger.operators.ranking import keep_top_per_group
from skyledger.session import expected_cores, materialize

ENTRIES_PER_CELL = 16

# All cell sizes are sent to every task. The cell count is at most the square of this value, which takes 32 MB.
MAX_CENTROIDS = 2048

# Scanning fewer entries than this saves too little time to justify the loss of recall.
MIN_SEARCH_BUDGET = 100

_SCORED_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class _CellDirectory:
    """Maps cells to shards. With entries sorted by cell, cell ``c`` covers positions ``[starts[c], starts[c + 1])``."""

    codebooks: Codebooks
    starts: np.ndarray
    shard_entries: int

    def shards(self, cells: pa.Array, ids: pa.Array) -> pa.Array:
        start = self.starts[cells.to_numpy()]
        end = self.starts[cells.to_numpy() + 1]
        id_hashes = (mix64(ids.to_numpy().astype(np.uint64)) >> 1).view(np.int64)
        return pa.array((start + id_hashes % (end - start)) // self.shard_entries)

    def walk(self, vector: np.ndarray, budget: int) -> Iterator[int]:
        """Yield non-empty cells, nearest first, until they cover ``budget`` entries."""
        starts = memoryview(self.starts)
        for cell in self.codebooks.cells_by_distance(vector):
            if size := starts[cell + 1] - starts[cell]:
                yield cell
                if (budget := budget - size) <= 0:
                    return

    def budgets_to_reach(self, vector: np.ndarray, cells: list[int]) -> list[int]:
        distances = np.add.outer(*self.codebooks.distances(vector)).ravel()
        cell_sizes = np.diff(self.starts)
        return [
            cell_sizes[distances <= distances[cell]].sum() - cell_sizes[cell] + 1
            for cell in cells
        ]

    def route(
        self, budget: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and target shard, listing the cells to probe in that shard."""
        for batch in batches:
            for row_index, vector in enumerate(
                as_matrix(batch["vector"], self.codebooks.dimension)
            ):
                cells = np.fromiter(self.walk(vector, budget), np.int64)
                first_shards = self.starts[cells] // self.shard_entries
                spans = (
                    (self.starts[cells + 1] - 1) // self.shard_entries
                    - first_shards
                    + 1
                )
                probes = collect_lists_by_key(
                    "shard",
                    concat_ranges(first_shards, spans),
                    cells=np.repeat(cells, spans),
                )
                query = batch.take(np.full(len(probes), row_index))
                yield from probes.append_column("id", query["id"]).append_column(
                    "vector", query["vector"]
                ).to_batches()


@dataclass(frozen=True)
class VectorIndex:
    """A vector index with every valid row in either ``entries`` or ``copies``. An empty index has no directory.

    ``entries`` holds each distinct ``vector`` with its minimum ``id`` and its ``cell``. ``copies`` maps the ``id`` of
    each duplicate to the id of its entry, ``original``.
    """

    entries: DataFrame
    copies: DataFrame
    directory: _CellDirectory | None

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_queries: int = 300,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score`` of each query's top ``k`` matches.

        ``queries`` has the same columns as the indexed table. A query never matches its own id, ties go to the smaller
        id, and invalid queries return no rows. The target ``recall`` is met on a sample of up to ``sample_queries``
        queries, and within sampling error on the rest. A query must not be longer than the longest indexed vector.
        """
        if self.directory is None:
            return _top_k(
                create_local_dataframe(queries.sparkSession, [], _SCORED_SCHEMA), k
            ).drop("cell")
        queries, duplicate_queries = _deduplicate_vectors(
            materialize(_filter_valid_vectors(queries), "queries")
        )
        budget = self.budget_for(
            bounded_sample(queries, sample_queries, "id").toArrow(), k, recall
        )

        # Fetch k + 1 to allow for a self-match. Ties go to the smaller id, so only an entry's first k duplicates matter.
        neighbours = self._nearest_entries(queries, k + 1, budget)
        neighbours = _top_k(
            _expand_duplicates(
                keep_top_per_group(self.copies, ["original"], ["id"], k),
                neighbours,
                "vec_id",
            ),
            k + 1,
        )
        return _top_k_excluding_self(
            _expand_duplicates(duplicate_queries, neighbours, "query_id"), k
        ).drop("cell")

    def budget_for(self, queries: pa.Table, k: int, recall: float) -> int:
        """Return the minimum number of entries to scan per query to reach the target ``recall``."""
        dimension = self.directory.codebooks.dimension
        scored = self.entries.mapInArrow(
            partial(_brute_force_search, queries, dimension, k + 1), _SCORED_SCHEMA
        )
        ground_truth_cells = dict(
            _top_k_excluding_self(scored, k)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
            .collect()
        )

        required_budgets = []
        for query_id, vector in zip(
            queries["id"].to_pylist(), as_matrix(queries["vector"], dimension)
        ):
            required_budgets.extend(
                self.directory.budgets_to_reach(
                    vector, ground_truth_cells.get(query_id, [])
                )
            )
        return max(
            int(np.quantile(required_budgets or [0], recall, method="higher")),
            k + 1,
            MIN_SEARCH_BUDGET,
        )

    def _nearest_entries(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        directory = self.directory

        def assign_shards(cells: pa.Array, ids: pa.Array) -> pa.Array:
            return directory.shards(cells, ids)

        entries = self.entries.withColumn(
            "shard", F.arrow_udf(assign_shards, "long")("cell", "id")
        )
        # Queries are small but expensive to process, so repartition rather than let file size determine parallelism.
        queries = queries.repartition(expected_cores(queries.sparkSession), "id")
        probe_schema = f"shard long, cells array<long>, id long, vector {dict(queries.dtypes)['vector']}"
        probes = queries.mapInArrow(partial(directory.route, budget), probe_schema)
        sharded = entries.unionByName(probes, allowMissingColumns=True).repartition(
            "shard"
        )
        sharded = sharded.sortWithinPartitions("shard", F.asc_nulls_last("cell"))
        return _top_k(
            sharded.mapInArrow(
                partial(_rerank, directory.codebooks.dimension, k), _SCORED_SCHEMA
            ),
            k,
        )


def build_index(
    vectors: DataFrame, sample_values: int = 4_000_000, shard_values: int = 2**19
) -> VectorIndex:
    """Index all rows of ``vectors`` (``vec_id``, ``embedding``).

    Rows with a null id are skipped, as are vectors that are null, all zero or have a null or non-finite component.
    Shorter vectors are treated as zero-padded. If several rows share an id, the vector that sorts first is used.
    Other columns are ignored, and searching the index of an empty table returns no rows.

    The codebooks are fitted on a sample of at most ``sample_values`` components; a shard has up to ``shard_values``.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors), "vectors")
    distinct_vectors, duplicates = _deduplicate_vectors(valid_vectors)
    n_entries = distinct_vectors.count()
    dimension = valid_vectors.selectExpr("greatest(max(size(vector)), 2)").first()[0]
    if not n_entries:
        return VectorIndex(distinct_vectors, duplicates, None)
    sample = (
        bounded_sample(distinct_vectors, max(sample_values // dimension, 1), "id")
        .toArrow()
        .sort_by("id")
    )
    n_centroids = min(math.ceil(math.sqrt(n_entries / ENTRIES_PER_CELL)), MAX_CENTROIDS)
    codebooks = Codebooks.fit(as_matrix(sample["vector"], dimension), n_centroids)

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(as_matrix(batch, dimension)))

    entries = materialize(
        distinct_vectors.withColumn(
            "cell", F.arrow_udf(assign_cells, "long")("vector")
        ),
        "index-entries",
    )
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.size**2, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    n_shards = max(
        math.ceil(n_entries * dimension / shard_values),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    return VectorIndex(
        entries,
        duplicates,
        _CellDirectory(
            codebooks, lengths_to_offsets(cell_sizes), math.ceil(n_entries / n_shards)
        ),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid vector per id. Single precision is kept for storage and shuffles; tasks upcast it to compute."""
    vector_type = (
        "array<float>"
        if ("embedding", "array<float>") in vectors.dtypes
        else "array<double>"
    )
    df = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    df = df.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by 128-bit fingerprint. Return the lowest-id rows and their duplicates (``id``, ``original``)."""
    fingerprints = df.selectExpr(
        "id", "xxhash64(1, vector) AS high", "xxhash64(2, vector) AS low"
    )
    groups = fingerprints.groupBy("high", "low").agg(
        F.min("id").alias("original"), F.count("*").alias("rows")
    )
    duplicates = fingerprints.join(
        materialize(groups.filter("rows > 1"), "repeated-vectors"), ["high", "low"]
    )
    duplicates = broadcast_if_small(
        duplicates.filter("id != original").select("id", "original"), "copies"
    )
    return df.join(duplicates, "id", "left_anti"), duplicates


def _expand_duplicates(
    duplicates: DataFrame, neighbours: DataFrame, id_col: str
) -> DataFrame:
    """Return ``neighbours`` with each row repeated for every duplicate of the id in ``id_col``."""
    neighbours = materialize(neighbours, "neighbours")
    duplicate_rows = neighbours.join(
        duplicates, F.col(id_col) == F.col("original")
    ).withColumn(id_col, F.col("id"))
    return neighbours.union(duplicate_rows.select(neighbours.columns))


def _top_k_excluding_self(scored: DataFrame, k: int) -> DataFrame:
    return _top_k(scored.filter("query_id != vec_id"), k)


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(F.col("rank") <= k)


class _InMemoryEntries:
    """Index entries in a task's memory."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, dimension: int):
        self.ids = rows["id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = as_matrix(rows["vector"], dimension)
        self.norms = np.linalg.norm(self.vectors, axis=1)

    def in_cells(self, cells: np.ndarray) -> np.ndarray:
        starts, ends = np.searchsorted(self.cells, [cells, cells + 1])
        return concat_ranges(starts, ends - starts)

    def nearest(
        self,
        queries: pa.Table | pa.RecordBatch,
        candidates: Iterator[np.ndarray],
        k: int,
    ) -> pa.RecordBatch:
        """Return the top ``k`` entries for each query. ``candidates`` yields one array of entry indices per query."""
        query_ids = queries["id"].to_numpy()
        matches = []
        scores = []
        for vector, indices in zip(
            as_matrix(queries["vector"], self.vectors.shape[1]), candidates
        ):
            # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
            cosines = np.einsum("ij,j->i", self.vectors[indices], vector) / (
                self.norms[indices] * np.linalg.norm(vector)
            )
            shortlist = np.flatnonzero(
                cosines
                >= (np.partition(cosines, -k)[-k] if len(indices) > k else -np.inf)
            )
            top_k = shortlist[
                np.lexsort((self.ids[indices[shortlist]], -cosines[shortlist]))[:k]
            ]
            matches.append(indices[top_k])
            scores.append(cosines[top_k])
        indices = np.concatenate(matches)
        match_query_ids = np.repeat(query_ids, list(map(len, matches)))
        columns = [
            match_query_ids,
            self.ids[indices],
            np.concatenate(scores),
            self.cells[indices],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score", "cell"])


def _rerank(
    dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank candidates by exact cosine. Rows must be grouped by shard: entries sorted by cell first, then queries."""
    current_shard, entry_batches, entries = None, [], None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = batch["cell"].is_null().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shards, is_query)), len(batch)]
        ):
            rows = batch[start:end]
            if shards[start] != current_shard:
                current_shard, entry_batches, entries = shards[start], [], None
            if not is_query[start]:
                entry_batches.append(rows)
            elif entry_batches:
                entries = entries or _InMemoryEntries(
                    pa.Table.from_batches(entry_batches), dimension
                )
                yield entries.nearest(
                    rows,
                    (
                        entries.in_cells(cells.values.to_numpy())
                        for cells in rows["cells"]
                    ),
                    k,
                )


def _brute_force_search(
    queries: pa.Table, dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches if len(queries) else ():
        yield _InMemoryEntries(batch, dimension).nearest(
            queries, repeat(np.arange(len(batch))), k
        )
