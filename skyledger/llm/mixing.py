"""Mix overlapping sources to target weights by sampling whole documents.

Documents are aggregated by *pattern*, the set of sources they belong to, and a min-cost flow decides how many words
each pattern supplies to each source. A pattern's documents are arranged in a seeded order that repeats on each pass
(``lap``), and each source is assigned one contiguous range of that sequence. A document's position is a hash of its
own values, so once the range boundaries are known, selection is a deterministic per-row expression. No text is
shuffled as long as the plan is small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.components import find_connected_components
from skyledger.llm.flow import Source, allocate_capped_shares, solve_min_cost_flow
from skyledger.llm.frames import doc_id, create_local_dataframe, text
from skyledger.llm.words import WORD_PATTERN
from skyledger.session import materialize

# Plans with up to this many (pattern, source) pairs are broadcast; larger ones fall back to a shuffle join.
MAX_BROADCAST_ARCS = 100_000

# Documents are ordered by slot (hash bucket) first, so only slots containing a range boundary need sorting.
DOCUMENTS_PER_SLOT = 500
MAX_SLOTS = 2**16

# Number of seeded within-slot orderings to try. The one with range boundaries closest to their targets is used.
NUM_CANDIDATE_ORDERS = 16

_ARC_COLUMNS = ["pattern", "size", "slots", "turn", "source"]

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` has one row per ``source`` with its ``source_size`` and ``target`` in words."""

    sources: DataFrame
    stretches: DataFrame
    max_repeats: int
    seed: int

    def assign(self, docs: DataFrame, sources: Column, has_words: Column) -> DataFrame:
        """Add ``taken_for``, an array giving the source whose quota each sampled copy of the row counts toward."""
        rows = docs.select(
            F.struct("*").alias("row"),
            _source_pattern(sources),
            _seeded_sort_key(self.seed),
            has_words.alias("has_words"),
        )
        position_sql = (
            "struct(lap, pmod(key, slots) AS slot, xxhash64(key, order) AS position)"
        )
        passes_sql = f"transform(sequence(0L, {self.max_repeats - 1}L), lap -> filter(ends, end -> {position_sql} < end.place))"
        sources_sql = f"transform(filter({passes_sql}, ahead -> has_words AND size(ahead) > 0), ahead -> ahead[0].source)"
        rows = rows.join(self.stretches, "pattern", "left").selectExpr(
            "row", f"{sources_sql} AS taken_for"
        )
        return rows.select(
            F.col("row").withField("taken_for", F.col("taken_for")).alias("row")
        ).select("row.*")


def word_count() -> Column:
    return F.coalesce(F.regexp_count(text(), F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def mix_documents(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: one row of ``docs`` per sampled copy, with its ``copy`` number and ``quota_source``.

    ``sources`` is an array column of the sources each row belongs to. See :func:`plan_mix` for the other parameters.
    """
    doc_sizes = materialize(
        docs.select("doc_id", sources.alias("sources"), word_count().alias("size")),
        "sizes",
    )
    plan = plan_mix(doc_sizes, weights, share, max_repeats, seed)
    rows = docs.select(
        "doc_id", sources.alias("sources"), "text", F.struct("*").alias("document")
    )
    assigned = plan.assign(rows, F.col("sources"), text().rlike(WORD_PATTERN))
    copies = assigned.select(
        "document", F.posexplode("taken_for").alias("copy", "quota_source")
    )
    numbered = (
        F.col("document")
        .withField("copy", F.col("copy") + 1)
        .withField("quota_source", F.col("quota_source"))
    )
    return copies.select(numbered.alias("document")).select("document.*")


def plan_mix(
    doc_sizes: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total words in ``doc_sizes``, which has ``doc_id``, ``sources`` and ``size``.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources sorted by code
    point, nulls last. Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight. Overlapping sources can still miss their targets, since a document's repeat limit spans all its sources.

    Null is treated as a regular source. Documents with no words or no weighted source are never sampled.
    Rows with the same id (including null) and sources are kept or dropped together. Empty input gives an
    empty mix. ``doc_sizes`` is scanned three times, so materialize it first.

    The number of patterns is unbounded. The driver holds only the weights and a few numbers per source,
    and each connected component of overlapping sources is solved in its own task.
    """
    rows = doc_sizes.select(
        _source_pattern(F.col("sources")),
        _seeded_sort_key(seed),
        F.coalesce("size", F.lit(0)).alias("size"),
    )
    n_slots = F.expr(
        f"least(1 + count(*) div {DOCUMENTS_PER_SLOT}, {MAX_SLOTS}) AS slots"
    )
    patterns = materialize(
        rows.groupBy("pattern").agg(F.sum("size").alias("size"), n_slots), "patterns"
    )
    total_words = patterns.selectExpr("sum(size)").first()[0] or 0
    arcs = patterns.select("*", F.posexplode("pattern").alias("turn", "source"))

    totals = (
        arcs.groupBy("source")
        .agg(F.sum("size"), F.max(F.size("pattern") > 1), F.count("*"))
        .toArrow()
    )
    names, sizes, has_overlap, arc_counts = (
        column.to_pylist() for column in totals.sort_by("source").columns
    )
    caps = {name: max_repeats * size for name, size in zip(names, sizes)}
    weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_shares(
        Fraction(share) * total_words, weights, caps
    ).values()
    quotas = create_local_dataframe(
        doc_sizes.sparkSession,
        list(
            zip(
                range(len(names)),
                names,
                sizes,
                has_overlap,
                map(float, targets),
                map(round, targets),
            )
        ),
        "id long, name string, source_size long, overlapping boolean, target double, quota long",
    )
    quotas = materialize(quotas, "quotas")

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if sum(arc_counts) <= MAX_BROADCAST_ARCS else df

    arcs = arcs.join(maybe_broadcast(quotas), F.expr("source <=> name"))
    range_ends = arcs.filter("NOT overlapping").select(
        *_ARC_COLUMNS, F.col("quota").alias("reach")
    )
    if any(has_overlap):
        range_ends = range_ends.union(
            _solve_group_flows(arcs.filter("overlapping"), max_repeats)
        )
    range_ends = (
        range_ends.filter("reach > 0")
        .selectExpr(*_ARC_COLUMNS, "reach div size AS lap", "reach % size AS at")
        .drop("size")
    )
    ranges = materialize(
        _snap_to_document_boundaries(rows, range_ends, maybe_broadcast), "stretches"
    )
    summary = quotas.selectExpr("name AS source", "source_size", "target")
    return MixPlan(maybe_broadcast(summary), maybe_broadcast(ranges), max_repeats, seed)


def _solve_group_flows(arcs: DataFrame, max_repeats: int) -> DataFrame:
    """Return arcs with positive flow. ``reach`` is the word offset where each range ends in its pattern's sequence."""

    def solve_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        patterns = list(map(tuple, group["pattern"].to_pylist()))
        sources = group["source"].to_pylist()
        source_indices = group["turn"].to_pylist()
        sizes = dict(zip(patterns, group["size"].to_pylist()))
        # Sort the patterns to break ties between equal-cost flows deterministically.
        sorted_patterns = sorted(
            sizes, key=lambda pattern: [(name is not None, name) for name in pattern]
        )
        quotas = dict(zip(sources, group["quota"].to_pylist()))
        flow = solve_min_cost_flow(
            {pattern: sizes[pattern] for pattern in sorted_patterns},
            quotas,
            max_repeats,
        )
        range_ends = {
            pattern: list(accumulate(allocation.values()))
            for pattern, allocation in flow.items()
        }
        end_offsets = pa.array(
            [range_ends[pattern][i] for pattern, i in zip(patterns, source_indices)],
            pa.int64(),
        )
        has_flow = [
            flow[pattern][source] > 0 for pattern, source in zip(patterns, sources)
        ]
        return (
            group.select(_ARC_COLUMNS)
            .append_column("reach", end_offsets)
            .filter(has_flow)
        )

    roots = find_connected_components(
        arcs.selectExpr("id", "min(id) OVER (PARTITION BY pattern)")
    )
    groups = (
        arcs.join(roots, "id", "left")
        .withColumn("root", F.coalesce("root", "id"))
        .groupBy("root")
    )
    schema = "pattern array<string>, size long, slots long, turn int, source string, reach long"
    return materialize(groups.applyInArrow(solve_group, schema), "flows")


def _source_pattern(sources: Column) -> Column:
    names = F.coalesce(sources.cast("array<string>"), F.array().cast("array<string>"))
    return F.sort_array(F.array_distinct(names)).alias("pattern")


def _seeded_sort_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id()).alias("key")


def _snap_to_document_boundaries(
    rows: DataFrame,
    range_ends: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Snap range ends to the nearest document boundaries, choosing the lowest-error ordering for each pattern.

    The target end of a range is word offset ``at`` within its final pass, ``lap``.
    """
    rows = rows.filter("size > 0").join(
        maybe_broadcast(range_ends.select("pattern", "slots").distinct()), "pattern"
    )
    rows = rows.selectExpr("pattern", "pmod(key, slots) AS slot", "key", "size")
    slots = rows.groupBy("pattern", "slot").agg(F.sum("size").alias("words"))
    slots = slots.selectExpr(
        "*", "sum(words) OVER (PARTITION BY pattern ORDER BY slot) - words AS before"
    )
    range_ends = slots.join(maybe_broadcast(range_ends), "pattern").filter(
        "at >= before AND at < before + words"
    )

    orderings = (
        rows.join(maybe_broadcast(range_ends), ["pattern", "slot"])
        .groupBy(
            "pattern",
            "slots",
            "turn",
            "source",
            "lap",
            "slot",
            F.expr("at - before AS wanted"),
            "key",
        )
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "order", F.explode(F.sequence(F.lit(1), F.lit(NUM_CANDIDATE_ORDERS)))
        )
        .withColumn("position", F.xxhash64("key", "order"))
    )
    running_total = F.sum("size").over(
        Window.partitionBy("pattern", "turn", "order").orderBy("position")
    )
    boundary_docs = orderings.withColumn(
        "excess", running_total - F.col("wanted")
    ).filter("excess > 0 AND excess <= size")
    # Include a document that straddles the boundary if more than half of it falls before the boundary.
    position_sql = "struct(lap, slot, position + int(2 * excess < size) AS position)"
    candidates = boundary_docs.groupBy("pattern", "slots", "order").agg(
        F.expr("sum(least(excess, size - excess)) AS error"),
        F.expr(
            f"sort_array(collect_list(struct(turn, source, {position_sql} AS place))) AS ends"
        ),
    )
    best = candidates.groupBy("pattern", "slots").agg(
        F.expr("min(struct(error, order, ends)) AS best")
    )
    return best.select("pattern", "slots", "best.order", "best.ends")
