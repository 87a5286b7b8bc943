"""Near-duplicate detection using circulant MinHash, LSH banding, exact verification and connected components.

Candidate pairs are never materialized. Candidate texts are grouped into *tiles* of bounded size and compared on their
full shingle sets. Each tile returns one component label per text.

1. Documents with identical shingle sets are deduplicated.
2. Each text that shares an LSH bucket is assigned a *family*: the minimum id across its buckets. Large families are
   split into blocks. A tile is one block plus the *pivot* (lowest-id member) of each of its buckets. The pivots
   connect the blocks in linear time, even for a very large group of near-duplicates.
3. A bucket is resolved if it is contained in one block or all its members are linked. The remaining buckets' members
   are matched exactly by prefix filtering: similar sets always share one of their rarest shingles, and each pair of
   blocks that shares one forms a tile. This prunes pages that only share a template, however many there are.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.components import find_connected_components
from skyledger.llm.frames import doc_id, broadcast_if_small, apply_text_udf, text
from skyledger.llm.minhash import SKETCH_TYPE, CirculantMinHash, SimilarityConfig
from skyledger.llm.words import WORD_PATTERN
from skyledger.session import expected_cores, materialize

# Per-text overhead added to the shingle count when sizing blocks. Also bounds the number of texts in a tile.
_TEXT_WEIGHT = 100

# In smaller blocks, the pivots would outweigh the members.
_MIN_BLOCK_SHINGLES = 30_000

# Tiles below this fraction of the block size are merged. Larger tiles are faster to process separately.
_SMALL_TILE_FRACTION = 1 / 8

_HASH_PART_EXPR = "pmod(xxhash64(id), parts) AS part"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Every link is verified exactly, and a pair right at the threshold is missed with probability 10^-7. Null texts and
    texts without words are never linked. Rows that share an id are treated as one document and share its component.
    Rows with a null id are never linked and are kept with a null component. Other columns are ignored, and empty input
    returns no rows.

    A block holds up to ``block_shingles`` shingles, or a few texts if they exceed that. This bounds task memory
    regardless of group size and does not affect the result.
    """
    docs = docs.select(doc_id().alias("id"), text().alias("text"))
    sketch = apply_text_udf(CirculantMinHash(similarity).sketch, SKETCH_TYPE)
    sketches = materialize(
        docs.select("id", sketch.alias("sketch")).select("id", "sketch.*"), "sketches"
    )
    distinct_sketches = (
        sketches.filter("id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.first("buckets").alias("buckets"),
            F.first("n_shingles").alias("n_shingles"),
        )
    )
    distinct_sketches = materialize(distinct_sketches, "originals")

    members = _find_bucket_members(distinct_sketches)
    block_shingles = min(block_shingles, _choose_block_size(members))
    members = materialize(_assign_blocks(members, block_shingles), "members")
    texts = docs.join(
        broadcast_if_small(members.select("id"), "member-ids"), "id", "left_semi"
    ).filter(text().rlike(WORD_PATTERN))
    texts = materialize(texts.distinct(), "member-texts")

    assignments = members.select(
        F.col("block").alias("tile"),
        F.explode(F.array_append("pivots", F.col("id"))).alias("id"),
    )
    assignments = assignments.distinct().join(members.select("id", "weight"), "id")
    links = _link_within_tiles(
        _pack_tiles(assignments, block_shingles), texts, similarity
    )
    unresolved = _find_unresolved_members(members, links)
    if not unresolved.isEmpty():
        assignments = _assign_tiles_by_rare_shingles(
            unresolved, texts, similarity, block_shingles
        )
        links = links.union(
            _link_within_tiles(
                _pack_tiles(assignments, block_shingles), texts, similarity
            )
        )

    roots = distinct_sketches.join(
        find_connected_components(links), "id", "left"
    ).selectExpr("digest", "coalesce(root, id) AS root")
    component_expr = "if(id IS NULL, NULL, coalesce(root, id))"
    return sketches.join(materialize(roots, "roots"), "digest", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"id <=> {component_expr} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each group. If several rows share that id, keep the one whose text sorts first."""
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids.drop("count"), "duplicate-ids")
    same_id = docs["doc_id"] == duplicate_ids["doc_id"]
    repeated_id_rows = docs.join(
        duplicate_ids, same_id & duplicate_ids["kept"], "left_semi"
    )
    deduplicated = repeated_id_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.coalesce(text(), F.lit(""))).alias("row")
    )
    return docs.join(duplicate_ids, same_id, "left_anti").union(
        deduplicated.select("row.*")
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the shared buckets, pivots, family and weight of each text that shares an LSH bucket with another."""
    entries = sketches.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("id").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = (
        entries.join(materialize(shared_buckets.drop("size"), "pivots"), "bucket")
        .groupBy("id")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.collect_set("pivot").alias("pivots"),
            F.min("pivot").alias("family"),
            (F.max("n_shingles") + _TEXT_WEIGHT).alias("weight"),
        )
    )
    return materialize(members, "bucket-members")


def _choose_block_size(members: DataFrame) -> int:
    """Return a block size that targets two blocks per core, so small inputs are still spread across the cluster."""
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    return max(
        total_weight // (2 * expected_cores(members.sparkSession)), _MIN_BLOCK_SHINGLES
    )


def _count_parts(df: DataFrame, block_shingles: int, *group_cols: str) -> DataFrame:
    """Return the number of block-sized ``parts`` needed for each group."""
    return materialize(
        df.groupBy(*group_cols).agg(
            F.ceil(F.sum("weight") / block_shingles).alias("parts")
        ),
        "parts",
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    block = F.expr(f"struct(family, {_HASH_PART_EXPR})")
    return members.join(
        _count_parts(members, block_shingles, "family"), "family"
    ).withColumn("block", block)


def _pack_tiles(assignments: DataFrame, block_shingles: int) -> DataFrame:
    """Hash the tile keys of ``assignments`` (``tile``, ``id``, ``weight``) and merge small tiles to balance tasks."""
    assignments = materialize(
        assignments.withColumn("tile", F.xxhash64("tile")), "seats"
    )
    small_tiles = (
        assignments.groupBy("tile")
        .agg(F.sum("weight").alias("load"))
        .filter(F.col("load") < block_shingles * _SMALL_TILE_FRACTION)
    )
    small_tiles = materialize(small_tiles, "small-tiles")
    n_bins = 1 + (small_tiles.agg(F.sum("load")).first()[0] or 0) // block_shingles
    tile_expr = f"if(load IS NULL, tile, pmod(tile, {n_bins})) AS tile"
    return (
        assignments.join(small_tiles, "tile", "left")
        .selectExpr(tile_expr, "id")
        .distinct()
    )


def _link_within_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts within each tile of ``assignments`` (``tile``, ``id``) and return ``id`` and ``label``."""
    tiles = assignments.join(texts, "id").groupBy("tile")
    return materialize(
        tiles.applyInArrow(lambda tile: similarity.link(tile), "id long, label long"),
        "links",
    )


def _find_unresolved_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the labelled members of buckets containing a pair that is neither compared nor known to be linked."""
    labelled = members.join(
        links.groupBy("id").agg(F.min("label").alias("label")), "id"
    )
    entries = materialize(labelled, "labelled").withColumn(
        "bucket", F.explode("buckets")
    )
    is_unresolved = F.expr(
        "min(label) < max(label) AND min(xxhash64(block)) < max(xxhash64(block)) AS is_open"
    )
    unresolved_buckets = materialize(
        entries.groupBy("bucket").agg(is_unresolved).filter("is_open"), "open-buckets"
    )
    unresolved = entries.join(unresolved_buckets, "bucket", "left_semi").select(
        "id", "family", "weight", "label"
    )
    return materialize(unresolved.distinct(), "unsettled")


def _assign_tiles_by_rare_shingles(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Assign tiles so that every pair of similar members with different labels shares a tile.

    Members are grouped by the ``circle`` column. A label that exceeds the block size is its own group and needs no
    internal comparisons; a family's remaining members form another. For each pair of groups, only members with a
    candidate match in the other group are split into blocks.
    """
    large_labels = (
        members.groupBy("label")
        .agg((F.sum("weight") > block_shingles).alias("linked"))
        .filter("linked")
    )
    group_expr = "struct(linked IS NOT NULL AS linked, if(linked, label, family) AS name) AS circle"
    members = members.join(
        materialize(large_labels, "large-labels"), "label", "left"
    ).selectExpr("*", group_expr)

    prefix_shingles = _select_prefix_shingles(
        texts.join(members, "id", "left_semi"), similarity
    ).join(members, "id")
    prefix_shingles = materialize(prefix_shingles, "rare-shingles")
    inverted_index = prefix_shingles.groupBy(
        "shingle", F.col("circle").alias("other")
    ).agg(
        F.expr("if(min(label) = max(label), min(label), NULL) AS only_label"),
        F.max("place").alias("other_place"),
        F.min("size").alias("other_size"),
    )
    percent = similarity.percent
    candidates = (
        prefix_shingles.join(materialize(inverted_index, "holders"), "shingle")
        .filter("NOT label <=> only_label")
        .filter(
            f"{100 + percent} * least(place, other_place) >= {percent} * (size + other_size)"
        )
    )
    candidates = materialize(
        candidates.select("id", "weight", "circle", "other").distinct(), "meetings"
    )

    part_counts = _count_parts(candidates, block_shingles, "circle", "other")
    pair_part_counts = part_counts.join(
        part_counts.toDF("other", "circle", "other_parts"), ["circle", "other"]
    )
    return (
        candidates.join(
            materialize(pair_part_counts, "parts-of-pairs"), ["circle", "other"]
        )
        .withColumn("part", F.expr("explode(sequence(0, other_parts - 1))"))
        .withColumn(
            "tile",
            F.expr(
                f"sort_array(array(struct(circle, {_HASH_PART_EXPR}), struct(other AS circle, part)))"
            ),
        )
        .select("tile", "id", "weight")
    )


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's rarest shingles, one more than a similar set can lack, omitting those unique to the set."""
    shingle_sets = texts.select(
        "id",
        F.xxhash64("text").alias("version"),
        apply_text_udf(similarity.set_lists, "array<long>"),
    )
    shingle_sets = materialize(shingle_sets.toDF("id", "version", "shingles"), "sets")
    shingles = shingle_sets.selectExpr(
        "id",
        "version",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    # A shingle's rank by descending frequency is an upper bound on the overlap of sets that share no rarer shingle.
    frequency_rank = F.row_number().over(
        Window.partitionBy("id", "version").orderBy(F.desc("count"), "shingle")
    )
    ranked = shingles.join(shared_shingles, "shingle").withColumn(
        "place", frequency_rank.cast("long")
    )
    return ranked.filter(f"100 * place >= {similarity.percent} * size").select(
        "id", "shingle", "place", "size"
    )
