"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Documents with identical shingle sets are collapsed into one node. An LSH forest generates a few candidates
per node, and the pairs verified against their full sets form the initial groups (connected components).
Where a forest root spans several groups, neighbours from other groups are generated as candidates until
none passes verification. To cover the forest's remaining pairs, the nodes of roots that still span several
groups then go through an exact prefix-filter join.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notchwork.llm import lsh_forest, minhash
from notchwork.llm.columns import (
    attach,
    document_key,
    let,
    unused_column_name,
    text_or_empty,
)
from notchwork.llm.components import connected_components
from notchwork.llm.scratch import keeping_only_its_result, store, store_coalesced
from notchwork.operators.joins import lookup_join

# Approximate number of nodes per tile side when the exact join compares the nodes that share a shingle.
TILE_NODES = 1000


@dataclass(frozen=True)
class Likeness:
    """Documents match if their sets of ``shingle_words``-word shingles have at least this Jaccard ``similarity``.

    ``miss_chance`` bounds the false negative probability for a pair exactly at the threshold. More similar
    pairs are missed far less often.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.5 <= self.similarity <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                "Need at least one word, a similarity from 0.5 to 1 and a chance between 0 and 1"
            )

    def reached(self, numerator: Column, denominator: Column) -> Column:
        """Check whether ``numerator / denominator`` meets the similarity threshold, using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            numerator.cast("long") * threshold.denominator
            >= denominator.cast("long") * threshold.numerator
        )


@keeping_only_its_result
def find_groups(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles`` and ``group`` (connected component) for each document ``key``.

    The similarity threshold is inclusive. A null or blank text has no shingles and matches nothing.
    """
    signature_length = lsh_forest.signature_length(
        likeness.similarity, likeness.miss_chance
    )
    texts = documents.select(
        document_key().alias("key"), "doc_id", text_or_empty().alias("text")
    )
    sketched = texts.withColumn(
        "sketch",
        minhash.sketch(F.col("text"), likeness.shingle_words, signature_length),
    )
    # Give each empty set its own digest, with a different length so it cannot collide with a real one.
    digest = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
        F.unhex(F.sha1(F.col("key").cast("string")))
    )
    sketches = store(
        sketched.select("key", "doc_id", "sketch.*").withColumn("digest", digest)
    )
    nodes = (
        sketches.drop("doc_id")
        .dropDuplicates(["digest"])
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = store_coalesced(nodes)

    forest = lsh_forest.build_forest(
        nodes.where("n_shingles > 0").select("node", "signature"), signature_length
    )
    sets = _build_shingle_sets(
        texts,
        store_coalesced(nodes.select("key", "node").join(forest, "node", "semi")),
        likeness,
    )
    components = connected_components(
        _verify_candidate_pairs(lsh_forest.find_candidate_pairs(forest), sets, likeness)
    )
    while True:
        multi_group_entries = _find_multi_group_entries(forest, components, sets)
        new_edges = _verify_candidate_pairs(
            lsh_forest.find_cross_group_pairs(multi_group_entries, likeness.similarity),
            sets,
            likeness,
        )
        if not new_edges.count():
            break
        components = connected_components(components.unionByName(new_edges))
        forest = multi_group_entries
    new_edges = _verify_candidate_pairs(
        _pairs_across_groups(multi_group_entries, sets, likeness), sets, likeness
    )
    if new_edges.count():
        components = connected_components(components.unionByName(new_edges))

    groups = store_coalesced(
        _with_group(nodes.select("digest", "node"), components).drop("node")
    )
    members = sketches.select("key", "doc_id", "n_shingles", "digest").join(
        groups, "digest", "left"
    )
    return members.drop("digest").distinct()


def annotate_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the group's minimum ``doc_id``) and ``kept`` (whether the row has that id).

    ``component_id`` is null only if every id in the group is null.
    """
    component_ids = store_coalesced(
        groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    labels = groups.join(component_ids, "group", "left").select(
        "key", "n_shingles", "component_id"
    )
    return attach(documents, document_key(), labels).withColumn(
        "kept", F.equal_null("doc_id", "component_id")
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged row per group, with the minimum ``doc_id`` (nulls last). Duplicate rows are also removed."""
    representative_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))[
        "key"
    ]
    key_col = unused_column_name(documents)
    representatives = groups.groupBy("group").agg(representative_key.alias(key_col))
    return (
        documents.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(representatives, key_col, "semi")
        .drop(key_col)
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, likeness: Likeness
) -> DataFrame:
    """Compute ``shingles`` and their ``parity`` for the given nodes only, since the sets are larger than the text."""
    node_texts = texts.dropDuplicates(["key"]).join(nodes, "key")
    sets = node_texts.select(
        "node", minhash.shingle_set(F.col("text"), likeness.shingle_words).alias("set")
    )
    return store(sets.select("node", "set.*").withColumn("size", F.size("shingles")))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, likeness: Likeness
) -> DataFrame:
    pairs = store_coalesced(pairs)
    for side in ("high", "low"):
        pairs = pairs.join(
            sets.select("node", "shingles").toDF(side, f"{side}_set"), side, "left"
        )
    total_size = F.size("high_set") + F.size("low_set")
    intersection_size = F.size(F.array_intersect("high_set", "low_set"))
    is_match = let(
        intersection_size,
        lambda overlap: likeness.reached(overlap, total_size - overlap),
    )
    return store(pairs.where(is_match).select("high", "low"))


def _with_group(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components.toDF("node", "group"), "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _find_multi_group_entries(
    forest: DataFrame, components: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the forest entries whose root spans several groups, with their ``group``, ``size`` and ``parity``."""
    entries = _with_group(forest.select("node", "root", "label"), components)
    multi_group_roots = (
        entries.groupBy("root")
        .agg((F.min("group") != F.max("group")).alias("is_mixed"))
        .where("is_mixed")
    )
    multi_group_entries = lookup_join(
        entries, multi_group_roots.select("root"), "root", how="inner"
    )
    return store_coalesced(multi_group_entries.join(sets.drop("shingles"), "node"))


def _pairs_across_groups(
    entries: DataFrame, sets: DataFrame, likeness: Likeness
) -> DataFrame:
    """Return all cross-group candidate pairs among the nodes in ``entries``, by prefix filtering (Xiao et al., 2008).

    With shingles ordered by ascending frequency, the first shingle that a matching pair shares lies in the
    prefix of both sets. Texts that share only boilerplate are therefore never paired.
    """
    node_groups = entries.groupBy("node").agg(F.min("group").alias("group"))
    prefix_shingles = store(
        _get_prefix_shingles(store(sets.join(node_groups, "node")), likeness)
    )

    # Every cross-group pair has a node outside the shingle's largest group, so that group is never self-joined.
    group_counts = prefix_shingles.groupBy("shingle", "group").count()
    n_outside_largest = F.sum("count") - F.max("count")
    tile_grids = group_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.ceil(n_outside_largest / TILE_NODES).alias("across"),
        F.ceil(F.sum("count") / TILE_NODES).alias("down"),
    )
    postings = store_coalesced(
        lookup_join(
            prefix_shingles, tile_grids.where("across > 0"), "shingle", how="inner"
        )
    )

    def assign_tiles(nodes: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = nodes.withColumn(salt_col, F.pmod(F.xxhash64("node"), F.col(salt_col)))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    is_ordered_cross_group_pair = (F.col("b.group") == F.col("a.largest")) | (
        F.col("b.group") < F.col("a.group")
    )
    total_size = F.col("a.size") + F.col("b.size")
    max_overlap_by_parity = F.floor(
        (
            total_size
            - minhash.symmetric_difference_lower_bound(
                F.col("a.parity"), F.col("b.parity")
            )
        )
        / 2
    )
    max_overlap = F.least("a.remaining", "b.remaining", max_overlap_by_parity)
    return (
        assign_tiles(postings.where("group != largest"), "across", "down")
        .alias("a")
        .join(
            assign_tiles(postings, "down", "across").alias("b").hint("merge"),
            ["shingle", "across", "down"],
        )
        .where(
            is_ordered_cross_group_pair
            & likeness.reached(max_overlap, total_size - max_overlap)
        )
        .select(
            F.greatest("a.node", "b.node").alias("high"),
            F.least("a.node", "b.node").alias("low"),
        )
        .distinct()
    )


def _get_prefix_shingles(sets: DataFrame, likeness: Likeness) -> DataFrame:
    """Return each node's prefix: the shared shingles with enough of its set ``remaining`` to meet the threshold."""
    shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = store_coalesced(
        shingles.groupBy("shingle").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    return (
        shingles.join(shared_shingles, "shingle")
        .select(
            "node", "shingle", F.row_number().over(frequency_window).alias("remaining")
        )
        .join(sets.select("node", "group", "parity", "size"), "node")
        .where(likeness.reached(F.col("remaining"), F.col("size")))
    )
