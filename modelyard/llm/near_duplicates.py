"""Near-duplicate detection using an exact Jaccard similarity join on word shingles, followed by connected components.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The initial regions are
therefore built from rare shingles using prefix filtering (Wang, Li and Feng, 2012), which guarantees that any two
similar sets share a region. ``join_regions`` then splits the regions into Voronoi cells and finds all matching pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
)

from modelyard.llm.arrays import (
    Ragged,
    mix_hash,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from modelyard.llm.batches import Columns, map_texts, row_key
from modelyard.llm.metric_join import PartitioningConfig, join_regions
from modelyard.llm.text import RollingHash, Tokens
from modelyard.operators.components import connected_components
from modelyard.operators.joins import lookup_join
from modelyard.operators.skew import apply_by_group_size
from modelyard.session import max_group_rows
from modelyard.sources.scratch import Stored, materialize

DIGEST_COLUMNS = ["digest_high", "digest_low"]
# The corpus forms a single graph, so joins contract it to at most this many edges before one task finishes it.
REMAINDER_EDGES = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text with fewer words is a single shingle; a text without words has no shingles
    and matches nothing. Shingles are compared by 64-bit hash. ``margin`` affects performance but never the result:
    it extends the prefix searched for rare shingles by this fraction of the set size, which helps when many
    shingles are frequent.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(8, 10)
    margin: Fraction = Fraction(15, 100)

    def __post_init__(self):
        if not 0 < self.margin <= self.threshold <= 1:
            raise ValueError("need 0 < margin <= threshold <= 1")

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Tokens.words(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.shingle_words)
        sizes = words.counts - np.maximum(lengths - 1, 0)
        hashes = RollingHash(words.hashes()).windows(
            concat_ranges(words.offsets[:-1], sizes), np.repeat(lengths, sizes)
        )
        return Ragged(mix_hash(hashes), sizes_to_offsets(sizes)).as_sets()

    def profile(self, texts: pa.Array) -> Columns:
        """Return each shingle set's size, 128-bit digest, ``prefix`` and the minimum prefix overlap for a match."""
        sets = self.shingles(texts)
        min_overlap = _ceil_fraction(sets.sizes, self.threshold)
        return {
            "n_shingles": sets.sizes,
            "digest_high": segment_sums(sets.values, sets.offsets).view(np.int64),
            "digest_low": segment_sums(mix_hash(sets.values), sets.offsets).view(
                np.int64
            ),
            "prefix": sets.heads(
                sets.sizes - min_overlap + _ceil_fraction(sets.sizes, self.margin)
            ).to_arrow(),
            "must_share": _ceil_fraction(min_overlap, self.margin),
        }


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    **join_limits: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``represents`` and ``row_key`` for every row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null. ``n_links``
    counts the other rows that a row matches, including exact duplicates. ``represents`` is true for the smallest
    key in each component. Identical shingle sets are collapsed into one node, so duplicates add no cost to the
    similarity join. If ``count_links`` is false, ``n_links`` is omitted; the groups are unchanged, and very large
    near-duplicate clusters are cheaper to process.
    """
    keyed = docs.select(row_key().alias("row_key"), "text")
    schema = "n_shingles long, digest_high long, digest_low long, prefix array<long>, must_share int"
    profiled = map_texts(keyed, similarity.profile, schema, carry=["row_key"])
    # Materialize to keep the generated ids stable. The lowest id among identical sets becomes their node id.
    profiles = materialize(profiled.withColumn("row", monotonically_increasing_id()))
    non_empty = profiles.where("n_shingles > 0")
    agg_exprs = (
        "min(row) AS node",
        "count(*) AS weight",
        "min(row_key) AS row_key",
        "min(row_key.doc_id) AS first_id",
    )
    nodes = Stored.write(non_empty.groupBy(*DIGEST_COLUMNS).agg(*map(expr, agg_exprs)))

    prefixes = non_empty.selectExpr("row AS node", "prefix", "must_share")
    prefixes = prefixes.join(
        nodes.narrowed(nodes.rows.select("node")).for_join(), "node", "left_semi"
    )
    candidates = Stored.write(
        _assign_initial_regions(prefixes, nodes.rows.count()).join(
            nodes.rows.drop(*DIGEST_COLUMNS), "node"
        )
    )
    candidate_texts = keyed.join(candidates.for_join(), "row_key").dropDuplicates(
        ["node"]
    )
    shingle_sets = map_texts(
        candidate_texts,
        lambda texts: {"items": similarity.shingles(texts).to_arrow()},
        "items array<long>",
        carry=["node", "weight", "regions"],
    )
    # Mark each member with its earlier regions so that a pair is only compared in the first region they share.
    members = shingle_sets.selectExpr("*", "posexplode(regions) AS (place, region)")
    members = members.withColumn("marks", F.slice("regions", 1, col("place")))
    links = materialize(
        join_regions(
            members,
            PartitioningConfig(similarity.threshold, count_links, **join_limits),
        )
    )

    row_digests = profiles.select("row_key", "n_shingles", *DIGEST_COLUMNS)
    return lookup_join(
        row_digests, _build_duplicate_groups(nodes.rows, links), DIGEST_COLUMNS
    ).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "coalesce(component_id, row_key.doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
        "coalesce(row_key = first_key, true) AS represents",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each near-duplicate group, preserving all columns.

    Texts without words are kept, but rows with the same id and text are always deduplicated deterministically.
    """
    by_key = near_duplicate_groups(docs, similarity, count_links=False).groupBy(
        "row_key"
    )
    key_stats = by_key.agg(
        bool_or("represents").alias("stays"), count("*").alias("rows")
    )
    duplicate_keys = Stored.write(key_stats.where("NOT stays OR rows > 1"))

    def join_on_row_key(keys: Stored, how: str) -> DataFrame:
        keys_df = keys.for_join()
        return docs.join(keys_df, row_key() == keys_df["row_key"], how)

    unique_docs = join_on_row_key(duplicate_keys, "left_anti")
    retained_keys = duplicate_keys.narrowed(duplicate_keys.rows.where("stays"))
    if retained_keys.rows.isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), to_json(struct("*"))).alias("row")
    return unique_docs.unionByName(
        join_on_row_key(retained_keys, "left_semi")
        .groupBy(row_key())
        .agg(first_row)
        .select("row.*")
    )


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _assign_initial_regions(prefixes: DataFrame, n_nodes: int) -> DataFrame:
    """Return the sorted ``regions`` of each ``node`` that may have a match.

    Matching sets share at least ``must_share`` prefix shingles, so each can drop its ``must_share - 1`` most
    frequent ones and both still retain their rarest shared shingle. All nodes with a retained shingle are assigned
    to the region of the smallest such node, which merges the many shingles of a near-duplicate cluster into a few
    regions.
    """
    shared = _filter_shared_shingles(
        prefixes.select("node", "must_share", explode("prefix").alias("shingle")),
        n_nodes,
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    )
    rare_shingles = materialize(
        shared.withColumn("place", frequency_rank)
        .where("place >= must_share")
        .select("node", "shingle")
    )
    assignments = _filter_shared_shingles(rare_shingles, n_nodes, region=F.min("node"))
    return assignments.groupBy("node").agg(
        sort_array(collect_set("region")).alias("regions")
    )


def _filter_shared_shingles(
    node_shingles: DataFrame, n_nodes: int, **aggregates: Column
) -> DataFrame:
    """Keep rows whose ``shingle`` occurs in multiple nodes, adding that count as ``holders`` plus any ``aggregates``."""
    aggregates["holders"] = count("*")

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy("shingle"))
                for name, agg in aggregates.items()
            }
        )

    def aggregate_with_join(df: DataFrame) -> DataFrame:
        shingle_stats = df.groupBy("shingle").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return lookup_join(df, shingle_stats, ["shingle"])

    return apply_by_group_size(
        node_shingles,
        ["shingle"],
        aggregate_with_window,
        aggregate_with_join,
        sized_by=n_nodes,
    ).where("holders > 1")


def _build_duplicate_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id``, ``first_key`` and ``n_links`` per digest for nodes with exact or near duplicates."""
    edges = links.selectExpr("0 AS graph", "node AS a", "root AS b")
    max_task_edges = min(REMAINDER_EDGES, max_group_rows(links.sparkSession))
    labels = connected_components(edges, ["graph"], task_edges=max_task_edges).drop(
        "graph"
    )
    linked_nodes = (
        links.groupBy("node").agg(F.sum("links").alias("links")).join(labels, "node")
    )
    duplicate_nodes = nodes.join(linked_nodes, "node", "left").where(
        "weight > 1 OR links IS NOT NULL"
    )
    duplicate_nodes = materialize(
        duplicate_nodes.withColumn("label", coalesce("label", "node"))
    )
    representatives = duplicate_nodes.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.min("row_key").alias("first_key")
    )
    return lookup_join(duplicate_nodes, representatives, ["label"]).selectExpr(
        *DIGEST_COLUMNS,
        "component_id",
        "first_key",
        "weight - 1 + coalesce(links, 0) AS n_links",
    )
