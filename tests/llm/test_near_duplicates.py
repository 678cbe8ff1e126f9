"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from modelyard.llm import metric_join
from modelyard.llm.metric_join import PartitioningConfig, join_regions
from modelyard.llm.near_duplicates import (
    SimilarityConfig,
    _build_duplicate_groups,
    drop_near_duplicates,
    near_duplicate_groups,
)
from modelyard.operators.reshape import create_small_table
from modelyard.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.compare import assert_rows_equal
from tests.conftest import session_settings
from tests.llm.corpus import (
    make_rows_with_edge_cases,
    generate_text,
    create_corpus_df,
    split_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MEMBERS_SCHEMA = (
    "region long, node long, weight long, items array<long>, marks array<long>"
)


def build_adjacency_list(sets: list[set], threshold: Fraction) -> list[list[int]]:
    def is_similar(left: set, right: set) -> bool:
        return bool(left) and len(left & right) >= threshold * (
            len(left) + len(right) - len(left & right)
        )

    return [
        [j for j, right in enumerate(sets) if i != j and is_similar(left, right)]
        for i, left in enumerate(sets)
    ]


def find_reachable_nodes(start: int, adjacency: list[list[int]]) -> list[int]:
    visited = [start]
    for node in visited:
        visited += [
            neighbour for neighbour in adjacency[node] if neighbour not in visited
        ]
    return visited


def expected_duplicate_groups(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    n = similarity.shingle_words
    word_lists = [split_words((text or "").translate(ASCII_LOWER)) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in word_lists
    ]
    adjacency = build_adjacency_list(shingle_sets, similarity.threshold)
    component_doc_ids = (
        {rows[j][0] for j in find_reachable_nodes(i, adjacency)} - {None}
        for i in range(len(rows))
    )
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            min(doc_ids, default=None),
            len(adjacency[i]),
        )
        for i, doc_ids in enumerate(component_doc_ids)
    ]


def make_edit_chains() -> list[str]:
    """Generate chains of edited texts that cross the similarity threshold. Most share a boilerplate line."""
    rng, texts = random.Random(0), []
    for cluster_id, length in enumerate([4, 12, 40, 90, 200]):
        variants = [generate_text(cluster_id, length).split()]
        for _ in range(30):
            words, position = list(rng.choice(variants)), rng.choice(
                [0, rng.randrange(length)]
            )
            words[position : position + rng.randint(0, 1)] = generate_text(
                rng.random(), rng.randint(0, 2)
            ).split()
            variants.append(words)
        texts += [
            " ".join(words) + "\nAll rights are reserved here" * (cluster_id > 0)
            for words in variants
        ]
    long_text = generate_text("long", 20_000)
    return [
        *texts,
        *[texts[70].upper()] * 40,
        "É b",
        "é B",
        "é  b",
        long_text,
        f"{long_text} the end",
    ]


@pytest.mark.parametrize(
    ("similarity", "settings"),
    [
        pytest.param(SimilarityConfig(3, Fraction(9, 10)), {}, id="strict"),
        pytest.param(
            SimilarityConfig(),
            {MAX_GROUP_ROWS: 100, MAX_BROADCAST_BYTES: 0},
            id="heavy keys",
        ),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, similarity, settings):
    rows = make_rows_with_edge_cases(make_edit_chains())
    with session_settings(spark, settings):
        actual = (
            near_duplicate_groups(create_corpus_df(spark, rows), similarity)
            .drop("represents", "row_key")
            .collect()
        )
    assert_rows_equal(actual, expected_duplicate_groups(rows, similarity))


def make_interval_and_cluster_sets() -> list[set]:
    """Generate integer intervals, which pivots partition well, and a dense cluster, which they cannot partition."""
    rng = random.Random(1)
    intervals = [
        set(range(start, start + rng.randint(40, 50)))
        for start in rng.choices(range(150), k=260)
    ]
    return intervals + [
        set(range(1000, 1100)) - set(rng.sample(range(1000, 1100), 6))
        for _ in range(90)
    ]


def test_single_region_join_is_exact_and_prunes_comparisons(monkeypatch):
    sets = make_interval_and_cluster_sets()
    comparison_counts = []
    original_overlaps = metric_join._overlaps

    def overlaps_spy(left, right):
        comparison_counts.append(len(left) * len(right) * (left.values >= 0).any())
        return original_overlaps(left, right)

    monkeypatch.setattr(metric_join, "_overlaps", overlaps_spy)
    monkeypatch.setattr(metric_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(metric_join, "BLOCK_ITEMS", 32)
    columns = {"node": range(350), "weight": [1] * 350, "items": list(map(list, sets))}
    region = pa.table(columns | {"marks": pa.array([[]] * 350, pa.list_(pa.int64()))})
    adjacency = build_adjacency_list(sets, Fraction(19, 20))
    expected = [
        (i, min(find_reachable_nodes(i, adjacency)), len(neighbours))
        for i, neighbours in enumerate(adjacency)
        if neighbours
    ]
    assert_rows_equal(
        zip(*PartitioningConfig(Fraction(19, 20)).join(region).to_pydict().values()),
        expected,
    )
    assert sum(comparison_counts) < 350 * 349 / 4


def test_oversized_regions_are_split_across_tasks_without_double_counting_links(spark):
    sets = make_interval_and_cluster_sets()
    rows = [(0, i, 1 + i % 3, list(items), []) for i, items in enumerate(sets)]
    actual = join_regions(
        create_small_table(spark, rows, MEMBERS_SCHEMA),
        PartitioningConfig(Fraction(9, 10), task_sets=80),
    ).toPandas()
    adjacency = build_adjacency_list(sets, Fraction(9, 10))
    weighted_degrees = [sum(1 + j % 3 for j in neighbours) for neighbours in adjacency]
    assert (
        np.bincount(actual["node"], actual["links"], 350).tolist() == weighted_degrees
    )
    assert all(
        root in find_reachable_nodes(node, adjacency)
        for node, root in zip(actual["node"], actual["root"])
    )
    assert actual["node"].duplicated().any()


@pytest.mark.parametrize(("count_links", "usual_edits"), [(True, 2), (False, 5)])
def test_large_cluster_join_is_exact_without_pairwise_comparison_of_core(
    spark, monkeypatch, count_links, usual_edits
):
    rng = random.Random(2)
    original_tiles = metric_join._tiles
    tile_dfs = []
    edit_counts = [usual_edits] * 400 + [*range(9)] * 2
    sets = [
        {*rng.sample(range(100), 100 - n), *range(-10 * i - n, -10 * i)}
        for i, n in enumerate(edit_counts)
    ]
    # The first five sets were already compared in another region.
    rows = [
        (0, i, 1 + i % 3, list(items), [7] * (i < 5)) for i, items in enumerate(sets)
    ]
    monkeypatch.setattr(
        metric_join,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    partitioning = PartitioningConfig(Fraction(9, 10), count_links, task_sets=20)
    actual = join_regions(
        create_small_table(spark, rows, MEMBERS_SCHEMA), partitioning
    ).toPandas()
    assert sum(df.count() for df in tile_dfs) < 5 * len(sets)

    expected_adjacency = build_adjacency_list(sets, Fraction(9, 10))
    actual_adjacency = [[] for _ in sets]
    for node, root in set(zip(actual["node"], actual["root"])):
        actual_adjacency[node].append(root)
        actual_adjacency[root].append(node)
    assert all(
        set(find_reachable_nodes(i, actual_adjacency))
        == set(find_reachable_nodes(i, expected_adjacency))
        for i in range(399, 409)
    )
    if count_links:
        weighted_degrees = [
            sum(1 + j % 3 for j in neighbours if max(i, j) >= 5)
            for i, neighbours in enumerate(expected_adjacency)
        ]
        assert (
            np.bincount(actual["node"], actual["links"], len(sets)).tolist()
            == weighted_degrees
        )


def test_connected_components_limit_links_processed_in_single_task(spark, monkeypatch):
    single_task_row_counts = []
    original_apply = GroupedData.applyInPandas

    def apply_spy(grouped, *args):
        single_task_row_counts.append(grouped._df.count())
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInPandas", apply_spy)
    columns = (
        f"id AS {name}"
        for name in ("digest_high", "digest_low", "node", "row_key", "first_id")
    )
    nodes = spark.range(6000).selectExpr(*columns, "1 AS weight")
    # A chain of 4,000 nodes, and 1,000 pairs.
    root_expr = "if(id < 4000, greatest(id - 1, 0), id - id % 2) AS root"
    groups = _build_duplicate_groups(
        nodes, spark.range(6000).selectExpr("id AS node", root_expr, "1 AS links")
    )
    expected = [(node, 0 if node < 4000 else node - node % 2) for node in range(6000)]
    assert_rows_equal(groups.select("digest_high", "component_id"), expected)
    assert max(single_task_row_counts) <= 1000


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    words = [f"w{i}" for i in range(20)]
    # The eight-word text has four of the nine-word text's five shingles, so their similarity equals the threshold.
    rows = [
        (7, " ".join(words[:9])),
        (3, " ".join(words[:8])),
        (1, " ".join(words[:7])),
        (5, None),
        (6, ""),
    ]
    rows += [
        (None, "twin"),
        (8, "TWIN"),
        (9, "again"),
        (9, "again"),
        (9, "same id"),
        (7, "also same id"),
    ]
    docs = create_corpus_df(spark, rows).selectExpr(
        "*", "map('a', 1) AS `not.sortable`"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), set(rows) - {rows[0], (8, "TWIN")}
    )
