"""Connected components of many separate graphs, any of which may be too large for one task."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, struct, xxhash64

from modelyard.operators.joins import lookup_join
from modelyard.operators.skew import apply_by_group_size
from modelyard.sources.scratch import Stored, materialize


def connected_components(
    edges: DataFrame, keys: Sequence[str], depth: int = 0, task_edges: int | None = None
) -> DataFrame:
    """Return ``node`` and ``label`` for each endpoint of the edges ``(a, b)``; the label is a node of its component.

    A graph that fits in one task is solved there. A larger one is first reduced by randomised contraction
    (Boegeholz, Brand and Todor, 2020), which needs a logarithmic number of rounds even for a long chain.
    ``task_edges`` is the maximum graph size per task, in edges, and defaults to the session's group size limit.
    """
    edges = materialize(
        edges.selectExpr(*keys, "least(a, b) AS a", "greatest(a, b) AS b")
        .where("a < b")
        .distinct()
    )

    def union_find(key: tuple, graph: pd.DataFrame) -> pd.DataFrame:
        nodes, endpoints = np.unique(graph[["a", "b"]].to_numpy(), return_inverse=True)
        parents = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        return pd.DataFrame({**dict(zip(keys, key)), "a": nodes, "b": nodes[parents]})

    def label_in_task(graphs: DataFrame) -> DataFrame:
        return (
            graphs.groupBy(*keys)
            .applyInPandas(union_find, graphs.schema)
            .toDF(*keys, "node", "label")
        )

    def label_by_contraction(graphs: DataFrame) -> DataFrame:
        neighbours = graphs.selectExpr(
            *keys, "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        min_hash_neighbour = min_by(
            "near", struct(xxhash64("near", lit(depth)), "near")
        )
        representatives = Stored.write(
            neighbours.groupBy(*keys, "node").agg(min_hash_neighbour.alias("into"))
        )
        for endpoint in ("a", "b"):
            graphs = lookup_join(
                graphs,
                representatives.narrowed(
                    representatives.rows.toDF(*keys, endpoint, "into")
                ),
                [*keys, endpoint],
            )
            graphs = graphs.drop(endpoint).withColumnRenamed("into", endpoint)
        labels = connected_components(
            graphs, keys, depth + 1, task_edges
        ).withColumnRenamed("node", "into")
        labelled = lookup_join(representatives.rows, labels, [*keys, "into"])
        return labelled.selectExpr(*keys, "node", "coalesce(label, `into`) AS label")

    return apply_by_group_size(
        edges, keys, label_in_task, label_by_contraction, limit=task_edges
    )
