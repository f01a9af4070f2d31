"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration labels every node with the ID that has the smallest hash among itself and its neighbours.
Nodes with the same label are merged, which removes a constant fraction of them in expectation, so
even a long chain needs only a logarithmic number of iterations, each on a smaller table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.frames import null_safe_join
from jobtide.sources.storage import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has an edge to another node to its ``component`` label.

    ``edges`` holds the endpoints of each edge in ``one`` and ``other``. The label is an arbitrary
    node of the component and is deterministic across runs.
    """
    with scratch_tables(edges.sparkSession) as store:
        mappings = []
        edges = store(_deduplicate_edges(edges))
        while True:
            mapping = _assign_component_labels(edges, seed=len(mappings))
            mappings.append(mapping)
            edges = store(
                _deduplicate_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges, "one", mapping), "other", mapping
                    )
                )
            )
            if edges.isEmpty():
                break

        labels = mappings.pop()
        for prev_mapping in reversed(mappings):
            labels = _relabel_nodes(prev_mapping, "component", labels)
        return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return canonical_edges.filter("one < other").distinct()


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS name)"
        for endpoint in ("one", "other")
    ]
    candidate_expr = f"least({', '.join(hashed_endpoints)}) AS offer"
    candidates = edges.selectExpr("explode(array(one, other)) AS node", candidate_expr)
    return candidates.groupBy("node").agg(F.expr("min(offer).name AS component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined = null_safe_join(df, mapping.toDF(node_col, "_name"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_name", node_col)).drop("_name")
