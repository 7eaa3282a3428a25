"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step maps every node to a representative: the minimum of itself and its neighbours under a new
pseudo-random ordering. This removes a constant fraction of the nodes regardless of graph topology,
so even a chain takes a logarithmic number of steps, each on fewer edges than the last. The first
two steps use the natural node ordering, which immediately collapses a clique or a star centred on
its smallest node.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize

_ORDERED_STEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the id of its connected ``component``.

    ``edges`` must have two columns of the same type. Nodes with only self-loops are excluded.
    """
    graph = _normalize_edges(edges.toDF("node", "other"))
    contractions = []
    for step in count():
        if graph.isEmpty():
            break
        candidates = graph.select(
            "node", F.explode(F.array("node", "other")).alias("choice")
        )
        priority = (
            F.xxhash64("choice", F.lit(step)) if step >= _ORDERED_STEPS else F.lit(0)
        )
        sort_key = F.struct(priority, "choice")
        mapping = materialize(
            candidates.groupBy("node").agg(F.min(sort_key)["choice"].alias("into"))
        )
        contractions.append(mapping)
        graph = _normalize_edges(
            _remap_values(_remap_values(graph, "node", mapping), "other", mapping)
        )

    if not contractions:
        return graph.toDF("node", "component")
    # Compose the mappings in reverse, so each table is only as large as the graph at that step.
    components = contractions.pop()
    while contractions:
        components = _remap_values(
            contractions.pop().toDF("member", "group"), "group", components
        )
    return components.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, add the reverse of every edge, and deduplicate."""
    symmetric_edges = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    return materialize(
        edges.filter("node != other").select(F.inline(symmetric_edges)).distinct()
    )


def _remap_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap ``column`` using an (old, new) lookup table, leaving unmatched values unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_new"), [column], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
