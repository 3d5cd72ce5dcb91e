"""Connected components for graphs that are too large and too skewed for a single task.

Large-star and small-star steps (Kiveris et al., 2014) rewire the edges until each component is a
star centred on its smallest node. Neither step adds edges, and long chains shrink geometrically.
"""

from itertools import cycle

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate
from riskloom.operators.joins import join_lookup
from riskloom.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(doc_id, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``links`` is an edge list with the same columns and ``root <= doc_id``. Minima use partial aggregation
    and joins are broadcast or salted, so a high-degree node's edges are never gathered in one task.
    """
    links = links.select("doc_id", "root").filter("root < doc_id")
    steps = cycle([_small_star, _large_star])
    while True:
        links = materialize(links.distinct())
        adjacency = links.selectExpr(
            "inline(array((doc_id AS node, root AS other), (root AS node, doc_id AS other)))"
        )
        nodes = aggregate(
            adjacency, ["node"], {"least": "min(other)", "degree": "count(*)"}
        )
        # In a star, any node with a smaller neighbour has degree 1.
        unconverged = materialize(
            nodes.filter("least < node AND degree > 1").drop("degree")
        )
        if unconverged.isEmpty():
            return links
        links = next(steps)(links, unconverged)


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = join_lookup(links, nodes.withColumnRenamed("node", "root"), ["root"])
    return joined.selectExpr("doc_id", "coalesce(least, root) AS root")


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = join_lookup(links, nodes.withColumnRenamed("node", "doc_id"), ["doc_id"])
    return joined.selectExpr(
        "if(least < root, root, doc_id) AS doc_id", "coalesce(least, root) AS root"
    )
