"""Distributed connected components, with an iteration count that is polylogarithmic in the graph size."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallystream.operators.lookup import fits_broadcast, salted_join
from tallystream.operators.reuse import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute connected components from a two-column edge list, returning ``id`` and ``root`` per non-root vertex.

    ``root`` is the smallest id in the component. The result is itself an edge list with the same components.
    """
    non_self_edges = edge_list.toDF("one", "other").filter("one != other")
    edges = materialize(
        non_self_edges.selectExpr(
            "greatest(one, other) AS id", "least(one, other) AS root"
        ),
        "links",
    )
    changes = not edges.isEmpty()
    while changes:
        observation = Observation()
        contracted = _contract_edges(edges).observe(
            observation, F.count_if("changed").alias("changes")
        )
        edges = materialize(contracted.drop("changed"), "links")
        changes = observation.get["changes"]
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, where a vertex's parent is the minimum of itself and its neighbours.

    Each vertex's edge to its parent is redirected to its grandparent. Other edges move to their endpoints' parents.
    """
    parents = edges.groupBy("id").agg(F.min("root").alias("least"))
    id_parents = parents.toDF("id", "own")
    root_parents = parents.toDF("root", "above")
    if fits_broadcast(edges):
        joined = edges.join(F.broadcast(id_parents), "id").join(
            F.broadcast(root_parents), "root", "left"
        )
    else:
        with_id_parent = materialize(salted_join(edges, id_parents, ["id"]), "links")
        joined = salted_join(with_id_parent, root_parents, ["root"])
    src = F.expr("if(root = own, id, own)")
    dst = F.coalesce("above", "root")
    changed = F.expr("root != own OR above IS NOT NULL")
    updated = joined.select(
        F.greatest(src, dst).alias("id"),
        F.least(src, dst).alias("root"),
        changed.alias("changed"),
    )
    return (
        updated.filter("id != root")
        .groupBy("id", "root")
        .agg(F.max("changed").alias("changed"))
    )
