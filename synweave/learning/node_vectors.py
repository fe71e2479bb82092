"""Dense node embeddings via iterated random projection (based on Chen et al., 2019).

Each node starts with a pseudo-random vector that is repeatedly averaged with its neighbours', so
nodes in the same community converge while unrelated nodes stay nearly orthogonal. Unlike skip-gram
training, this needs no centralised model: each iteration is a join and a sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.operators.edges import to_bidirectional_edges, link_degrees
from synweave.operators.joins import hub_join
from synweave.scratch import materialize, release


def embed_nodes(
    links: DataFrame, dimensions: int = 32, iterations: int = 3
) -> DataFrame:
    """Return ``(node, neighbours, vector)`` per node of the distinct links, with unit vectors."""
    links = materialize(links)
    dim_cols = [f"x{i}" for i in range(dimensions)]
    nodes = materialize(link_degrees(links).toDF("node", "neighbours"))
    adjacency = to_bidirectional_edges(links, ("node", "near")).union(
        nodes.select("node", "node")
    )

    vectors = nodes.selectExpr(
        "*", *(f"xxhash64(node, '{dim}') / pow(2, 63) AS {dim}" for dim in dim_cols)
    )
    norm_expr = f"sqrt({' + '.join(f'{dim} * {dim}' for dim in dim_cols)}) AS length"
    for _ in range(iterations):
        # Downweight by degree so that a hub doesn't dominate all of its neighbours' embeddings.
        messages = vectors.selectExpr(
            "node AS near",
            *(f"{dim} / sqrt(neighbours + 1) AS {dim}" for dim in dim_cols),
        )
        sums = (
            hub_join(adjacency, messages, ["near"])
            .groupBy("node")
            .agg(
                F.expr("count(*) - 1 AS neighbours"),
                *(F.expr(f"sum({x}) AS {x}") for x in dim_cols),
            )
        )
        normalised = sums.selectExpr("*", norm_expr).selectExpr(
            "node", "neighbours", *(f"{dim} / length AS {dim}" for dim in dim_cols)
        )
        previous = vectors
        vectors = materialize(normalised)
        release(previous)
    return vectors.select("node", "neighbours", F.array(*dim_cols).alias("vector"))
