"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size rather than with its diameter, and the edge count never
increases. A node's neighbours are only aggregated and joined, never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, project, union_all
from bateia.storage.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots have no row of their own."""
    directed_edges = project(
        edges, node=F.greatest(src_col, dst_col), root=F.least(src_col, dst_col)
    )
    current_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], smallest=F.min("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = attach_lookup(edges, _min_neighbours(edges), {"root": "node"})
    return project(joined, "node", root=F.coalesce("smallest", "root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = attach_lookup(edges, _min_neighbours(edges), "node")
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return project(joined, node=node, root="smallest").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = union_all(
        [
            project(edges, "node", has_root=F.lit(1)),
            project(edges, node="root", has_root=F.lit(0)),
        ]
    )
    degrees = aggregate(
        endpoints, ["node"], has_root=F.max("has_root"), links=F.count("*")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("links") > 1)).isEmpty()
