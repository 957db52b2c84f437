"""Exact similarity links between candidate sets, without materializing all pairs in a group.

Prefix filtering: two similar sets must share one of their rarest shingles (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008). This separates texts that only share boilerplate. The remaining
clusters are split into blocks of bounded size, and each block pair (tile) is compared by matrix multiplication.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.llm.arrays import run_offsets
from bateia.llm.batches import Packed, map_groups
from bateia.llm.minhash import count_pairwise_intersections
from bateia.llm.stages import stage
from bateia.operators.components import connected_components
from bateia.operators.joins import attach_lookup, splittable_join
from bateia.operators.shape import aggregate, project

BLOCK_SHINGLES = 1 << 18

# Fixed overhead added to each set's size, which also bounds the number of sets in a block.
_SET_OVERHEAD = 384

Numbers = TypeVar("Numbers", Column, np.ndarray)


def meets_jaccard_threshold(
    overlap: Numbers, total_size: Numbers, threshold: Fraction
) -> Numbers:
    """Test the Jaccard threshold using exact integer arithmetic. `total_size` is the sum of both set sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def find_remaining_links(
    sets: DataFrame, threshold: Fraction, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return edges (`node`, `other`) that connect all similar sets, given rows of `node`, `label` and `shingles`.

    Nodes with the same label are known to be connected and need not be compared with each other.
    """
    roots = connected_components(_link_by_rare_shingles(sets, threshold), "node", "hub")
    clusters = roots.unionByName(project(roots, node="root", root="root").distinct())
    clustered = stage(splittable_join(sets, clusters, "node", "inner"))
    tiles = _assign_tiles(clustered, block_shingles)
    return stage(
        map_groups(
            tiles,
            "tile",
            partial(_link_tiles, threshold),
            "node long, other long",
            "shingles",
        )
    )


def _link_by_rare_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Link each node to the `hub` (minimum node) of each of its shingles that passes the prefix filter."""
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = aggregate(postings, ["shingle"], frequency=F.count("*")).filter(
        "frequency > 1"
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    shared = aggregate(
        splittable_join(postings, frequencies, "shingle", "inner"),
        ["node"],
        shared=by_frequency,
    )
    with_sizes = attach_lookup(
        shared,
        project(sets, "node", "label", size=F.size("shingles").cast("long")),
        "node",
    )
    exploded_shingles = F.posexplode("shared").alias("rarer", "shingle")
    ranked = project(
        with_sizes, "node", "label", "size", exploded_shingles, n=F.size("shared")
    )
    max_overlap = (F.col("n") - F.col("rarer")).cast("long")
    prefixes = stage(
        ranked.filter(
            meets_jaccard_threshold(max_overlap, F.col("size") + max_overlap, threshold)
        )
    )

    with_min_size = attach_lookup(
        prefixes, aggregate(prefixes, ["shingle"], smallest=F.min("size")), "shingle"
    )
    candidates = with_min_size.filter(
        meets_jaccard_threshold(
            max_overlap, F.col("size") + F.col("smallest"), threshold
        )
    )
    hubs = aggregate(
        candidates,
        ["shingle"],
        hub=F.min("node"),
        is_mixed=F.min("label") != F.max("label"),
    )
    return splittable_join(candidates, hubs.filter("is_mixed"), "shingle", "inner")


def _assign_tiles(clustered: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each set to its block pairs, skipping pairs where both blocks have the cluster's dominant label."""
    weights = aggregate(
        clustered, ["root", "label"], weight=F.sum(F.size("shingles") + _SET_OVERHEAD)
    )
    block_counts = aggregate(
        weights,
        ["root"],
        main=F.max(F.struct("weight", "label"))["label"],
        main_blocks=F.ceil(F.max("weight") / block_shingles),
        loose_blocks=F.ceil((F.sum("weight") - F.max("weight")) / block_shingles),
    )
    blocks = attach_lookup(clustered, block_counts, "root").selectExpr(
        "root",
        "node",
        "shingles",
        "IF(label = main, loose_blocks + pmod(hash(node), main_blocks), pmod(hash(node), loose_blocks)) AS own",
        "explode(sequence(0, loose_blocks + IF(label = main, 0, main_blocks) - 1)) AS partner",
    )
    tile = F.xxhash64("root", F.least("own", "partner"), F.greatest("own", "partner"))
    return project(blocks, "node", "shingles", tile=tile)


def _link_tiles(threshold: Fraction, batch: pa.RecordBatch) -> Sequence:
    """Link each node to the first node of its connected component within its tile, omitting self-loops."""
    nodes, root_indices = batch["node"].to_numpy(), []
    for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
        sets = Packed.of(batch["shingles"][start:end])
        sizes = np.diff(sets.offsets)
        root_indices.append(
            start
            + _find_connected_components(
                meets_jaccard_threshold(
                    count_pairwise_intersections(sets),
                    sizes + sizes[:, None],
                    threshold,
                )
            )
        )
    roots = nodes[np.concatenate(root_indices)]
    return nodes[nodes != roots], roots[nodes != roots]


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for node in range(len(roots)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
