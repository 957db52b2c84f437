"""Near-duplicate detection: tensored MinHash LSH generates candidates, which are verified on full shingle sets.

Buckets are never expanded into all pairs. Identical shingle sets are first deduplicated into one node. Each
node that shares a bucket is then compared with a single pivot, the best-connected node in its buckets. This
resolves every bucket whose members all link to the same pivot. Members of the other buckets are passed to
`set_links`, which finds their remaining links exactly, so LSH is the only source of false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bateia.llm.batches import select_id_and_text, map_batches, text_or_empty
from bateia.llm.minhash import Tensoring, build_shingle_sets
from bateia.llm.set_links import meets_jaccard_threshold, find_remaining_links
from bateia.llm.stages import build_bloom_filter, stage
from bateia.operators.components import connected_components
from bateia.operators.joins import attach_lookup, drop_orphans, splittable_join
from bateia.operators.shape import aggregate, project
from bateia.storage.scratch import keeping_only_last

_ROW_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class NearDuplicates:
    """Links texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` is a single
    shingle; null texts and texts without words are never linked. The LSH false negative rate is at most
    `miss_rate` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.miss_rate > 0):
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and the miss rate above 0"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the group) and `kept` for each row.

        `kept` is true where `doc_id` equals `component_id`. Rows are linked by text only, so duplicate rows get
        the same result and sharing an id does not link two rows. Null ids sort last. Other columns are ignored.
        """
        leader_id = F.col("leader.doc_id")
        with_leaders = self._with_leaders(documents)
        return project(
            with_leaders,
            "doc_id",
            "n_shingles",
            component_id=leader_id,
            kept=leader_id.eqNullSafe(F.col("doc_id")),
        )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, with all its columns. Identical rows are deduplicated."""
        with keeping_only_last(documents.sparkSession):
            with_leaders = self._with_leaders(documents)
            leaders = stage(
                project(
                    with_leaders, key=F.struct("leader.doc_id", "leader.version")
                ).distinct()
            )
        # Deduplicate and join on the same null-safe key so the texts are shuffled only once.
        join_key = F.struct("doc_id", F.xxhash64(text_or_empty("text"))).cast(
            leaders.schema["key"].dataType
        )
        deduplicated = project(
            documents, key=join_key, row=F.struct("*")
        ).dropDuplicates(["key"])
        return deduplicated.join(leaders, "key", "left_semi").select("row.*")

    def _with_leaders(self, documents: DataFrame) -> DataFrame:
        texts = select_id_and_text(documents).withColumn("version", F.xxhash64("text"))
        schema = "doc_id long, version long, n_shingles long, digest binary, halves array<long>"
        signatures = stage(map_batches(texts, self._sign, schema))
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *_ROW_KEY)
        deduplicated = aggregate(
            signatures.filter("n_shingles > 0"),
            ["digest"],
            first=F.min(sort_key),
            halves=F.min("halves"),
        )
        nodes = stage(deduplicated.withColumn("node", F.monotonically_increasing_id()))

        members = _get_bucket_members(nodes)
        candidates = stage(
            drop_orphans(nodes, members, "node").select(
                "node", "first.doc_id", "first.version"
            )
        )
        prefiltered = texts.filter(build_bloom_filter(candidates, "version"))
        candidate_texts = splittable_join(
            prefiltered, candidates, _ROW_KEY, "inner", null_safe=True
        ).dropDuplicates(["node"])
        shingle_sets = stage(
            map_batches(
                candidate_texts.select("node", "text"),
                self._shingle,
                "node long, shingles array<long>",
            )
        )
        roots = connected_components(
            _find_verified_links(members, shingle_sets, Fraction(str(self.threshold))),
            "node",
            "other",
        )

        with_roots = attach_lookup(nodes, roots, "node").withColumn(
            "root", F.coalesce("root", "node")
        )
        leaders = attach_lookup(
            with_roots, aggregate(with_roots, ["root"], leader=F.min("first")), "root"
        )
        with_leaders = attach_lookup(
            signatures, leaders.select("digest", "leader"), "digest"
        )
        return project(
            with_leaders, "doc_id", "n_shingles", leader=F.coalesce("leader", sort_key)
        )

    def _sign(self, batch: pa.RecordBatch) -> Sequence:
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        digests = [
            xxh3_128_digest(shingle_sets.data[start:end])
            for start, end in pairwise(shingle_sets.offsets.tolist())
        ]
        half_keys = Tensoring.for_threshold(self.threshold, self.miss_rate).halves(
            shingle_sets
        )
        return (
            batch["doc_id"],
            batch["version"],
            np.diff(shingle_sets.offsets),
            digests,
            half_keys.to_lists(),
        )

    def _shingle(self, batch: pa.RecordBatch) -> Sequence:
        return (
            batch["node"],
            build_shingle_sets(batch["text"], self.shingle_words).to_lists(),
        )


def _drop_singleton_buckets(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once and add the bucket `size`."""
    return splittable_join(
        df, aggregate(df, [key], size=F.count("*")).filter("size > 1"), key, "inner"
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and `size` for multi-node buckets, first pruning unique half keys, which cannot form one."""
    shared_halves = _drop_singleton_buckets(
        nodes.select("node", F.explode("halves").alias("half")), "half"
    )
    halves_by_node = aggregate(shared_halves, ["node"], halves=F.collect_list("half"))
    low_halves, high_halves = (
        F.expr(f"filter(halves, half -> half & 1 = {side})") for side in (0, 1)
    )
    split_halves = project(halves_by_node, "node", lows=low_halves, highs=high_halves)
    half_pairs = split_halves.withColumn("low", F.explode("lows")).withColumn(
        "high", F.explode("highs")
    )
    return stage(
        _drop_singleton_buckets(
            project(half_pairs, "node", bucket=F.xxhash64("low", "high")), "bucket"
        )
    )


def _find_verified_links(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (`node`, `other`) edges that connect all similar nodes in each bucket."""
    scored = attach_lookup(
        members, aggregate(members, ["node"], contacts=F.sum("size")), "node"
    )
    bucket_pivots = aggregate(
        scored, ["bucket"], best=F.max(F.struct("contacts", "node"))
    )
    node_pivots = aggregate(
        attach_lookup(members, bucket_pivots, "bucket"),
        ["node"],
        other=F.max("best")["node"],
    )
    pairs = attach_lookup(node_pivots.filter("node != other"), shingle_sets, "node")
    pairs = attach_lookup(
        pairs, project(shingle_sets, other="node", theirs="shingles"), "other"
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs"))
    total_size = F.size("shingles") + F.size("theirs")
    is_similar = meets_jaccard_threshold(
        intersection_size.cast("long"), total_size.cast("long"), threshold
    )
    pivot_links = stage(pairs.filter(is_similar).select("node", "other"))

    labelled = project(
        attach_lookup(members, pivot_links, "node"),
        "node",
        "bucket",
        label=F.coalesce("other", "node"),
    )
    mixed_buckets = aggregate(
        labelled, ["bucket"], is_mixed=F.min("label") != F.max("label")
    ).filter("is_mixed")
    unresolved = (
        drop_orphans(labelled, mixed_buckets, "bucket")
        .select("node", "label")
        .distinct()
    )
    return pivot_links.unionByName(
        find_remaining_links(
            stage(attach_lookup(unresolved, shingle_sets, "node")), threshold
        )
    )
