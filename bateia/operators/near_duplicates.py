"""Find near-duplicate texts at edit distance one by hash matching instead of all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bateia.operators.joins import attach_lookup
from bateia.operators.shape import aggregate, project


def one_edit_links(
    texts: DataFrame, node_col: str, block_col: str, text_col: str
) -> DataFrame:
    """Return `node`-`hub` edges that connect texts in a block if and only if a chain of single edits does.

    `texts` must have one row per blocking key and text. Each text is hashed in full and once per
    single-character deletion. Texts that match after deleting the same position differ by one substitution;
    a text that equals another's deletion variant differs by one insertion. Matching texts are linked to one
    representative (`hub`), which gives the same connectivity as linking all pairs, and each edge is verified
    against the actual texts. A variant's group size is bounded by its length times the alphabet size,
    regardless of block size.
    """
    texts = project(texts, node=node_col, block=block_col, text=text_col)
    full_text_node = F.min(F.when(F.col("gap") == 0, F.col("node"))).over(
        Window.partitionBy("digest")
    )
    hub = F.coalesce(
        full_text_node, F.min("node").over(Window.partitionBy("digest", "gap"))
    )
    matches = project(_hash_deletion_variants(texts), "node", "gap", hub=hub).filter(
        F.col("node") != F.col("hub")
    )
    candidate_edges = aggregate(matches, ["node", "hub"], gap=F.min("gap"))

    hubs = project(texts, hub="node", hub_block="block", hub_text="text")
    pairs = attach_lookup(attach_lookup(candidate_edges, texts, "node"), hubs, "hub")
    is_one_edit = _delete_char("text").isin(F.col("hub_text"), _delete_char("hub_text"))
    return pairs.filter(
        F.col("block").eqNullSafe(F.col("hub_block")) & is_one_edit
    ).select("node", "hub")


def _delete_char(text_col: str) -> Column:
    return F.concat(
        F.left(text_col, F.col("gap") - 1), F.substr(text_col, F.col("gap") + 1)
    )


def _hash_deletion_variants(texts: DataFrame) -> DataFrame:
    """Compute a `digest` of the blocking key and text for each `node` and deleted position `gap` (0: no deletion).

    A digest is the XOR of the hashes of all (character, position) pairs. Characters after the deletion shift
    left by one, so all digests of a text can be derived from two cumulative XORs in time linear in its length.
    """
    chars = F.concat(
        F.array(F.lit("")), F.regexp_extract_all("text", F.lit("(?s)."), 0)
    )
    partitioned_df = texts.repartition("node")
    chars_df = partitioned_df.select(
        "node",
        F.xxhash64("block").alias("seed"),
        F.posexplode(chars).alias("gap", "letter"),
    )
    position = F.col("gap")
    node_window = Window.partitionBy("node")
    char_hash, shifted_hash = (
        F.when(position > 0, F.xxhash64("letter", position - shift)).otherwise(0)
        for shift in (0, 1)
    )
    running_window = node_window.orderBy("gap").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_hash = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        F.bit_xor(shifted_hash)
        .over(node_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
    )
    digest = F.when(position == 0, F.bit_xor(char_hash).over(node_window)).otherwise(
        prefix_hash.bitwiseXOR(suffix_hash)
    )
    return project(chars_df, "node", "gap", digest=digest.bitwiseXOR(F.col("seed")))
