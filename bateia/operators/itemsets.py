"""Exact level-wise mining of frequent itemsets up to a maximum size.

MLlib's FPGrowth cannot limit itemset size, and a few copies of one large basket make its output
exponential. This module follows AprioriTid (Agrawal and Srikant, 1994): a basket generates a candidate
only if it contains two frequent itemsets that differ in their last item. Items are encoded in order of
ascending support, so a popular item sorts last and is never extended.

Two further optimizations handle large baskets. The largest, at most `min_support - 1` of them, are never
expanded: every frequent itemset also occurs in another basket, and a per-item bitmask adds their support.
All other large baskets are split into blocks to distribute the work across tasks of bounded size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bateia.functions.numbers import zero_if_null
from bateia.operators.joins import attach_lookup, splittable_join
from bateia.operators.shape import aggregate, project, union_all
from bateia.storage.scratch import materialize

BLOCK_ITEMS = 64
_MASK_BITS = 63


def frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    max_size: int,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` items that occur in at least `min_support` baskets.

    Returns the sorted `items`, their `support` and their `lift` relative to item independence.
    """
    if min_support < 1 or max_size < 2:
        raise ValueError("min_support must be at least 1 and max_size at least 2")
    df = materialize(project(df, basket=basket_col, item=item_col).dropna().distinct())
    basket_sizes = materialize(aggregate(df, ["basket"], width=F.count("*")))
    large_baskets = basket_sizes.filter(F.col("width") > block_items)
    largest_basket_ids = [
        row.basket
        for row in large_baskets.orderBy(F.desc("width"), "basket").take(
            min(min_support - 1, _MASK_BITS)
        )
    ]
    items = materialize(_encode_frequent_items(df, largest_basket_ids, min_support))

    encoded_df = splittable_join(
        df.filter(~F.col("basket").isin(largest_basket_ids)), items, "item", "inner"
    )
    occurrences = project(
        attach_lookup(encoded_df, large_baskets, "basket"),
        "basket",
        "code",
        "mask",
        blocks=F.coalesce(F.ceil(F.col("width") / block_items), F.lit(1)).cast("int"),
    )
    levels, prefix_cols = [], []
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(occurrences, prefix_cols, f"code_{size - 1}")
        prefix_cols = [*prefix_cols, f"code_{size - 1}"]
        counts = aggregate(
            candidates,
            [*prefix_cols, "code", "mask"],
            support=F.count("*") + F.bit_count("mask"),
        )
        frequent_df = materialize(
            counts.filter(F.col("support") >= min_support).drop("mask")
        )
        levels.append(
            project(frequent_df, "support", codes=F.array(*prefix_cols, "code"))
        )
        occurrences = splittable_join(
            candidates, frequent_df, [*prefix_cols, "code"], "left_semi"
        )
    return _decode_with_lift(union_all(levels), items, basket_sizes.count())


def _encode_frequent_items(
    df: DataFrame, largest_basket_ids: list, min_support: int
) -> DataFrame:
    """Assign each frequent item a `code` in ascending support order and a `mask` of the largest baskets it is in."""
    basket_bit = F.coalesce(
        *(
            F.when(F.col("basket") == basket_id, 1 << i)
            for i, basket_id in enumerate(largest_basket_ids)
        ),
        F.lit(0),
    )
    counts = aggregate(
        df,
        ["item"],
        baskets=F.count("*"),
        mask=zero_if_null(F.bit_or(basket_bit.cast("bigint"))),
    )
    frequent_df = counts.filter(F.col("baskets") >= min_support)
    return frequent_df.orderBy("baskets", "item").withColumn(
        "code", F.monotonically_increasing_id()
    )


def _extend_itemsets(
    occurrences: DataFrame, prefix_cols: list[str], new_prefix_col: str
) -> DataFrame:
    """Generate candidates one item larger by pairing a basket's frequent itemsets that share `prefix_cols`.

    Each pair of blocks in a basket, including a block paired with itself, generates only the candidates
    that span exactly those blocks. A normal-sized basket has one block and therefore one block pair.
    """
    block = F.pmod(F.hash("code"), F.col("blocks"))
    other_block = F.col("other_block")
    replicated_df = occurrences.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_pairs = aggregate(
        replicated_df.withColumns(
            {
                "low": F.least(block, other_block),
                "high": F.greatest(block, other_block),
                "block": block,
            }
        ),
        ["basket", "blocks", *prefix_cols, "low", "high"],
        members=F.sort_array(F.collect_list(F.struct("code", "mask", "block"))),
    )
    block_pairs = materialize(block_pairs.filter(F.size("members") > 1))
    first_items = block_pairs.select(
        "*", F.posexplode("members").alias("place", "first")
    )
    item_pairs = first_items.withColumn(
        "second", F.explode(F.slice("members", F.col("place") + 2, F.size("members")))
    )
    spans_block_pair = (F.col("low") == F.col("high")) | (
        F.col("first.block") != F.col("second.block")
    )
    return project(
        item_pairs.filter(spans_block_pair),
        "basket",
        "blocks",
        *prefix_cols,
        F.col("first.code").alias(new_prefix_col),
        code="second.code",
        mask=F.col("first.mask").bitwiseAND(F.col("second.mask")),
    )


def _decode_with_lift(
    itemsets: DataFrame, items: DataFrame, basket_count: int
) -> DataFrame:
    members = attach_lookup(
        itemsets.withColumn("code", F.explode("codes")), items, "code"
    )
    decoded_df = aggregate(
        members,
        ["codes", "support"],
        items=F.sort_array(F.collect_list("item")),
        lift=F.try_divide("support", F.lit(basket_count))
        / F.product(F.try_divide("baskets", F.lit(basket_count))),
    )
    return decoded_df.select("items", "support", "lift")
