"""Exact co-occurrence counts of frequent item pairs, for skewed data where a few groups contain nearly every item."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
)

from wardline.operators.joins import join_lookup
from wardline.session import shuffle_partitions
from wardline.storage import materialize

_MASK_BITS = 63


def find_frequent_pairs(
    memberships: DataFrame, min_support: int, tile_size: int = 128
) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in at least ``min_support`` groups, with ``n_both``, ``n_a``, ``n_b``.

    ``memberships`` must be a materialized DataFrame of distinct, non-null ``group`` and ``item`` pairs. Three
    optimisations reduce the cost while keeping the result exact:

    * items in fewer than ``min_support`` groups cannot be in a frequent pair, so they are pruned first;
    * the ``min_support - 1`` largest groups cannot make a pair frequent by themselves, so their pairs are never
      enumerated. Each item has a bitmask of these groups, and the number of shared bits is added to a pair's count;
    * other groups are split into tiles of ``tile_size`` items, so no row or task explodes an entire large group.
    """
    ranked = _rank_largest_groups(memberships, min(min_support - 1, _MASK_BITS))
    items = ranked.groupBy("item").agg(
        count("*").alias("n"),
        bit_or(expr("if(rank > 0, shiftleft(1L, rank - 1), 0)")).alias("wide"),
    )
    items = materialize(items.filter(col("n") >= min_support), "frequent-items")

    pruned = join_lookup(
        ranked.filter(col("rank") == 0), items.select("item"), ["item"], "left_semi"
    )
    pairs = materialize(_count_pairs(pruned, tile_size), "pairs")
    for suffix in ("a", "b"):
        pairs = join_lookup(
            pairs,
            items.toDF(f"item_{suffix}", f"n_{suffix}", f"wide_{suffix}"),
            [f"item_{suffix}"],
            "inner",
        )
    n_both = col("n_listed") + bit_count(col("wide_a").bitwiseAND(col("wide_b")))
    return pairs.select(
        "item_a", "item_b", n_both.alias("n_both"), "n_a", "n_b"
    ).filter(col("n_both") >= min_support)


def _rank_largest_groups(memberships: DataFrame, n_groups: int) -> DataFrame:
    """Add a ``rank`` column: 1 to ``n_groups`` for the groups with the most items, and 0 for all others."""
    largest_groups = (
        memberships.groupBy("group").count().sort(desc("count"), "group").take(n_groups)
    )
    ranks = (
        when(col("group") == row.group, rank)
        for rank, row in enumerate(largest_groups, start=1)
    )
    return memberships.withColumn("rank", coalesce(*ranks, lit(0)))


def _count_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Count item pairs, generating within-tile pairs locally and repartitioning to distribute cross-tile pairs."""
    item_index = row_number().over(Window.partitionBy("group").orderBy("item")) - 1
    tiles = materialize(
        memberships.withColumn("tile", floor(item_index / tile_size))
        .groupBy("group", "tile")
        .agg(sort_array(collect_list("item")).alias("items")),
        "tiles",
    )
    within_tile_pairs = tiles.select(
        "items", posexplode("items").alias("place", "item_a")
    ).select(
        "item_a", explode(F.slice("items", col("place") + 2, tile_size)).alias("item_b")
    )
    left_tiles = tiles.filter(size("items") == tile_size)
    right_tiles = tiles.filter(col("tile") > 0).toDF(
        "group", "later_tile", "later_items"
    )
    cross_tile_pairs = (
        left_tiles.join(right_tiles.hint("merge"), "group")
        .filter(col("tile") < col("later_tile"))
        .repartition(
            shuffle_partitions(memberships.sparkSession), "group", "tile", "later_tile"
        )
        .select(explode("items").alias("item_a"), "later_items")
        .select("item_a", explode("later_items").alias("item_b"))
    )
    return (
        within_tile_pairs.union(cross_tile_pairs)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("n_listed"))
    )
