import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import assert_same_rows, get_query_plan, collect_tuples
from wardline.operators.components import connected_components
from wardline.operators.cooccurrence import find_frequent_pairs
from wardline.operators.hot_keys import find_hot_keys
from wardline.operators.itemsets import find_frequent_itemsets
from wardline.operators.joins import join_lookup, join_null_safe, join_salted
from wardline.operators.sequences import (
    KeyedSequence,
    lead,
    max_before,
    lag,
    sum_before,
)


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, of which a third share one hot key and another third have a null key."""
    return spark.range(6_000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "id * 7919 % 6007 AS time",
        "if(id % 7 < 3 AND id > 3000, id, NULL) AS amount",
    )


def test_small_table_has_no_hot_keys(skewed):
    assert find_hot_keys(skewed, ["key"]) is None


def test_uniformly_distributed_keys_are_not_hot(skewed, as_if_large):
    assert find_hot_keys(skewed, ["time"]) is None


def test_hot_keys_are_split_into_small_contiguous_slices(skewed, as_if_large):
    hot_keys = find_hot_keys(skewed, ["key"], [col("time")])
    slices_df = (
        skewed.filter(hot_keys.is_hot)
        .groupBy("key", hot_keys.slice_no)
        .agg(F.min("time"), F.max("time"), count("*"))
    )
    slice_stats = collect_tuples(slices_df)
    assert {key for key, *_ in slice_stats} == {"hot", None}
    assert max(size for *_, size in slice_stats) < 6_000 / 12
    assert all(
        a[3] < b[2] for a, b in zip(slice_stats, slice_stats[1:]) if a[0] == b[0]
    )


def test_sliced_windows_match_native_windows(skewed, as_if_large):
    amount, time = col("amount"), col("time")
    sliced_df = KeyedSequence(skewed, ["key"], [time]).annotate(
        skewed,
        total=sum_before(amount),
        top=max_before(amount),
        last=lag(time),
        next=lead(time),
    )
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "total": F.sum(amount).over(preceding_window),
            "top": F.max(amount).over(preceding_window),
            "last": F.lag(time).over(window),
            "next": F.lead(time).over(window),
        }
    )
    assert "Broadcast" not in get_query_plan(sliced_df)
    assert_same_rows(sliced_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_null_safe_join(spark, skewed, as_if_large, how):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("1", 4), ("absent", 5)],
        "key string, x int",
    )
    salted_df = join_salted(skewed, right_df, ["key"], how)
    assert "_salt" in get_query_plan(salted_df)
    assert_same_rows(salted_df, join_null_safe(skewed, right_df, ["key"], how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    joined_df = join_salted(
        skewed,
        spark.createDataFrame([("hot", 1)], "key string, x int"),
        ["key"],
        "inner",
    )
    assert joined_df.select(spark_partition_id()).distinct().count() > 2


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.wardline.broadcastBytes": 10_000,
        }
    )
    small_df, large_df = (
        spark.range(10).selectExpr("string(id) AS key", f"repeat('x', {n}) AS text")
        for n in (1, 2_000)
    )
    assert "BroadcastHashJoin" in get_query_plan(join_lookup(skewed, small_df, ["key"]))
    assert "Broadcast" not in get_query_plan(join_lookup(skewed, large_df, ["key"]))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1_000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2_500, n) for n in range(2_000, 2_300)),
        (9_999, 9_999),
    ]
    edges += [
        (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300)) for _ in range(150)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_tuples(
            connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
        )
        == expected
    )


@pytest.mark.parametrize("min_groups", [1, 5])
def test_frequent_pairs_match_brute_force_counts(spark, min_groups):
    rng = random.Random(4)
    groups = [
        rng.sample(range(40), size) for size in [40, 38, 30, 30, 25, 16, 8] + [3] * 60
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    actual_df = find_frequent_pairs(
        spark.createDataFrame(rows, "group int, item int"), min_groups, tile_size=8
    )
    assert collect_tuples(actual_df) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_groups
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(5)
    baskets = [
        (items, rng.randint(1, 9), rng.randint(0, 3))
        for items in rng.sample(range(128), 50)
    ]
    baskets_by_itemset = {
        itemset: [b for b in baskets if b[0] & itemset == itemset]
        for itemset in range(1, 128)
    }
    totals = [
        (itemset, sum(b[1] for b in matches), sum(b[2] for b in matches))
        for itemset, matches in baskets_by_itemset.items()
    ]
    actual_df = find_frequent_itemsets(
        spark.createDataFrame(baskets, "items int, n bigint, other bigint"), 7, "n", 25
    )
    assert collect_tuples(actual_df) == [row for row in totals if row[1] >= 25]
