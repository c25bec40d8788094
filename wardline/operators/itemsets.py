"""Frequent itemset mining over weighted baskets.

Spark's FP-growth supports neither weights nor additional measures, so it would have to scan every row instead of the
few distinct baskets, and could not aggregate other measures per itemset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from wardline.operators.joins import join_lookup
from wardline.operators.reshape import union_all
from wardline.storage import materialize


def find_frequent_itemsets(
    baskets: DataFrame, n_items: int, weight_column: str, min_support: int
) -> DataFrame:
    """Return all non-empty itemsets with a total basket weight of at least ``min_support``, with summed measures.

    ``baskets`` has one row per distinct ``items`` bitmask, so an itemset matches at most ``2 ** n_items``
    baskets regardless of data volume. All other columns are measures. Candidates are generated level by level,
    extending only frequent itemsets by one item.
    """
    measures = [name for name in baskets.columns if name != "items"]
    subset, item = col("subset"), col("item")
    occurrences = baskets.withColumn("subset", lit(0))
    levels = []
    while not levels or not levels[-1].isEmpty():
        # Only add items greater than all current members, so each itemset is generated exactly once.
        candidates = (
            occurrences.withColumn(
                "item", explode(lit([1 << bit for bit in range(n_items)]))
            )
            .filter((item > subset) & (item.bitwiseAND(col("items")) != 0))
            .select("items", *measures, (subset + item).alias("subset"))
        )
        totals = candidates.groupBy("subset").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        levels.append(
            materialize(totals.filter(col(weight_column) >= min_support), "item-sets")
        )
        occurrences = materialize(
            join_lookup(
                candidates, levels[-1].select("subset"), ["subset"], "left_semi"
            ),
            "baskets",
        )
    return union_all(levels).withColumnRenamed("subset", "items")
