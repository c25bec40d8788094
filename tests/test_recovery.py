"""Test recovery from executor loss. Only some map tasks rerun, so partitioning must be deterministic."""

import pytest
from pyspark.sql.functions import col

from tests.support import collect_tuples
from wardline.operators.joins import join_salted
from wardline.operators.sequences import KeyedSequence, sum_before


def simulate_shuffle_output_loss(spark):
    """Simulate executor loss by unregistering the first map output of each shuffle."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    location = spark_env.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().valuesIterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        if shuffle.numAvailableMapOutputs() > 0:
            shuffle.removeMapOutput(0, location)
    tracker.incrementEpoch()


def salted(rows):
    return join_salted(rows, rows.groupBy("key").count(), ["key"])


def sliced(rows):
    return KeyedSequence(rows, ["key"], [col("id")]).annotate(
        rows, earlier=sum_before(col("id"))
    )


@pytest.mark.parametrize("operator", [salted, sliced])
def test_result_is_unchanged_after_shuffle_output_loss(spark, as_if_large, operator):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(4_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 100) AS key"
    )
    result_df = operator(df.mapInArrow(count_rows, df.schema))
    initial_result = collect_tuples(result_df)
    initial_rows_read = rows_read.value
    simulate_shuffle_output_loss(spark)
    assert collect_tuples(result_df) == initial_result and len(initial_result) == 4_000
    assert 0 < rows_read.value - initial_rows_read < 4_000
