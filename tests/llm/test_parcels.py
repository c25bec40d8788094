from functools import partial

import numpy as np
import pyarrow as pa

from wardline.llm import arrays, parcels
from wardline.llm.tasks import prepare_workers


def test_sender_groups_are_used_only_above_direct_shard_limit(spark):
    assert [
        parcels.count_sender_groups(spark, n) for n in (1, 8192, 8193, 25_000_000)
    ] == [0, 0, 91, 5000]


def test_hot_key_is_aggregated_once_per_sender_group_without_overflow(spark):
    prepare_workers(spark)
    record_dtype = np.dtype([("key", "<u8"), ("count", "<u4")])
    max_count = 2**32 - 1
    router = parcels.ShardRouter(
        record_dtype, partial(arrays.shard_of, n_shards=100), n_teams=10
    )

    def send_counts(key, _):
        sender = key[0].as_py()
        return router.send(
            sender, np.array([(7, max_count), (1000 + sender, 1)], record_dtype)
        )

    def receive_counts(messages):
        records, _ = router.receive(messages)
        return pa.table(
            {name: records[name].astype(np.int64) for name in record_dtype.names}
        )

    messages_df = (
        spark.range(100).groupBy("id").applyInArrow(send_counts, parcels.MESSAGE_SCHEMA)
    )
    result = sorted(
        router.deliver(messages_df)
        .applyInArrow(receive_counts, "key long, count long")
        .collect()
    )
    assert result == [(7, 10 * max_count)] * 10 + [
        (1000 + sender, 1) for sender in range(100)
    ]
