"""Shuffle large numbers of small records by batching them into one message row per sender and target.

With one Spark row per word or n-gram, row overhead would far exceed the payload. A target that responds to every record
in the order received can omit the keys, because the sender can reconstruct that order.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from wardline.llm import arrays
from wardline.session import IntSetting

# Maximum shard count for direct routing from senders to shards. Above it, relays pre-aggregate the records.
DIRECT_SHARDS = IntSetting("spark.wardline.llm.directShards", 8192)

MESSAGE_SCHEMA = (
    "target long, sender long, n_records long, compressed boolean, records binary"
)

_MIN_RECORDS_TO_COMPRESS = 64


def count_sender_groups(spark: SparkSession, n_shards: int) -> int:
    """Return the number of sender groups to use for ``n_shards`` shards, or 0 for direct routing."""
    return (
        math.ceil(math.sqrt(n_shards)) if n_shards > DIRECT_SHARDS.value(spark) else 0
    )


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to shards by key (their first field) and routes the responses back.

    With direct routing, the shard of a hot key can receive a record from every sender. If ``n_teams`` is nonzero,
    senders are split into that many groups, each with that many relays. Relays aggregate records by key: ``count`` is
    summed, and other fields come from the lowest sender id. With ``sqrt(n)`` groups for ``n`` senders, each task's
    fan-in is at most ``sqrt(n)``, and messages stay large regardless of the shard count.
    """

    record_type: np.dtype
    shards_of: Callable[[np.ndarray], np.ndarray]
    n_teams: int

    def send(self, sender: int, records: np.ndarray) -> pa.Table:
        return send(sender, self._first_stops(sender, self._keys(records)), records)

    def send_counts(self, records: np.ndarray) -> list[pa.RecordBatch]:
        """Send records that need no response.

        The sender id is the partition id, so a retried task can safely use different batch boundaries.
        """
        return self.send(TaskContext.get().partitionId(), records).to_batches()

    def deliver(self, requests: DataFrame) -> GroupedData:
        """Group messages by destination shard, routing them through relays if enabled."""

        def relay_requests(key, messages):
            merged, _ = self._merge(receive(messages, self.record_type)[0])
            return send(key[0].as_py(), self.shards_of(self._keys(merged)), merged)

        grouped = requests.groupBy("target")
        return (
            grouped.applyInArrow(relay_requests, MESSAGE_SCHEMA).groupBy("target")
            if self.n_teams
            else grouped
        )

    def receive(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the records delivered to a shard and the sender or relay to respond to for each."""
        return receive(messages, self._delivered_type)

    def bring_back(
        self, requests: DataFrame, responses: DataFrame, response_type: np.dtype
    ) -> DataFrame:
        """Route shard responses back to the original senders, with one response per record sent."""

        def fan_out(key, request_messages, response_messages):
            records, senders = receive(request_messages, self.record_type)
            merged, inverse_indices = self._merge(records)
            merged_responses = answers(
                response_messages, self.shards_of(self._keys(merged)), response_type
            )
            return send(key[0].as_py(), senders, merged_responses.take(inverse_indices))

        if not self.n_teams:
            return responses
        return (
            requests.groupBy("target")
            .cogroup(responses.groupBy("target"))
            .applyInArrow(fan_out, MESSAGE_SCHEMA)
        )

    def answers(
        self, messages: pa.Table, keys: np.ndarray, response_type: np.dtype
    ) -> np.ndarray:
        """Return one sender's responses in the order of the keys it sent."""
        return answers(messages, self._first_stops(0, keys), response_type)

    @property
    def _delivered_type(self) -> np.dtype:
        if not self.n_teams:
            return self.record_type
        return np.dtype(
            [
                ("count", "<u8") if field[0] == "count" else field
                for field in self.record_type.descr
            ]
        )

    def _keys(self, records: np.ndarray) -> np.ndarray:
        return records[self.record_type.names[0]]

    def _first_stops(self, sender: int, keys: np.ndarray) -> np.ndarray:
        shards = self.shards_of(keys)
        n_groups = self.n_teams
        return sender % n_groups * n_groups + shards % n_groups if n_groups else shards

    def _merge(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate records by key, returning the merged records and each input record's index into them."""
        key_columns = self._keys(records).reshape(len(records), -1).T
        order = arrays.stable_argsort(*key_columns)
        run_offsets = arrays.find_run_offsets(
            *(column[order] for column in key_columns)
        )
        merged = records.take(order[run_offsets[:-1]]).astype(self._delivered_type)
        if "count" in self.record_type.names:
            merged["count"] = arrays.reduce_segments(
                np.add, records["count"][order].astype(np.uint64), run_offsets
            )
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = arrays.segment_ids(run_offsets)
        return merged, inverse_indices


def send(sender: int, targets: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialize fixed-size records into one message per target."""
    order = arrays.stable_argsort(targets)
    targets = targets[order]
    records = records.take(order)
    offsets = arrays.find_run_offsets(targets)
    n_messages = len(offsets) - 1
    compressed = len(records) > _MIN_RECORDS_TO_COMPRESS * n_messages
    if compressed:
        # Transpose into byte planes to improve compression, since high bytes and sorted fields vary little.
        codec = pa.Codec("zstd", 1)
        planes = _view_as_bytes(records).T.copy()
        payloads = pa.array(
            [
                codec.compress(part.tobytes(), asbytes=True)
                for part in np.hsplit(planes, offsets[1:-1])
            ]
        )
    else:
        payloads = arrays.to_binary_array(records, offsets)
    return pa.table(
        {
            "target": targets[offsets[:-1]],
            "sender": np.full(n_messages, sender),
            "n_records": np.diff(offsets),
            "compressed": np.full(n_messages, compressed),
            "records": payloads,
        }
    )


def receive(messages: pa.Table, record_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into records and their sender ids, ordered by sender and then by send order."""
    messages = messages.sort_by("sender")
    sizes = messages["n_records"].to_numpy()
    compressed = messages["compressed"].to_numpy()
    offsets = arrays.lengths_to_offsets(sizes)
    records = np.empty(offsets[-1], record_type)
    uncompressed_records, _ = arrays.from_binary_array(
        messages["records"].filter(~compressed), record_type
    )
    records[np.repeat(~compressed, sizes)] = uncompressed_records
    codec = pa.Codec("zstd")
    record_bytes = _view_as_bytes(records)
    payloads = messages["records"].filter(compressed)
    for start, size, payload in zip(
        offsets[:-1][compressed].tolist(), sizes[compressed].tolist(), payloads
    ):
        planes = codec.decompress(payload.as_buffer(), size * records.itemsize)
        record_bytes[start : start + size] = (
            np.frombuffer(planes, np.uint8).reshape(-1, size).T
        )
    return records, np.repeat(messages["sender"].to_numpy(), sizes)


def answers(
    messages: pa.Table, targets: np.ndarray, record_type: np.dtype
) -> np.ndarray:
    """Return the responses to records sent to ``targets``, in the original record order."""
    responses = np.empty(len(targets), record_type)
    responses.put(
        arrays.stable_argsort(targets),
        receive(messages, record_type)[0].reshape(len(targets)),
    )
    return responses


def _view_as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)
