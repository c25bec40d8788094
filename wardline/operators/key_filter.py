"""A split-block Bloom filter of join keys, stored as a DataFrame small enough to broadcast when the keys are not.

Each key hashes to one block and sets one bit in each of the block's eight words. There are no false negatives.
The false positive rate is about 0.1%, or higher if the filter is shrunk to fit the broadcast threshold.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from wardline.session import BROADCAST_BYTES
from wardline.storage import materialize

_BIT_MASK_EXPRS = {
    f"_word_{i}": f"shiftleft(1L, int(shiftright(_key_hash, {6 * i}) & 63))"
    for i in range(8)
}

# Broadcast size of one block, including its ID and hash table entry.
_BLOCK_BYTES = 96
_KEYS_PER_BLOCK = 32
# Above this load, most absent keys would be false positives.
_MAX_KEYS_PER_BLOCK = 160


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by materialized blocks. Empty blocks are omitted."""

    keys: Sequence[str]
    blocks: DataFrame
    n_blocks: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle.

        The key columns must have the same types as those used to build the filter.
        """
        joined = _assign_blocks(df, self.keys, self.n_blocks).join(
            broadcast(self.blocks), "_block", "left"
        )
        might_contain = expr(
            " AND ".join(
                f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
            )
        ).eqNullSafe(True)
        temp_columns = ("_key_hash", "_block", *_BIT_MASK_EXPRS)
        return joined.filter(might_contain).drop(*temp_columns), joined.filter(
            ~might_contain
        ).drop(*temp_columns)


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> BloomFilter | None:
    """Build a Bloom filter of the keys, including nulls; return None if no useful filter can be broadcast."""
    n_keys = max(1, df.count())
    n_blocks = min(
        math.ceil(n_keys / _KEYS_PER_BLOCK),
        BROADCAST_BYTES.value(df.sparkSession) // _BLOCK_BYTES,
    )
    if n_keys > n_blocks * _MAX_KEYS_PER_BLOCK:
        return None
    words = (
        expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASK_EXPRS.items()
    )
    blocks = _assign_blocks(df, keys, n_blocks).groupBy("_block").agg(*words)
    return BloomFilter(keys, materialize(blocks, "key-filter"), n_blocks)


def _assign_blocks(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    return hashed.withColumn("_block", pmod(xxhash64("_key_hash"), lit(n_blocks)))
