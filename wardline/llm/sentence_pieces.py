"""Encode and decode a corpus using a SentencePiece model compiled to a transducer."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from wardline.llm import arrays
from wardline.llm.piece_transducer import PieceTransducer
from wardline.llm.tasks import BLOCK_BYTES, map_texts, prepare_workers, to_structs
from wardline.llm.words import TokenIdCache

_BYTES_PER_ID = 4


def with_piece_ids(
    docs: DataFrame, transducer: PieceTransducer, verify: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids SentencePiece would produce for the full text, without special tokens.

    ``ids`` is null for null text and empty for empty text. Identical texts produce identical ids. If ``verify`` is set,
    the ids are decoded in the same pass, and ``round_trip`` indicates whether the result matches the original text
    (true for null text). Other columns are preserved unless an output column has the same name. Empty input yields
    empty output.
    """
    spark = docs.sparkSession
    transducer_bc = spark.sparkContext.broadcast(transducer)
    limit = BLOCK_BYTES.value(spark)
    cache = TokenIdCache()

    def encode(texts: pa.Array) -> pa.Array:
        ids = transducer_bc.value.encode(texts, cache)
        round_trip = pa.nulls(len(texts), pa.bool_())
        if verify:
            round_trip = pc.equal(
                _decode_in_batches(transducer_bc.value, ids, limit), texts
            ).fill_null(True)
        return to_structs(ids=ids, round_trip=round_trip)

    encoded = map_texts(
        spark, col("text"), encode, "struct<ids: array<int>, round_trip: boolean>"
    )
    output_columns = {"ids": when(col("text").isNotNull(), encoded["ids"])}
    return docs.withColumns(
        output_columns | ({"round_trip": encoded["round_trip"]} if verify else {})
    )


def with_decoded_text(encoded_df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, or null if ``ids`` is null.

    Control ids produce no output, null or out-of-vocabulary ids decode to the unknown token's text, and invalid UTF-8
    decodes to U+FFFD. Decoding restores the original text except for normalization: a literal ``▁`` in the
    input decodes to a space. Other columns are preserved unless an output column has the same name. Empty input yields
    empty output.
    """
    spark = encoded_df.sparkSession
    prepare_workers(spark)
    transducer_bc = spark.sparkContext.broadcast(transducer)
    limit = BLOCK_BYTES.value(spark)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_in_batches(transducer_bc.value, id_lists, limit)

    return encoded_df.withColumn("decoded", when(col("ids").isNotNull(), decode("ids")))


def _decode_in_batches(
    transducer: PieceTransducer, id_lists: pa.Array, limit: int
) -> pa.Array:
    cumulative_bytes = _BYTES_PER_ID * np.cumsum(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    return pa.concat_arrays(
        [
            transducer.decode(id_lists[batch])
            for batch in arrays.slices(cumulative_bytes // limit)
        ]
    )
