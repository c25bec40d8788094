import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from wardline.errors import UsageError
from wardline.llm import queries
from wardline.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    place_by_sum_of_squares,
)
from wardline.llm.token_ids import TextEncoder, tokenizer_file


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(tokenizer_file(queries.PACKING_TOKENIZER))


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_idx, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_contiguous_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_chunk_placement_minimizes_sum_of_squares():
    lengths = np.array(random.Random(0).choices(range(1, 13), k=400))
    gaps = {}

    def placement_cost(sequence, length):
        updated_gaps = gaps | {sequence: gaps.get(sequence, 12) - length}
        return (
            sum(n * n for gap, n in Counter(updated_gaps.values()).items() if gap),
            updated_gaps[sequence],
        )

    for length, sequence, offset in zip(lengths, *place_by_sum_of_squares(lengths, 12)):
        candidates = [
            candidate
            for candidate in [*gaps, "new"]
            if gaps.get(candidate, 12) >= length
        ]
        assert placement_cost(sequence, length) == min(
            placement_cost(candidate, length) for candidate in candidates
        )
        assert offset == 12 - gaps.get(sequence, 12)
        gaps[sequence] = 12 - offset - length


def test_edge_case_rows_are_chunked_packed_and_assembled(spark, small_blocks, encoder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, "a " * 15),
        (21, "a " * 16),
    ]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows), "piece", "length"),
        encoder,
        16,
        1,
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "offset"), 16, pieces_per_group=50
    )
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_chunks(rows, 16)
    )
    assert preserves_conflicting_columns(packed_rows)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_contiguous_sequences(packed_rows, 16)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.token_ids[4 * row.offset : 4 * (row.offset + row.length)]
            == row.token_ids
        )
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 30) AS length"
    )
    assert set(pack_chunks(chunks_df, 32, 100).collect()) == set(
        pack_chunks(chunks_df.repartition(3), 32, 100).collect()
    )


def test_duplicate_rows_are_distributed_across_groups(spark):
    chunks_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "0 AS piece", "8 AS length"
    )
    packed_rows = pack_chunks(chunks_df, 32, pieces_per_group=100).collect()
    assert (
        len(packed_rows) == 3000
        and count_contiguous_sequences(packed_rows, 32) <= 3000 / 4 + 30
    )
    # The upper 32 bits of a sequence id identify its packing group.
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 150


def test_handles_empty_input_and_rejects_oversized_chunk(spark, encoder):
    assert (
        pack_chunks(chunk_documents(documents(spark, []), encoder, 16, 1), 16).collect()
        == []
    )
    with pytest.raises(UsageError, match="1 to 16 tokens"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 17 AS length"), 16)


def test_packing_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, medium_data, given_documents
):
    chunks = list(
        reference_chunks(
            [(doc["doc_id"], doc["text"]) for doc in given_documents], 4096
        )
    )
    packed_rows = queries.packed_documents(spark, medium_data).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert count_contiguous_sequences(packed_rows, 4096) <= 1.01 * math.ceil(
        sum(chunk[3] for chunk in chunks) / 4096
    )
