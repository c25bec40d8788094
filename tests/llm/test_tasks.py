import pyarrow as pa

from wardline.llm.tasks import BLOCK_BYTES, Blocks, iter_batch_slices, prepare_workers

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batch_slices_cover_all_texts_evenly():
    texts = pa.array(["x" * 936] * 21 + [None])
    assert [
        (batch.start, batch.stop) for batch in iter_batch_slices(texts, 10_000)
    ] == [(0, 11), (11, 22)]
    assert (
        len(list(iter_batch_slices(texts, 10))) == 22
        and len(list(iter_batch_slices(texts, 10**9))) == 1
    )


def test_arrow_batch_limit_is_lowered_only_when_unset(spark):
    default = spark.newSession()
    custom = spark.newSession()
    custom.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    for session in (default, custom):
        prepare_workers(session)
    assert (
        default.conf.get(MAX_BATCH_BYTES_KEY),
        custom.conf.get(MAX_BATCH_BYTES_KEY),
    ) == (str(BLOCK_BYTES.default), "32m")


def test_duplicate_texts_and_rows_do_not_skew_blocks(spark, small_blocks):
    docs = spark.range(3_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 2, string(id), 'the same text') AS text",
    )
    assert (
        max(size for _, size in Blocks.of(docs).rows.groupBy("block").count().collect())
        < 400
    )
