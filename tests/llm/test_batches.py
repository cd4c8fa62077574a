"""Tests that texts are passed to NumPy unsplit, in size-limited batches."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit, rpad

from panelcast.llm.batches import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    bounded_batches,
    map_batches,
)
from tests.support import session_options


def test_oversized_text_gets_own_batch_and_null_counts_as_zero_bytes():
    batch = pa.record_batch({"text": ["ab", None, "é", "c", "too long", "d", ""]})
    batches = [
        chunk["text"].to_pylist() for chunk in bounded_batches([batch], batch_bytes=4)
    ]
    assert batches == [["ab", None, "é"], ["c"], ["too long"], ["d", ""]]


@pytest.mark.parametrize(
    "batch_bytes", [BATCH_BYTES // 8, BATCH_BYTES, 2 * BATCH_BYTES]
)
def test_map_batches_processes_all_text_in_batches_near_size_limit(spark, batch_bytes):
    texts = spark.range(6000, numPartitions=1).select(
        rpad(col("id").cast("string"), 1000, "x")
    )
    sizes_df = map_batches(
        texts,
        lambda batch: {"bytes": [pc.sum(pc.binary_length(batch))]},
        "bytes long",
        batch_bytes,
    )
    sizes = [row.bytes for row in sizes_df.collect()]
    assert sum(sizes) == 6_000_000
    assert 0.9 * batch_bytes < max(sizes) <= batch_bytes


def test_preserves_user_configured_arrow_batch_size(spark):
    with session_options(spark, {ARROW_BATCH_BYTES_CONF: "12345"}):
        map_batches(
            spark.range(1).select(lit("a")),
            lambda texts: {"text": texts},
            "text string",
        ).collect()
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "12345"
