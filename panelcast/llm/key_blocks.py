"""Aggregation and lookup joins for short keys, such as words, with tens of thousands of keys per batch of texts.

Spark's per-row overhead far exceeds the size of a key, so each batch hash-partitions its distinct keys into buckets
and is shuffled as one row (a block) per bucket. Keys are unique within a batch, which avoids hot-key skew.
Keys must be shorter than 64 KB.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelcast.llm.arrays import RaggedArray, splitmix64_mix, sizes_to_offsets
from panelcast.llm.batches import (
    BATCH_BYTES,
    Columns,
    spark_to_arrow_schema,
    bounded_batches,
    map_batches,
    map_partitions,
)
from panelcast.llm.texts import as_binary, utf8_bytes

# Approximate maximum number of keys per lookup table bucket. A task holds one bucket in memory at a time.
BUCKET_KEYS = 1 << 17
# Minimum number of buckets for aggregation, where the key cardinality is not known in advance.
SUM_BUCKETS = 1024
# Approximate size in bytes of the chunks in which a task processes a bucket's blocks.
RUN_BYTES = 1 << 22

_BLOCK_SCHEMA = "bucket long, batch long, sizes binary, keys binary, values binary"
# Sentinel batch ID for lookup table blocks, so that they sort before the probe-side blocks.
_TABLE_BATCH_ID = -1
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash each key, reading eight bytes at a time."""
    key_bytes = utf8_bytes(keys)
    padded = np.append(key_bytes.values, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def read_uint64(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")

    starts = key_bytes.offsets[:-1]
    sizes = key_bytes.sizes
    hashes = read_uint64(starts, sizes)
    for offset in range(8, sizes.max(initial=0), 8):
        active = np.flatnonzero(sizes > offset)
        hashes[active] = splitmix64_mix(hashes[active]) + read_uint64(
            starts[active] + offset, sizes[active] - offset
        )
    return splitmix64_mix(hashes)


def _slice_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split the rows of `values` at `offsets` and pack each slice into one binary value."""
    width = int(np.prod(values.shape[1:]))
    return as_binary(RaggedArray(values.ravel(), offsets * width)).cast(pa.binary())


def _partition_into_blocks(
    keys: pa.Array, values: np.ndarray, batch: int, n_buckets: int
) -> tuple[Columns, np.ndarray]:
    """Hash-partition keys and their rows of `values`. Return the blocks and the order of the keys within them."""
    buckets = ((_hash_keys(keys) >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    counts = np.bincount(buckets)
    non_empty = np.flatnonzero(counts)
    key_bytes = utf8_bytes(keys.take(order))
    offsets = sizes_to_offsets(counts[non_empty])
    blocks = {
        "bucket": non_empty,
        "batch": np.full(len(non_empty), batch),
        "sizes": _slice_to_binary(key_bytes.sizes.astype(np.uint16), offsets),
        "keys": _slice_to_binary(key_bytes.values, key_bytes.offsets[offsets]),
        "values": _slice_to_binary(values.take(order, axis=0).astype(float), offsets),
    }
    return blocks, order


def _build_table_blocks(keys: pa.Array, values: Iterable, n_buckets: int) -> Columns:
    return _partition_into_blocks(
        keys, np.column_stack([*values]), _TABLE_BATCH_ID, n_buckets
    )[0]


def _decode_numbers(blocks: pa.Table, column: str, kind: type) -> np.ndarray:
    return utf8_bytes(blocks[column].combine_chunks()).values.view(kind)


def _decode_keys(blocks: pa.Table) -> pa.Array:
    return _slice_to_binary(
        _decode_numbers(blocks, "keys", np.uint8),
        sizes_to_offsets(_decode_numbers(blocks, "sizes", np.uint16)),
    )


def _iter_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, Iterator[pa.Table]]]:
    """Group sorted blocks by bucket and join side, yielding `(bucket, is_table, chunks)` with size-bounded chunks."""

    def split_by_group() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_ids = 2 * batch["bucket"].to_numpy() + (
                batch["batch"].to_numpy() == _TABLE_BATCH_ID
            )
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(group_ids)) + 1, len(group_ids)]
            ):
                yield group_ids[start], batch.slice(start, stop - start)

    def iter_chunks(parts: Iterable[tuple[int, pa.RecordBatch]]) -> Iterator[pa.Table]:
        chunk, chunk_bytes = [], 0
        for _, part in parts:
            if chunk_bytes >= RUN_BYTES:
                yield pa.Table.from_batches(chunk)
                chunk, chunk_bytes = [], 0
            chunk.append(part)
            chunk_bytes += part.nbytes
        yield pa.Table.from_batches(chunk)

    for group_id, parts in groupby(split_by_group(), itemgetter(0)):
        yield group_id // 2, bool(group_id % 2), iter_chunks(parts)


def _by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket", "batch")


def _get_shuffle_partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sum_counts_by_key(
    rows: DataFrame, count: Callable, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return the total count per binary `key`. `count` maps a batch's columns to distinct keys and their counts."""
    n_buckets = max(SUM_BUCKETS, _get_shuffle_partitions(rows))

    def build_count_blocks(*columns: pa.Array) -> Columns:
        keys, counts = count(*columns)
        return _build_table_blocks(keys, [counts], n_buckets)

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, _, chunks in _iter_buckets(batches):
            totals = pa.schema({"key": pa.binary(), "count": pa.int64()}).empty_table()
            for chunk in chunks:
                counts = pa.table(
                    [
                        _decode_keys(chunk),
                        _decode_numbers(chunk, "values", float).astype(np.int64),
                    ],
                    totals.column_names,
                )
                groups = pa.concat_tables([totals, counts]).group_by(
                    "key", use_threads=False
                )
                totals = groups.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                )
            yield {name: totals[name].combine_chunks() for name in totals.column_names}

    return map_partitions(
        _by_bucket(map_batches(rows, build_count_blocks, _BLOCK_SCHEMA, batch_bytes)),
        sum_counts,
        "key binary, count long",
    )


def _compress(data: pa.Buffer | np.ndarray) -> bytes:
    """Byte-shuffle four-byte values (group their bytes by position) and compress them with zstd.

    Spark's shuffle codec only finds repeated sequences, so it barely compresses small, unordered numbers.
    """
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream:
        stream.write(np.frombuffer(data, np.uint8).reshape(-1, 4).T.copy())
    return sink.getvalue().to_pybytes()


def _decompress(compressed: pa.Scalar) -> np.ndarray:
    """Restore the original bytes from the output of `_compress`."""
    with pa.CompressedInputStream(compressed.as_buffer(), "zstd") as stream:
        return np.column_stack(
            np.frombuffer(stream.read(), np.uint8).reshape(4, -1)
        ).ravel()


def _resolve_lookups(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Replace the keys of each probe block with their values. Payload blocks (negative bucket) pass through."""
    current_bucket = None
    for bucket, is_table, chunks in _iter_buckets(batches):
        if bucket != current_bucket:
            current_bucket = bucket
            keys = pa.array([], pa.binary())
            values = np.zeros((1, width))
        if is_table:
            table = pa.concat_tables(chunks)
            keys = _decode_keys(table)
            values = np.append(_decode_numbers(table, "values", float), values).reshape(
                -1, width
            )
            continue
        for chunk in chunks:
            blocks = {name: chunk[name].combine_chunks() for name in chunk.column_names}
            if bucket >= 0:
                results = values.take(
                    pc.index_in(_decode_keys(chunk), value_set=keys)
                    .fill_null(-1)
                    .to_numpy(),
                    axis=0,
                )
                blocks["values"] = _slice_to_binary(
                    results, utf8_bytes(blocks["sizes"]).offsets // 2
                )
                blocks["sizes"] = blocks["keys"] = pa.nulls(len(chunk), pa.binary())
            yield blocks


def batch_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    extract_keys: Callable,
    build_output: Callable,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Left-join the keys of each batch of `rows` to a materialized `table` of unique keys and non-null numbers.

    `extract_keys` maps a batch's columns to join keys and passthrough columns. `build_output` receives those columns
    and a row of table values per key (zeros for unmatched keys), and returns rows matching `schema`.

    Each partition of `rows` must have a deterministic order, so that a retried task produces the same batches.
    """
    n_buckets = max(table.count() // BUCKET_KEYS + 1, _get_shuffle_partitions(rows))
    width = len(table.columns) - 1
    arrow_schema = spark_to_arrow_schema(schema)

    def build_probe_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_id, batch in enumerate(
            bounded_batches(batches, batch_bytes), TaskContext.get().partitionId() << 32
        ):
            keys, passthrough = extract_keys(*batch.columns)
            keys = keys.dictionary_encode()
            passthrough = pa.record_batch(passthrough)
            sink = pa.BufferOutputStream()
            blocks, order = _partition_into_blocks(
                keys.dictionary,
                np.empty((len(keys.dictionary), 0)),
                batch_id,
                n_buckets,
            )
            if len(order):
                yield blocks
            # An extra payload block, with a negative bucket, holds the passthrough columns and the position of
            # each key's lookup result. It is the largest block, and is stored in both shuffles at once.
            positions = np.empty(len(order), np.int32)
            positions[order] = np.arange(len(order))
            with pa.ipc.new_stream(sink, passthrough.schema) as stream:
                stream.write_batch(passthrough)
            payload = {
                "keys": [_compress(positions[keys.indices.to_numpy()])],
                "values": [_compress(sink.getvalue())],
            }
            yield {
                "bucket": [-1 - batch_id],
                "batch": [batch_id],
                "sizes": [None],
                **payload,
            }

    def reassemble_batch(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("bucket")
        passthrough = pa.ipc.open_stream(
            pa.py_buffer(_decompress(blocks["values"][0]))
        ).read_next_batch()
        results = _decode_numbers(blocks[1:], "values", float).reshape(-1, width)
        results = results.take(_decompress(blocks["keys"][0]).view(np.int32), axis=0)
        return pa.Table.from_pydict(
            build_output(
                dict(zip(passthrough.column_names, passthrough.columns)), results
            ),
            arrow_schema,
        )

    table_blocks = map_batches(
        table,
        lambda keys, *values: _build_table_blocks(keys, values, n_buckets),
        _BLOCK_SCHEMA,
    )
    blocks = _by_bucket(
        map_partitions(rows, build_probe_blocks, _BLOCK_SCHEMA).union(table_blocks)
    )
    resolved_blocks = map_partitions(
        blocks, lambda batches: _resolve_lookups(batches, width), _BLOCK_SCHEMA
    )
    return resolved_blocks.groupBy("batch").applyInArrow(reassemble_batch, schema)
