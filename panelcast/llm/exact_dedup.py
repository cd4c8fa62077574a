"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is hashed to a key whose leading bits select a directory slot. Slots point to buckets, each a key range
processed by a single task. That task compares texts with the same key byte for byte and chains any collisions, so
correctness never depends on hash uniqueness. Implemented entirely with DataFrame expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.columns import ascii_lower, place, text_or_empty
from panelcast.llm.joins import apply_dedup_decisions, flag_possible_matches, salt
from panelcast.sources.folders import materialize

# Cap the directory at 2**20 slots to bound its broadcast size. At this depth, buckets may exceed their capacity.
MAX_DEPTH = 20


@dataclass(frozen=True)
class HashIndex:
    """The three materialized tables of an extendible hash index.

    `directory` maps each `slot` to a `bucket` and its `local_depth`. `records` has one row per document. `chains`
    has one row per distinct text, at position `link` in its key's collision chain. `bytes` is populated only for
    texts that may share a key, since the others need no comparison.
    """

    directory: DataFrame
    records: DataFrame
    chains: DataFrame

    def verdicts(self) -> DataFrame:
        """Return each record with its duplicate group's `keep_id` and `group_size`, and a `kept` flag."""
        entries = self.chains.select(
            "key", "bytes", "keeper", "group_size", explode("salts").alias("salt")
        )
        return self.records.join(entries, ["key", "salt", "bytes"]).withColumns(
            {
                "keep_id": col("keeper.doc_id"),
                "kept": col("record") == col("keeper.record"),
            }
        )


def _leading_bits(value: Column, width: int, n_bits: Column | int) -> Column:
    return call_function("shiftright", value, lit(width) - n_bits)


def _grow_directory(
    keys: DataFrame, key_bits: int, capacity: int
) -> tuple[int, DataFrame]:
    """Double the directory until no bucket overflows or the depth limit is reached. Return (depth, directory)."""
    max_depth = min(MAX_DEPTH, key_bits)
    # Start at the smallest depth that could hold all keys, to skip unnecessary iterations.
    depth = min((max(keys.count() - 1, 0) // capacity).bit_length(), max_depth)
    while True:
        slot_counts = keys.groupBy(
            _leading_bits(col("key"), key_bits, depth).alias("slot")
        ).count()
        if depth == max_depth or slot_counts.where(col("count") > capacity).isEmpty():
            break
        depth += 1

    # Split only overflowing buckets: map each slot to its shortest prefix whose keys fit in one bucket.
    slots = (
        keys.sparkSession.range(1 << depth)
        .toDF("slot")
        .join(slot_counts, "slot", "left")
    )
    prefixes = slots.withColumn("local_depth", explode(sequence(lit(0), lit(depth))))
    prefixes = prefixes.withColumn(
        "bucket", _leading_bits(col("slot") + (1 << depth), depth, col("local_depth"))
    )
    prefix_loads = prefixes.withColumn(
        "load", zeroifnull(F.sum("count").over(Window.partitionBy("bucket")))
    )
    valid_prefixes = prefix_loads.where(
        (col("load") <= capacity) | (col("local_depth") == depth)
    )
    directory = valid_prefixes.groupBy("slot").agg(
        F.min("bucket").alias("bucket"), F.min("local_depth").alias("local_depth")
    )
    return depth, materialize(directory, "hash-directory")


def _build_chains(records: DataFrame) -> DataFrame:
    """Partition records by bucket and build collision chains, distinguishing texts by their bytes.

    Duplicates are pre-aggregated per salt, so a task receives a bounded number of rows per distinct text.
    """
    partial_aggs = records.groupBy("bucket", "key", "salt", "bytes").agg(
        F.max(struct("doc_id", "record")).alias("keeper"), count("*").alias("copies")
    )
    grouped = partial_aggs.repartition("bucket").groupBy("bucket", "key", "bytes")
    entries = grouped.agg(
        F.max("keeper").alias("keeper"),
        F.sum("copies").alias("group_size"),
        collect_list("salt").alias("salts"),
    )
    return entries.withColumn(
        "link",
        row_number().over(Window.partitionBy("bucket", "key").orderBy("bytes")) - 1,
    )


def build_index(
    docs: DataFrame, bucket_capacity: int = 1024, key_bits: int = 63
) -> HashIndex:
    """Index the ASCII-lowercased texts of `docs`. `bucket_capacity` and `key_bits` do not affect text equality."""
    if bucket_capacity < 1 or not 1 <= key_bits <= 63:
        raise ValueError("bucket_capacity must be positive, and key_bits from 1 to 63")
    texts = docs.select(
        "doc_id",
        place().alias("place"),
        ascii_lower(text_or_empty()).cast("binary").alias("bytes"),
    )
    hashed = texts.withColumn(
        "key", shiftrightunsigned(xxhash64("bytes"), 64 - key_bits)
    )
    keys = materialize(
        hashed.groupBy("key").agg((count("*") > 1).alias("shared")), "hash-keys"
    )
    depth, directory = _grow_directory(keys, key_bits, bucket_capacity)

    flagged = flag_possible_matches(
        hashed, col("key"), keys.where("shared").select("key"), "shared"
    )
    with_slots = flagged.withColumn("slot", _leading_bits(col("key"), key_bits, depth))
    records = with_slots.join(broadcast(directory), "slot", "left").select(
        monotonically_increasing_id().alias("record"),
        "doc_id",
        "place",
        "bucket",
        "key",
        sha2("bytes", 256).alias("text_sha256"),
        when(col("shared"), col("bytes")).otherwise(lit(b"")).alias("bytes"),
    )
    records = materialize(records, "hash-records").withColumn("salt", salt("record"))
    return HashIndex(
        directory, records, materialize(_build_chains(records), "hash-buckets")
    )


def find_exact_duplicates(docs: DataFrame, **index_options: int) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. Each group
    keeps the row with the largest `doc_id`, ranking null IDs last. Identical rows all count towards
    `group_size`, and exactly one row per group is kept even if several tie. Other columns are ignored.
    """
    decisions = build_index(docs, **index_options).verdicts()
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, **index_options: int) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    return apply_dedup_decisions(
        docs, build_index(docs, **index_options).verdicts().where(col("group_size") > 1)
    )
