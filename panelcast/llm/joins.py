"""Join helpers that handle skewed keys and avoid shuffling unaffected documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.columns import place, unique_column_name
from panelcast.sources.folders import materialize

NUM_SALTS = 32
# The Bloom filter is broadcast as at most this many rows of two longs, regardless of the number of keys.
FILTER_WORDS = 1 << 20


def salt(*spread_by: Column | str) -> Column:
    """Return a salt in [0, `NUM_SALTS`) by hashing the `spread_by` columns."""
    return pmod(F.hash(*spread_by), lit(NUM_SALTS))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: Column | None = None,
    **totals: Column
) -> DataFrame:
    """Add the group aggregates in `totals` to each row, like a window, without shuffling a whole group to one task.

    Aggregates are partially computed before the shuffle and replicated only to the salts a group may use, so small
    groups need no extra replication. Adaptive query execution splits any partition that is still skewed. Groups
    whose aggregates fail `having` are dropped. Keys must not be null.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    min_salt = F.min("_salt")
    max_salt = F.max("_salt")
    salts = when(count("*") > 2, sequence(min_salt, max_salt)).otherwise(
        array_distinct(array(min_salt, max_salt))
    )
    aggregates = salted.groupBy(*keys).agg(
        salts.alias("_salt"), *(expr.alias(name) for name, expr in totals.items())
    )
    if having is not None:
        aggregates = aggregates.where(having)
    return salted.join(
        aggregates.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def flag_possible_matches(
    rows: DataFrame, key: Column, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether `key` may be in the single-column DataFrame `keys`.

    Uses a fixed-size Bloom filter, so there are no false negatives. False positives become more common beyond
    tens of millions of keys, which slows the downstream exact match but never changes the result.
    """

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        position = pmod(xxhash64(value), lit(FILTER_WORDS * 64))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), (position % 64).cast("int")
        )
        return shiftright(position, 6), mask

    index_col = unique_column_name(rows, "index")
    bits_col = unique_column_name(rows, "bits")
    word_idx, mask = get_word_and_mask(keys[0])
    bitmap = keys.groupBy(word_idx.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    word_idx, mask = get_word_and_mask(col(flag_col))
    probed = rows.withColumn(flag_col, key).join(
        broadcast(bitmap), word_idx == col(index_col), "left"
    )
    return probed.withColumn(flag_col, zeroifnull(bits_col).bitwiseAND(mask) != 0).drop(
        index_col, bits_col
    )


def filter_possible_matches(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows flagged by `flag_possible_matches`. Use this to prefilter wide rows before a shuffle join."""
    flag_col = unique_column_name(rows, "flag")
    return (
        flag_possible_matches(rows, key, keys, flag_col)
        .where(col(flag_col))
        .drop(flag_col)
    )


def left_join_sparse(
    rows: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Left-join wide `rows` to a sparse `lookup` table with a unique `key`, adding its `finding` as column `name`.

    Only rows that may match are shuffled, and none are sorted. The lookup table is never broadcast: it grows
    with the corpus and compresses so well that its file size underestimates its size in memory.
    """
    key_col = unique_column_name(rows, "key")
    flag_col = unique_column_name(rows, "flag")
    lookup = materialize(
        lookup.select(col("key").alias(key_col), col("finding").alias(name)), "findings"
    )
    flagged = flag_possible_matches(
        rows.withColumn(key_col, key), col(key_col), lookup.select(key_col), flag_col
    )
    joined = flagged.where(col(flag_col)).join(
        lookup.hint("shuffle_hash"), key_col, "left"
    )
    return (
        flagged.where(~col(flag_col))
        .unionByName(joined, allowMissingColumns=True)
        .drop(key_col, flag_col)
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate `docs` using `decisions`, which holds the `place` key and `kept` flag of each row with duplicates.

    Retains one row per key marked `kept` and drops the other listed keys. Rows the Bloom filter rules out skip the shuffle.
    """
    key_col, kept_col, flag_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "kept", "flag")
    )
    decisions = materialize(
        decisions.groupBy(col("place").alias(key_col)).agg(
            bool_or("kept").alias(kept_col)
        ),
        "verdicts",
    )
    flagged = flag_possible_matches(
        docs.withColumn(key_col, place()),
        col(key_col),
        decisions.select(key_col),
        flag_col,
    )
    retained = (
        flagged.where(col(flag_col))
        .join(decisions, key_col, "left")
        .where(coalesce(kept_col, lit(True)))
    )
    return (
        flagged.where(~col(flag_col))
        .unionByName(retained.dropDuplicates([key_col]).drop(kept_col))
        .drop(key_col, flag_col)
    )
