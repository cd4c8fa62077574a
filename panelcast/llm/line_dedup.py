"""Deduplication of repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum hash in each window of lines is a fingerprint, so two identical runs at least a window long are
guaranteed to share one. Positions with the same fingerprint are joined and extended in both directions to span
a window. Extensions are grouped rather than paired, which keeps the cost linear even for a line that appears in
most documents. Implemented entirely with DataFrame expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.columns import (
    int_range,
    evaluate_once,
    place,
    unique_column_name,
    text_or_empty,
)
from panelcast.llm.joins import left_join_sparse, with_group_aggregates
from panelcast.sources.folders import materialize


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines() -> Column:
    """Return the `hash` and line `number` of every non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line.rlike(r"\S"),
            struct(xxhash64(line).alias("hash"), line_number.alias("number")),
        )

    return array_compact(transform(_split_lines(), hash_line))


def winnow(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window minimum: its document key (`place`), `fingerprint` and context lines (`around`)."""

    def select_fingerprints(lines: Column) -> Column:
        def find_min_position(start: Column) -> Column:
            hashes = F.slice(lines, start, window)["hash"]
            return (start + array_position(hashes, array_min(hashes)) - 1).cast("int")

        def build_fingerprint(position: Column) -> Column:
            start = greatest(position - window + 1, lit(1))
            context = F.slice(lines, start, position + window - start)
            return struct(
                element_at(lines, position)["hash"].alias("fingerprint"),
                context.alias("around"),
            )

        return transform(
            array_distinct(
                transform(int_range(1, size(lines) - window + 1), find_min_position)
            ),
            build_fingerprint,
        )

    keyed_docs = docs.select(place().alias("place"), "text")
    return keyed_docs.select(
        "place", inline(evaluate_once(_hash_lines(), select_fingerprints))
    )


def _find_repeated_lines(fingerprints: DataFrame, window: int) -> DataFrame:
    """Return the `place` and `number` of each line in a window that also occurs at an earlier position."""
    is_repeated = col("uses") > 1
    matched = with_group_aggregates(
        fingerprints, ["fingerprint"], "place", is_repeated, uses=count("*")
    )
    # Enumerate every full window that contains the fingerprint, from leftmost to rightmost.
    windows = transform(
        int_range(1, size("around") - window + 1),
        lambda start: F.slice("around", start, window),
    )
    extended = matched.select("place", explode(windows).alias("run")).select(
        col("run.hash").alias("hashes"),
        col("run.number").alias("numbers"),
        struct("place", col("run")[0]["number"].alias("number")).alias("position"),
    )
    runs = with_group_aggregates(
        extended,
        ["hashes"],
        "position",
        is_repeated,
        uses=count("*"),
        first=F.min("position"),
    )
    return runs.where(col("position") > col("first")).select(
        "position.place", explode("numbers").alias("number")
    )


def remove_repeated_runs(docs: DataFrame, min_run: int = 3) -> DataFrame:
    """Remove every run of `min_run` or more lines that occurs earlier in the corpus, including in the same text.

    Returns all rows and columns of `docs`, with `text` rewritten, and adds `n_lines`, `n_removed` and
    `removed_lines` (zero-based line numbers). With `min_run=1`, every repeat of a single line is removed.

    Lines are split on line feeds and compared by 64-bit hashes of their exact content. Blank lines are kept, and
    neither count towards a run nor break one. Documents are ordered by `doc_id`, nulls last, with ties broken by a
    hash of the text. Rows with the same ID and text count as one document and get the same result. A run may overlap
    its earlier occurrence, so a long sequence of identical lines collapses to one. Null and empty texts are left
    unchanged and have zero lines.
    """
    if min_run < 1:
        raise ValueError("min_run must be positive")
    repeated_lines = _find_repeated_lines(
        materialize(winnow(docs, min_run), "fingerprints"), min_run
    )
    removals = repeated_lines.groupBy(col("place").alias("key")).agg(
        sort_array(collect_set("number")).alias("finding")
    )

    removals_col = unique_column_name(docs, "finding")
    removed = coalesce(removals_col, array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained = array_except(int_range(0, size(lines)), removed)
        return array_join(
            transform(retained, lambda line_number: lines[line_number]), "\n"
        )

    output_columns = {
        "text": when(
            size(removed) > 0, evaluate_once(_split_lines(), rebuild_text)
        ).otherwise(col("text")),
        "n_lines": when(text_or_empty() == "", 0)
        .otherwise(size(_split_lines()))
        .cast("long"),
        "n_removed": size(removed).cast("long"),
        "removed_lines": removed,
    }
    return (
        left_join_sparse(docs, place(), removals, removals_col)
        .withColumns(output_columns)
        .drop(removals_col)
    )
