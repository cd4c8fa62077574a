"""Read and write CSV files with headers, resolving columns by name. Nulls and arbitrary text round-trip.

Raw input is read line by line, so large files are split across tasks and an unbalanced quote corrupts only its own
cell. Files with line breaks inside quoted cells must be placed in a folder named `cells=multiline`.
"""

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    concat_ws,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from panelcast.functions.csv_text import split_cells, split_records, unquoted
from panelcast.functions.parsing import empty_to_null
from panelcast.operators.skew import salted_join
from panelcast.schema import require_columns
from panelcast.sources.folders import materialize

_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to NUL, which the CSV library then drops from cells that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Multiline files are not splittable and are each read by a single task, so cap their size.
    "maxRecordsPerFile": 500_000,
}

# The fastest level compresses demand tables well and takes much less time than the default.
_GZIP_OPTIONS = {
    **_WRITE_OPTIONS,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}

_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # An unquoted empty cell is always null. A null sentinel that never occurs keeps a quoted "" as an empty string.
    "nullValue": "\x00null\x00",
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_KIND = "cells"
_MULTILINE = "multiline"
_PLAIN = "plain"


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a DataFrame as CSV files with headers. The output folder must not already exist."""
    df.write.options(**(_GZIP_OPTIONS if gzip else _WRITE_OPTIONS)).csv(path)


def read_csv_strict(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by `write_csv`. Unlike `read_csv`, fail on any value or header that does not match the schema."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def append_raw_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Append a DataFrame to a raw input folder for `read_csv`, writing multiline rows to a separate partition."""
    text = concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    partition_value = when(
        text.contains("\n") | text.contains("\r"), _MULTILINE
    ).otherwise(_PLAIN)
    options = _GZIP_OPTIONS if gzip else _WRITE_OPTIONS
    df.withColumn(_KIND, partition_value).write.options(**options).partitionBy(
        _KIND
    ).mode("append").csv(path)


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark treats it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _read_headers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the `header` of each non-empty `file`, using one task per file that stops after the header line."""
    session = spark.newSession()
    for option in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{option}", "1t")
    session.conf.unset("spark.sql.files.maxPartitionNum")
    lines = session.read.text(paths, recursiveFileLookup=True).where(
        "value != '' AND _metadata.file_block_start = 0"
    )
    # `limit` plans a per-partition LocalLimit under a GlobalLimit. Only the LocalLimit is needed, and it has no public API.
    limit_plan = (
        lines.selectExpr("_metadata.file_path AS file", "value AS header")
        .limit(1)
        ._jdf.logicalPlan()
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, limit_plan.child()), session
    )


def _read_records(
    spark: SparkSession, paths: str | Sequence[str], any_multiline: bool
) -> DataFrame:
    """Return each `record` with its source `file`, plus `block` and `row` columns that order it within the file."""
    file = col("_metadata.file_path").alias("file")
    lines = spark.read.text(paths, recursiveFileLookup=True).where(
        ~_is_multiline(file) & (col("value") != "")
    )
    block_start = col("_metadata.file_block_start").alias("block")
    row_id = monotonically_increasing_id().alias("row")
    records = lines.select(file, block_start, row_id, col("value").alias("record"))
    if not any_multiline:
        return records
    multiline_files = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True
    ).where(_is_multiline(file))
    return records.union(
        multiline_files.select(
            file, block_start, posexplode(split_records(col("value")))
        )
    )


def _is_multiline(file: Column) -> Column:
    return file.contains(f"/{_KIND}={_MULTILINE}/")


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    position: str | None = None,
) -> DataFrame:
    """Read CSV files or folders with an explicit schema, regardless of each file's column order.

    Only empty lines and lines matching the file's header are skipped. Extra columns are ignored, and values that
    are missing or cannot be cast become null. Raises `MissingColumnsError` if a file lacks any schema columns.
    If set, `position` names an additional column that orders rows by file name, then by position within the file.
    """
    target_schema = StructType.fromDDL(schema)
    headers = _read_headers(spark, paths)
    layouts = (
        headers.groupBy("header")
        .agg(F.min("file"), bool_or(_is_multiline(col("file"))))
        .collect()
    )
    for header, sample_file, _ in layouts:
        require_columns(next(csv.reader([header])), target_schema.names, sample_file)

    records = _read_records(spark, paths, any(multiline for *_, multiline in layouts))
    if len(layouts) == 1:
        file_columns = next(csv.reader([layouts[0].header]))
        layout_literals = {
            "header": lit(layouts[0].header),
            "places": lit([file_columns.index(name) for name in target_schema.names]),
        }
        records = records.withColumns(layout_literals)
    else:
        header_names = transform(split_cells(col("header")), unquoted)
        column_indices = array(
            *(
                array_position(header_names, name).cast("int") - 1
                for name in target_schema.names
            )
        )
        column_mappings = materialize(
            headers.withColumn("places", column_indices), "headers"
        )
        records = salted_join(records, column_mappings, ["file"], spread_by="record")

    # Wrap the split in a generator (`explode`) so it runs once per line, however many downstream filters use the cells.
    tokenized = records.where("record != header").withColumn(
        "cells", explode(array(split_cells(col("record"))))
    )
    typed_columns = [
        unquoted(empty_to_null(get("cells", col("places")[index])))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(target_schema)
    ]
    return tokenized.select(
        *typed_columns,
        *([struct("file", "block", "row").alias(position)] if position else []),
    )
