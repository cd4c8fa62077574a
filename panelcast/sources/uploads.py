"""Parse manually created CSV uploads, stored one file per row, with varying column order, quoting and line endings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    transform,
    when,
)

from panelcast.functions.csv_text import (
    split_cells,
    extract_first_line,
    split_lines,
    unquoted,
)
from panelcast.functions.parsing import empty_to_null
from panelcast.schema import DEMAND_COLUMNS


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of uploads as one row per file, with columns `file_name` and `csv_text`."""
    return spark.read.text(path, wholetext=True).select(
        "_metadata.file_name", col("value").alias("csv_text")
    )


def _parse_header(csv_text: Column) -> Column:
    column_names = transform(split_cells(extract_first_line(csv_text)), unquoted)
    return coalesce(column_names, array().cast("array<string>"))


def get_rejected_uploads(
    uploads_df: DataFrame, required_columns: Sequence[str] = DEMAND_COLUMNS
) -> DataFrame:
    """Return the uploads whose header is missing required columns, listing those in `absent_columns`."""
    missing_columns = array_except(
        lit(list(required_columns)), _parse_header(col("csv_text"))
    )
    checked_df = uploads_df.withColumn(
        "absent_columns", array_join(missing_columns, ",")
    )
    return checked_df.where(col("absent_columns") != "").drop("csv_text")


def parse_uploaded_rows(
    uploads_df: DataFrame, required_columns: Sequence[str] = DEMAND_COLUMNS
) -> DataFrame:
    """Parse valid uploads into one row per data line, with the file metadata and the required columns as strings.

    Column positions are resolved once per file. Empty and missing fields become null; extra fields are ignored.
    """
    metadata_columns = [name for name in uploads_df.columns if name != "csv_text"]
    column_indices = array(
        *(array_position("header", name).cast("int") - 1 for name in required_columns)
    )
    data_lines = when(array_min("places") >= 0, F.slice("lines", 2, size("lines")))
    fields = (
        get("cells", col("places")[index]).alias(name)
        for index, name in enumerate(required_columns)
    )
    return (
        uploads_df.withColumn("lines", split_lines(col("csv_text")))
        .withColumn("header", _parse_header(col("csv_text")))
        .withColumn("places", column_indices)
        .select(*metadata_columns, "places", explode(data_lines).alias("line"))
        .withColumn("cells", split_cells(col("line")))
        .select(*metadata_columns, *fields)
        .withColumns(
            {name: empty_to_null(unquoted(col(name))) for name in required_columns}
        )
    )
