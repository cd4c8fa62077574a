"""Read the input tables from a folder containing one `<name>.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.parsing import nan_to_null
from panelcast.schema import FEED_DDL, PANEL_DDL

TABLE_SCHEMAS = {
    "demand_feed": FEED_DDL,
    "demand_history": PANEL_DDL,
    "demand_uploads": "upload_id bigint, market_id bigint, file_name string, csv_text string",
    "markets": "market_id bigint, market_name string, territory string",
    "listed_boxes": "market_id bigint, box_type string",
    "total_forecasts": "market_id bigint, run_name string, week date, issued_total double",
    "share_forecasts": "market_id bigint, run_name string, week date, box_type string, issued_share double",
    "uplift_overrides": (
        "override_id bigint, market_id bigint, box_type string, event_type string, uplift double, "
        "reason string"
    ),
    "event_calendar": (
        "event_id bigint, territory string, event_type string, starts_on date, ends_on date, title string"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Look up the tables in a folder by name, e.g. `Tables(spark, folder)["demand_history"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, converting NaN to null. The schema is inferred from the files if none is declared."""
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else self.spark.read
        )
        df = reader.parquet(f"{self.folder}/{name}.parquet")
        double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
        return df.withColumns(
            {column: nan_to_null(col(column)) for column in double_columns}
        )
