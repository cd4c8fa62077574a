"""Streaming jobs that incrementally update demand tables and baseline forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    sort_array,
    struct,
)

from panelcast.functions.dates import add_weeks
from panelcast.functions.statistics import mean_across, std_across, sum_or_zero
from panelcast.operators.cleaning import get_latest_rows
from panelcast.operators.incremental import touched_by
from panelcast.plans.maintenance import Quarantine
from panelcast.schema import (
    MARKET_WEEK_KEY,
    MEASURES_DDL,
    PANEL_KEY,
    PANEL_KEY_DDL,
    SERIES_KEY,
)
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming.runner import FeedJob


def open_latest_rows_table(
    spark: SparkSession, path: str, measures_ddl: str
) -> KeyedTable:
    """Open a table that keeps the row with the highest `line_id` per key, regardless of write order."""
    schema = f"{PANEL_KEY_DDL}, line_id bigint, {measures_ddl}"
    return KeyedTable(
        spark,
        f"{path}/current",
        schema,
        PANEL_KEY,
        prefer=[desc("line_id")],
        dated_by="week",
    )


class FeedIngest(FeedJob):
    """Maintain the latest row per market, week and box type. Rows without a valid key go to `quarantine`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.current = open_latest_rows_table(spark, path, MEASURES_DDL)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(batch_df)
        self.current.upsert(get_latest_rows(batch_df))

    def result(self) -> DataFrame:
        return self.current.read()


class WeeklyTotals(FeedJob):
    """Maintain total orders and the mean subscriber count per market and week.

    Weeks affected by a batch are re-aggregated from their latest rows, so a correction replaces the
    earlier row instead of being double-counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.current = open_latest_rows_table(
            spark, path, "box_orders double, weekly_subscribers double"
        )
        schema = "market_id bigint, week date, n_box_types bigint, total_orders double, weekly_mean double"
        self.totals = KeyedTable(spark, f"{path}/totals", schema, MARKET_WEEK_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self.current.upsert(get_latest_rows(batch_df))
        self.totals.upsert(
            self.current.read(touched_by(upserted_df, MARKET_WEEK_KEY), upserted_df)
            .groupBy(*MARKET_WEEK_KEY)
            .agg(
                count("*").alias("n_box_types"),
                sum_or_zero("box_orders").alias("total_orders"),
                avg("weekly_subscribers").alias("weekly_mean"),
            )
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class NextBaseline(FeedJob):
    """Maintain the latest lags, volatility and next-week moving-average forecast for each series.

    Only the last `window` weeks of a series are stored, since an evicted week can never re-enter the window.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, path)
        self._window = settings.window
        schema = (
            "market_id bigint, box_type string, next_week date, box_orders_lag_1 double, "
            "box_orders_lag_2 double, rolling_forecast double, volatility double, "
            "lines array<struct<week: date, line_id: bigint, box_orders: double>>"
        )
        self.forecasts = KeyedTable(spark, f"{path}/forecasts", schema, SERIES_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        line_columns = ["week", "line_id", "box_orders"]
        incoming_df = get_latest_rows(batch_df).select(*SERIES_KEY, *line_columns)
        stored_df = self.forecasts.read(touched_by(batch_df, SERIES_KEY)).select(
            *SERIES_KEY, inline("lines")
        )

        # Deduplicate by week: the array is sorted descending, so the first entry for each week is its latest row.
        latest_lines = F.filter(
            "lines",
            lambda entry, i: ~entry["week"].eqNullSafe(get("lines", i - 1)["week"]),
        )
        lagged_orders = [
            get("lines", offset)["box_orders"] for offset in range(self._window)
        ]
        self.forecasts.upsert(
            incoming_df.unionByName(stored_df)
            .groupBy(*SERIES_KEY)
            .agg(
                sort_array(collect_list(struct(*line_columns)), asc=False).alias(
                    "lines"
                )
            )
            .withColumn("lines", F.slice(latest_lines, 1, self._window))
            .withColumns(
                {
                    "next_week": add_weeks(col("lines")[0]["week"], 1),
                    "box_orders_lag_1": lagged_orders[0],
                    "box_orders_lag_2": lagged_orders[1],
                    "rolling_forecast": mean_across(lagged_orders),
                    "volatility": std_across(lagged_orders),
                }
            )
        )

    def result(self) -> DataFrame:
        return self.forecasts.read().drop("lines")
