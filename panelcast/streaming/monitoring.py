"""Streaming jobs that monitor the feed and forecast accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from panelcast.functions.accuracy import error
from panelcast.functions.dates import utc_date
from panelcast.operators.cleaning import get_latest_rows, get_valid_rows
from panelcast.operators.incremental import touched_by
from panelcast.operators.quality import mark_listed, with_listed_count
from panelcast.operators.scoring import compute_box_forecasts
from panelcast.schema import (
    MARKET_WEEK_KEY,
    PANEL_KEY,
    PANEL_KEY_DDL,
    RUN_MARKET_KEY,
    RUN_PANEL_KEY,
    RUN_MARKET_WEEK_KEY,
    SERIES_KEY,
)
from panelcast.sources.folders import materialize
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming.demand import open_latest_rows_table
from panelcast.streaming.runner import FeedJob

MIN_HISTORY_WEEKS = 5
Z_SCORE_ALERT_THRESHOLD = 3.0
LATE_AFTER_DAYS = 14


class WeekCompletion(FeedJob):
    """Track which weeks have a row for every listed box type, and the date each week became complete."""

    def __init__(self, spark: SparkSession, path: str, listed_boxes_df: DataFrame):
        super().__init__(spark, path)
        self._listed = listed_boxes_df
        self.arrivals = KeyedTable(
            spark,
            f"{path}/arrivals",
            f"{PANEL_KEY_DDL}, first_seen date",
            PANEL_KEY,
            prefer=[asc("first_seen")],
            dated_by="week",
        )
        schema = (
            "market_id bigint, week date, n_expected bigint, n_seen bigint, is_complete boolean, "
            "completed_on date, days_to_complete int"
        )
        self.status = KeyedTable(spark, f"{path}/status", schema, MARKET_WEEK_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_seen = utc_date(F.min("received_at")).alias("first_seen")
        upserted_df = self.arrivals.upsert(
            get_valid_rows(batch_df).groupBy(*PANEL_KEY).agg(first_seen)
        )
        is_complete = (col("n_expected") > 0) & (col("n_seen") == col("n_expected"))
        self.status.upsert(
            mark_listed(
                self.arrivals.read(
                    touched_by(upserted_df, MARKET_WEEK_KEY), upserted_df
                ),
                self._listed,
            )
            .groupBy(*MARKET_WEEK_KEY)
            .agg(
                count_if("is_listed").alias("n_seen"),
                F.max(when(col("is_listed"), col("first_seen"))).alias("last_seen"),
            )
            .transform(with_listed_count, self._listed, "n_expected")
            .withColumns(
                {
                    "is_complete": is_complete,
                    "completed_on": when(is_complete, col("last_seen")),
                }
            )
            .withColumn("days_to_complete", datediff("completed_on", "week"))
        )

    def result(self) -> DataFrame:
        return self.status.read()


def _sum_weekly_errors(actuals_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    forecast_error = error("predicted_box_orders")
    joined_df = actuals_df.join(forecasts_df, PANEL_KEY)
    return joined_df.groupBy(*RUN_MARKET_WEEK_KEY).agg(
        count("box_orders").alias("n_rows"),
        F.sum(forecast_error**2).alias("squared"),
        F.sum(F.abs(forecast_error)).alias("absolute"),
        F.sum("box_orders").alias("orders"),
    )


def _compute_accuracy_metrics(error_sums_df: DataFrame) -> DataFrame:
    n_rows = F.sum("n_rows")
    mse, mae, mean_actual = (
        try_divide(F.sum(name), n_rows) for name in ("squared", "absolute", "orders")
    )
    return error_sums_df.groupBy(*RUN_MARKET_KEY).agg(
        n_rows.alias("n_rows"),
        sqrt(mse).alias("rmse"),
        mae.alias("mae"),
        mean_actual.alias("mean_actual"),
        try_divide(100 * mae, mean_actual).alias("mape"),
    )


class ForecastAccuracy(FeedJob):
    """Track the accuracy of issued forecasts per run and market as actuals arrive or are corrected.

    Forecasts are stored when the job first starts. `reload` refreshes them and rescores them against all actuals
    received so far; it must be rerun if interrupted. Errors are stored as weekly sums, so each batch
    joins only the weeks it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, shares: DataFrame, totals: DataFrame
    ):
        super().__init__(spark, path)
        self._forecasts = compute_box_forecasts(shares, totals)
        self.actuals = open_latest_rows_table(spark, path, "box_orders double")
        schema = f"run_name string, {PANEL_KEY_DDL}, predicted_box_orders double"
        self.issued = KeyedTable(
            spark, f"{path}/issued", schema, RUN_PANEL_KEY, dated_by="week"
        )
        common_ddl = "run_name string, market_id bigint, n_rows bigint"
        schema = (
            f"{common_ddl}, week date, squared double, absolute double, orders double"
        )
        self.sums = KeyedTable(spark, f"{path}/sums", schema, RUN_MARKET_WEEK_KEY)
        schema = (
            f"{common_ddl}, rmse double, mae double, mean_actual double, mape double"
        )
        self.scores = KeyedTable(spark, f"{path}/scores", schema, RUN_MARKET_KEY)
        if not self.issued.exists():
            self.issued.replace(self._forecasts)

    def reload(self) -> None:
        self.issued.replace(self._forecasts)
        forecasts_df = self.issued.read()
        self.sums.replace(
            _sum_weekly_errors(
                self.actuals.read(on_dates_of=forecasts_df), forecasts_df
            )
        )
        self.scores.replace(_compute_accuracy_metrics(self.sums.read()))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self.actuals.upsert(get_latest_rows(batch_df))
        affected_weeks = touched_by(upserted_df, MARKET_WEEK_KEY)
        forecasts_df = self.issued.read(affected_weeks, upserted_df)
        sums_df = self.sums.upsert(
            _sum_weekly_errors(
                self.actuals.read(affected_weeks, forecasts_df), forecasts_df
            )
        )
        self.scores.upsert(
            _compute_accuracy_metrics(
                self.sums.read(touched_by(sums_df, RUN_MARKET_KEY))
            )
        )

    def result(self) -> DataFrame:
        # If corrections make all of a market's order counts unparseable, its stored row remains with n_rows = 0.
        return self.scores.read().where(col("n_rows") > 0)


def compute_series_stats(history_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of orders for each non-constant series with enough history."""
    is_eligible = (count("box_orders") >= MIN_HISTORY_WEEKS) & (
        F.min("box_orders") < F.max("box_orders")
    )
    baseline_std = when(is_eligible, stddev_samp("box_orders")).alias("usual_std")
    return (
        history_df.groupBy(*SERIES_KEY)
        .agg(avg("box_orders").alias("usual_mean"), baseline_std)
        .dropna()
    )


class DemandAlerts(FeedJob):
    """Emit one alert per feed line whose orders are more than `threshold` standard deviations from the series mean.

    Baseline statistics are computed from the history when the job first starts and refreshed by `reload`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history_df: DataFrame,
        threshold: float = Z_SCORE_ALERT_THRESHOLD,
    ):
        super().__init__(spark, path)
        self._history = history_df
        self._deviations = threshold
        stats_ddl = "usual_mean double, usual_std double"
        self.norms = KeyedTable(
            spark,
            f"{path}/norms",
            f"market_id bigint, box_type string, {stats_ddl}",
            SERIES_KEY,
        )
        schema = f"line_id bigint, {PANEL_KEY_DDL}, box_orders double, {stats_ddl}, z_score double"
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", schema, ["week", "line_id"], dated_by="week"
        )
        if not self.norms.exists():
            self.reload()

    def reload(self) -> None:
        self.norms.replace(compute_series_stats(self._history))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        abs_z_score = F.abs("z_score")
        alerts_df = (
            get_valid_rows(batch_df)
            .select("line_id", *PANEL_KEY, "box_orders")
            .distinct()
            .join(self.norms.read(), SERIES_KEY)
            .withColumn(
                "z_score",
                try_divide(col("box_orders") - col("usual_mean"), "usual_std"),
            )
            .where(
                (abs_z_score > self._deviations)
                & (F.round(abs_z_score, 9) > self._deviations)
            )
        )
        alerts_df = materialize(alerts_df, "raised")
        self.alerts.upsert(
            alerts_df.join(
                self.alerts.read(on_dates_of=alerts_df), "line_id", "left_anti"
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _quality_check_conditions() -> dict[str, Column]:
    """Map each daily data quality metric to the condition a typed row must meet to be counted."""
    return {
        "n_bad_week": col("week").isNull(),
        "n_no_box_type": col("box_type").isNull(),
        "n_bad_orders": col("box_orders").isNull(),
        "n_no_fortnightly": col("fortnightly_subscribers").isNull(),
        "n_late": datediff("received_on", "week") > LATE_AFTER_DAYS,
    }


class FeedQuality(FeedJob):
    """Track feed volume, duplicates, unparseable values and late rows per arrival date.

    Duplicates can span batches, so each feed line is stored with its occurrence count per batch.
    Metrics for the dates affected by a batch are recomputed from those stored rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        flags_ddl, counts_ddl = (
            ", ".join(f"{name} {dtype}" for name in _quality_check_conditions())
            for dtype in ("boolean", "bigint")
        )
        self.lines = KeyedTable(
            spark,
            f"{path}/lines",
            f"received_on date, line_id bigint, batch_id bigint, copies bigint, {flags_ddl}",
            ["received_on", "line_id", "batch_id"],
            dated_by="received_on",
        )
        schema = f"received_on date, n_rows bigint, n_lines bigint, {counts_ddl}"
        self.days = KeyedTable(spark, f"{path}/days", schema, ["received_on"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quality_checks = _quality_check_conditions()
        group_columns = ["received_on", "line_id", *quality_checks]
        upserted_df = self.lines.upsert(
            batch_df.withColumn("received_on", utc_date(col("received_at")))
            .withColumns(quality_checks)
            .groupBy(*group_columns)
            .agg(count("*").alias("copies"), lit(batch_id).alias("batch_id"))
        )
        self.days.upsert(
            self.lines.read(on_dates_of=upserted_df)
            .groupBy(*group_columns)
            .agg(F.sum("copies").alias("copies"))
            .groupBy("received_on")
            .agg(
                F.sum("copies").alias("n_rows"),
                count("*").alias("n_lines"),
                *(count_if(name).alias(name) for name in quality_checks),
            )
        )

    def result(self) -> DataFrame:
        return self.days.read()
