"""Keys and column groups of the demand tables.

A *market* is one forecasting problem, with its own box types, subscribers and events. A *series* is
one box type of one market. A *panel* has one row per series and week.

Tables scale with the number of markets and series, not with time. One series, or one market's weekly
table, is bounded by the number of weeks, so it is safe to window over or collect into an array. A market's
rows are unbounded, even within one week: data can be heavily skewed toward a single marketplace.
"""

from collections.abc import Iterable

MARKET_KEY = ["market_id"]
SERIES_KEY = ["market_id", "box_type"]
MARKET_WEEK_KEY = ["market_id", "week"]
PANEL_KEY = ["market_id", "week", "box_type"]

RUN_MARKET_KEY = ["run_name", *MARKET_KEY]
RUN_SERIES_KEY = ["run_name", *SERIES_KEY]
RUN_MARKET_WEEK_KEY = ["run_name", *MARKET_WEEK_KEY]
RUN_PANEL_KEY = ["run_name", *PANEL_KEY]

# Event types mapped to their flag columns. If both flags are set in a week, the later entry takes priority.
EVENT_FLAGS = {"marketing": "is_marketing_week", "holiday": "holiday_week"}

FLAG_COLUMNS = list(EVENT_FLAGS.values())
SUBSCRIBER_COLUMNS = ["weekly_subscribers", "fortnightly_subscribers"]
COUNT_COLUMNS = ["box_orders", *SUBSCRIBER_COLUMNS]
MEASURE_COLUMNS = [*COUNT_COLUMNS, *FLAG_COLUMNS]
DEMAND_COLUMNS = ["week", "box_type", *MEASURE_COLUMNS]
PANEL_COLUMNS = [*PANEL_KEY, *MEASURE_COLUMNS]

PANEL_KEY_DDL = "market_id bigint, week date, box_type string"
MEASURES_DDL = (
    "box_orders double, weekly_subscribers double, fortnightly_subscribers double, "
    "is_marketing_week boolean, holiday_week boolean"
)
PANEL_DDL = f"{PANEL_KEY_DDL}, {MEASURES_DDL}"
FEED_DDL = (
    "line_id bigint, market_id bigint, received_at timestamp, week string, box_type string, "
    "box_orders string, weekly_subscribers bigint, fortnightly_subscribers double, "
    "is_marketing_week boolean, holiday_week boolean"
)


class MissingColumnsError(ValueError):
    """Raised when a table or file lacks required columns. `columns` lists the missing names."""

    def __init__(self, source_name: str, columns: list[str]):
        super().__init__(f"{source_name} lacks required columns: {', '.join(columns)}")
        self.columns = columns


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnsError` listing any `required` columns missing from `columns`."""
    available = set(columns)
    missing = [name for name in dict.fromkeys(required) if name not in available]
    if missing:
        raise MissingColumnsError(source_name, missing)
