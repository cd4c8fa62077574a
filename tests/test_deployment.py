"""Tests for saved models, model promotion and plans for future weeks."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from panelcast import Boosting, Settings
from panelcast.models import two_stage
from panelcast.operators.adjustment import apply_planned_event_uplifts
from panelcast.schema import SERIES_KEY
from panelcast.sources.tables import TABLE_SCHEMAS
from tests.support import assert_same_rows

FAST_SETTINGS = Settings(boosting=Boosting(trees=6, learning_rate=0.4))


def test_override_takes_precedence_over_learned_uplift_even_when_null(spark):
    weeks = list(product([1], "AB", [True, False], [True, False], [100.0]))
    plan_df = spark.createDataFrame(
        weeks,
        [*SERIES_KEY, "planned_marketing", "planned_holiday", "predicted_box_orders"],
    )
    overrides = [
        (1, 1, "A", "marketing", 0.5, None),
        (2, 1, "A", "marketing", None, None),
    ]
    learned = [
        (1, box_type, event, uplift)
        for box_type in "AB"
        for event, uplift in (("marketing", 0.1), ("holiday", -0.2))
    ]
    adjusted_df = apply_planned_event_uplifts(
        plan_df,
        spark.createDataFrame(overrides, TABLE_SCHEMAS["uplift_overrides"]),
        spark.createDataFrame(learned, [*SERIES_KEY, "event_type", "uplift"]),
    )
    null_override = ("override", None, 100.0)
    holiday = ("learned", -0.2, 80.0)
    no_event = (None, None, 100.0)
    outcomes = [
        null_override,
        null_override,
        holiday,
        no_event,
        holiday,
        ("learned", 0.1, 110.0),
        holiday,
        no_event,
    ]
    assert_same_rows(
        adjusted_df, [week + outcome for week, outcome in zip(weeks, outcomes)]
    )
