"""Schema and default settings for the income classification service that the jobs support."""

from __future__ import annotations

from datetime import UTC, datetime

from sparkmon.contract import CATEGORICAL, NUMERIC, Contract, Feature, Target
from sparkmon.operators.derived import any_positive, band, difference, clipped_log1p

INCOME = Target("income", negative="<=50K", positive=">50K")

# Feature names and kinds only. Bounds and levels are loaded from the feature_specs table.
INCOME_CONTRACT = Contract(
    (
        Feature("age", NUMERIC),
        Feature("workclass", CATEGORICAL),
        Feature("education_num", NUMERIC),
        Feature("marital_status", CATEGORICAL),
        Feature("occupation", CATEGORICAL),
        Feature("relationship", CATEGORICAL),
        Feature("race", CATEGORICAL),
        Feature("sex", CATEGORICAL),
        Feature("capital_gain", NUMERIC),
        Feature("capital_loss", NUMERIC),
        Feature("hours_per_week", NUMERIC),
        Feature("native_country", CATEGORICAL),
    ),
    INCOME,
)

# Engineered features shared by training and serving.
DERIVED_FEATURES = (
    difference("net_capital", "capital_gain", "capital_loss"),
    any_positive("has_capital_flow", "capital_gain", "capital_loss"),
    clipped_log1p("log_capital_gain", "capital_gain"),
    band(
        "hours_band",
        "hours_per_week",
        up_to={"part_time": 34, "full_time": 44},
        beyond="overtime",
    ),
)

DEVELOPMENT_FILTER = "role = 'development'"
HOLDOUT_FILTER = "role = 'test'"

MODEL_NAME = "income-core"
MODEL_VERSION = "3"
SEED = 42
WINDOW_ROWS = 2_000
REFERENCE_SAMPLE_ROWS = 10_000

# Traffic before this timestamp is the stable baseline that later traffic is compared against.
BASELINE_END = datetime(2025, 3, 10, tzinfo=UTC)

# End of the logged traffic, and the default as-of timestamp for reports on it.
TRAFFIC_END = datetime(2025, 3, 17, tzinfo=UTC)
