"""Default parameters for reports and jobs. Nothing depends on the wall clock."""

# When the stored tables were snapshotted. The feeds cover the period from then until FEEDS_END.
SNAPSHOT_TIME = "2023-01-01"
FEEDS_END = "2023-04-01"

# Category and reporting period for the standard reports.
CATEGORY_ID = 1
PERIOD_START = "2022-01-01"
PERIOD_END = "2022-12-31"

# Train/test split: models are trained on orders before this time and evaluated on the rest.
TRAINING_END = "2022-10-01"

# Shipped orders and unused accounts from before this time are archived or deleted.
RETENTION_CUTOFF = "2022-01-01"
