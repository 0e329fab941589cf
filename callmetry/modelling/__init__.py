"""Statistical and predictive models. All computation that scales with data size runs in Spark."""

from datetime import date

# Default cutoff for time-based train/test splits. Models are trained on calls before this date.
TRAINING_END = date(2025, 1, 1)
