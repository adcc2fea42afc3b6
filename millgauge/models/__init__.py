"""Statistical and machine learning models for OEE, failures and scrap."""

from datetime import date

# By default, predictive jobs train on rows before this date and score the rest.
TRAIN_CUTOFF_DATE = date(2024, 4, 1)
