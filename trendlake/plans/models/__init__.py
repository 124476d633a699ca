"""Regression, prediction and clustering of videos and channels.

The predictive jobs train on data before a cutoff date and return predictions alongside the actual
outcomes after it, so every run doubles as a holdout evaluation.
"""

from datetime import date

HOLDOUT_START_DATE = date(2024, 2, 1)
