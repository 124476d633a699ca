"""Aggregation helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``; 0 if no row matches."""
    return F.sum(F.when(condition, _to_column(value)).otherwise(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if the denominator is 0."""
    return F.try_divide(100 * _to_column(numerator), denominator)


def explode_overall_and_region_scopes() -> Column:
    """Explode each row into an overall and a regional row, as columns ``scope`` and ``region``."""
    scopes = F.stack(F.lit(2), F.lit("all"), F.lit(None), F.lit("region"), "region")
    return scopes.alias("scope", "region")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
