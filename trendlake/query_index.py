"""Registry of queries by name. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans.ingest import queries as ingest
from trendlake.plans.maintenance import queries as maintenance
from trendlake.plans.models import queries as models
from trendlake.plans.quality import queries as quality
from trendlake.plans.reports import queries as reports
from trendlake.plans.tags import queries as tags
from trendlake.plans.warehouse import queries as warehouse
from trendlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        warehouse,
        maintenance,
        streaming,
        quality,
        reports,
        tags,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
