"""Registry of named queries. Each takes a SparkSession and a directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.analytics import queries as analytics
from rollbook.models import queries as models
from rollbook.plans import queries as plans
from rollbook.quality import queries as quality
from rollbook.reports import queries as reports
from rollbook.sources import queries as sources
from rollbook.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, reports, sources, quality, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
