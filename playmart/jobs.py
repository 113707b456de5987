"""Registry of named jobs. Each job takes a Spark session and a dataset directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import jobs as matching
from playmart.mining import jobs as mining
from playmart.plans import jobs as plans
from playmart.quality import jobs as quality
from playmart.reports import jobs as reports
from playmart.sources import jobs as sources
from playmart.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (sources, plans, quality, matching, reports, mining, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
