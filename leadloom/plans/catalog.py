"""Registry of the ready-to-run queries, for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans import (
    audits,
    backlog,
    crm,
    enrichment,
    ingest,
    models,
    network,
    reports,
    sketches,
    streams,
    sync,
    warehouse,
)

QUERY_MODULES = [
    ingest,
    sync,
    backlog,
    enrichment,
    crm,
    warehouse,
    audits,
    reports,
    network,
    sketches,
    models,
    streams,
]


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
