"""Registry of the queries that run on a dataset folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.plans.analytics import queries as analytics
from martwright.plans.audit import queries as audit
from martwright.plans.estimates import queries as estimates
from martwright.plans.history import queries as history
from martwright.plans.identity import queries as identity
from martwright.plans.load import queries as load
from martwright.plans.maintenance import queries as maintenance
from martwright.plans.models import queries as models
from martwright.plans.reports import queries as reports
from martwright.streaming import queries as streaming

QUERY_MODULES = (
    load,
    reports,
    audit,
    maintenance,
    history,
    analytics,
    identity,
    estimates,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
