"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eurotally.plans.analytics import queries as analytics
from eurotally.plans.audits import queries as audits
from eurotally.plans.corrections import queries as corrections
from eurotally.plans.feed import queries as feed
from eurotally.plans.positions import queries as positions
from eurotally.plans.rates import queries as rates
from eurotally.plans.statements import queries as statements
from eurotally.plans.streams import queries as streams
from eurotally.plans.uploads import queries as uploads

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    uploads,
    statements,
    rates,
    feed,
    audits,
    corrections,
    positions,
    streams,
    analytics,
)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
