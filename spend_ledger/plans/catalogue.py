"""Query discovery for the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spend_ledger import plans

Query = Callable[..., DataFrame]


def get_queries_by_area() -> dict[str, dict[str, Query]]:
    """Return the public functions of each `plans.<area>.queries` module, keyed by area and name."""
    areas = (
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    )
    return {
        area: _get_public_functions(f"{plans.__name__}.{area}.queries")
        for area in areas
    }


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for area_queries in get_queries_by_area().values()
        for name, query in area_queries.items()
    }


def _get_public_functions(module_name: str) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    }
