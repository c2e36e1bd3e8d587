"""Registry of the standard studies by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skylattice.queries import (
    centrality,
    components,
    coordinates,
    estimates,
    flows,
    graphs,
    network,
    paths,
    records,
    routes,
    streams,
    structure,
)

_MODULES = (
    records,
    coordinates,
    graphs,
    network,
    routes,
    paths,
    centrality,
    components,
    structure,
    flows,
    streams,
    estimates,
)

STUDIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
