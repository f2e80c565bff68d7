"""Registry of all analyses, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from buyerlens.plans import campaigns, clustering, customers, exports, sales, workflows

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sales, customers, clustering, exports, campaigns, workflows)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def writes_output(name: str) -> bool:
    """Return whether the analysis writes results, i.e. accepts an ``output`` parameter."""
    return "output" in inspect.signature(ANALYSES[name]).parameters
