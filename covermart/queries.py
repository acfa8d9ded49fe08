"""Discovery of built-in queries: public functions that take ``(spark, data_dir, ...)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "agents",
    "audits",
    "clients",
    "dashboards",
    "finance",
    "jobs",
    "models",
    "plans",
    "sketches",
    "steps",
    "streaming",
    "upsell",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries over the book of business, keyed by name."""
    packages = [importlib.import_module(f"covermart.{name}") for name in _PACKAGES]
    module_infos = [
        m for p in packages for m in pkgutil.iter_modules(p.__path__, f"{p.__name__}.")
    ]
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
