"""Discover query functions by name and parse their arguments from strings."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.feeds import FEEDS, Feed

_QUERY_PACKAGES = ("plans", "quality", "analytics", "streaming", "learning")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions whose only required parameters are ``(spark, source)``, keyed by name."""
    queries = {}
    for package in (import_module(f"tillhouse.{name}") for name in _QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source",
    ]


def parse_query_arguments(
    query: Callable, raw_args: Mapping[str, str]
) -> dict[str, Any]:
    """Convert each string argument to the type of its parameter's default. Sequences are comma-separated."""
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(query).parameters.items())[2:]
    }
    if unknown := sorted(set(raw_args) - set(defaults)):
        raise ValueError(
            f"{query.__name__} has no {', '.join(unknown)}; it takes {', '.join(defaults) or 'nothing'}"
        )
    return {
        name: _parse_as_default_type(defaults[name], text)
        for name, text in raw_args.items()
    }


def _parse_as_default_type(default: Any, text: str) -> Any:
    if isinstance(default, tuple):
        return tuple(
            _parse_as_default_type(default[0], item) for item in text.split(",") if item
        )
    if isinstance(default, date):
        return default.fromisoformat(text)
    if isinstance(default, Feed):
        return FEEDS[text]
    return text if default is None else type(default)(text)
