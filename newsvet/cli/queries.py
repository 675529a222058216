"""Registry of predefined queries for the ``query`` command."""

from __future__ import annotations

import inspect

from newsvet.plans import (
    classifier,
    files,
    ratings,
    requests,
    search,
    service,
    stores,
    text,
    topics,
)

QUERIES = {
    name: function
    for module in (
        classifier,
        files,
        ratings,
        requests,
        search,
        service,
        stores,
        text,
        topics,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def describe_queries() -> str:
    """Return help text listing each query's name and docstring, one per line."""
    return "\n".join(
        f"  {name:<30}{inspect.getdoc(QUERIES[name])}" for name in sorted(QUERIES)
    )
