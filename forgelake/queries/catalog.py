"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect

from forgelake.queries import audit, cross_source, identity, usage, webhooks

QUERIES = {
    name: function
    for module in (webhooks, audit, usage, identity, cross_source)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
