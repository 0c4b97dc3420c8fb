"""Registry of queries by name, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barhouse.queries import (
    feed,
    indicators,
    learned,
    loads,
    market,
    models,
    quality,
    refreshes,
    screens,
    streams,
)

_MODULES = (
    feed,
    loads,
    models,
    refreshes,
    quality,
    indicators,
    screens,
    market,
    learned,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
