"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

from inspect import getmembers, isfunction

from zonecast.plans import (
    bulletins,
    changes,
    ingest,
    mail,
    monitoring,
    notifications,
    streams,
    tables,
    weather,
)

QUERIES = {
    name: function
    for module in (
        bulletins,
        changes,
        ingest,
        mail,
        monitoring,
        notifications,
        streams,
        tables,
        weather,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
