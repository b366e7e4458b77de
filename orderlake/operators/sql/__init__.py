"""DuckDB statements that state independently what some reports return.

Each ``<report>.sql`` file reads the raw input tables registered as views under
their input names (``purchases``, ``customers``, ...). Tests run them next to the
Spark reports and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
