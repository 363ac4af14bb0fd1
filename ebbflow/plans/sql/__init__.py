"""Reference SQL (DuckDB dialect) stating what several queries return.

``live_rows.sql`` defines the live rows of the six logs as common table
expressions; each query file is a SELECT over them.  ``reference_sql(name)``
returns a complete statement for tables registered under their log names.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """A complete statement; files whose first line is ``-- raw`` read the
    logs directly, the others are prefixed with the live-row expressions."""
    body = _read(name)
    if body.startswith("-- raw"):
        return body
    return f"WITH {_read('live_rows')}\n{body}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "live_rows.sql")
