"""Reference SQL for the queries, one ``sql/<query>.sql`` file each.

Each file states, in plain SQL over tables registered under their own names,
what the query of the same name returns. The tests run both and compare, so
the SQL is written independently of the DataFrame code: window functions
where the library aggregates, whole-number rounding where the library uses
decimal helpers.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    folder = resources.files("frostline.operators") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


REFERENCE_SQL = load_reference_sql()
