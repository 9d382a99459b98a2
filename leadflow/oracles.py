"""Independent DuckDB statements of what some reports return.

Each ``<report>.sql`` file sits beside the code of its report and reads the
feed tables as views named after them. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Report name to DuckDB SQL, for every ``.sql`` file of the package."""
    out = {}
    for path in sorted(_HERE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
