"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements deliberately prioritize clarity over performance: the tests compare the Spark queries against them.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent
_FRAGMENT_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """Load a query's SQL, recursively replacing each ``${fragment}`` with the contents of ``shared/fragment.sql``."""
    template = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return _FRAGMENT_PLACEHOLDER.sub(
        lambda match: statement(f"shared/{match[1]}"), template
    )
