"""Reference SQL for the Spark queries, written for DuckDB views over the same tables.

The files live in a ``sql`` directory next to each package's queries and never run in production.
They specify the expected results as simply as possible, and tests check the Spark output against
them.
"""

from pathlib import Path
from types import ModuleType


def get_sql_definition(module: ModuleType, name: str) -> str:
    """Return the reference SQL for the query ``name`` in ``module``."""
    return (_folder(module) / f"{name}.sql").read_text(encoding="utf-8")


def list_sql_queries(module: ModuleType) -> list[str]:
    """List the names of the module's queries that have reference SQL."""
    return sorted(path.stem for path in _folder(module).glob("*.sql"))


def _folder(module: ModuleType) -> Path:
    return Path(module.__file__).parent / "sql"
