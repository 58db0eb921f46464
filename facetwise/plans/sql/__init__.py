"""Reference implementations of the queries in plain DuckDB SQL.

The statements target small tables and favor obvious correctness over speed. They share no code or
constants with the Spark queries that are tested against them. In a statement, ``$name`` expands
to another statement or to a fragment in ``shared/``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__)


def list_sql_queries() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load the named query's SQL and expand its placeholders. The SQL expects each table as a view of the same name."""
    file = _SQL_DIR / f"{name}.sql"
    template = Template(
        (file if file.is_file() else _SQL_DIR / "shared" / file.name)
        .read_text()
        .strip()
    )
    return template.substitute(
        {
            placeholder: load_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
