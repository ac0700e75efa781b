"""Load the DuckDB reference SQL that defines each query's expected result.

Each package stores its reference SQL in `sql/<query>.sql`, written against views of the archive's
tables. A file can include another as a subquery with a `${name}` placeholder.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def sql(name: str) -> str:
    """Return the named file's SQL statement with all references expanded."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(text: str) -> str:
    """Replace each `${name}` with that file's statement in parentheses."""
    template = Template(text)
    return template.substitute(
        {name: f"(\n{sql(name)})" for name in template.get_identifiers()}
    )
