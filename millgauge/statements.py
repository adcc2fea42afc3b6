"""Reference SQL statements that define the expected results of the jobs.

``NAME.sql`` sits next to the code of job ``NAME`` and defines its result in DuckDB SQL, without
regard for scalability. The tests compare each job's output against its statement. ``${other}``
expands to the statement in ``other.sql`` as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL statement exists for ``name``."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the SQL for ``name``, ready to run against views named after the source tables."""
    return render_sql_file(_SQL_FILES[name])


def render_sql_file(path: Path) -> str:
    """Render the SQL template at ``path``, expanding referenced statements as subqueries."""
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        name: f"({load_statement(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
