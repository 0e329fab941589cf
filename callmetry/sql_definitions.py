"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each query with an exact result has a ``sql/<name>.sql`` file in its package. The SQL is written for
clarity rather than scale, and the tests compare the Spark job's output against it. A ``${other}``
placeholder expands to the definition named ``other``.
"""

from pathlib import Path
from string import Template


def load_sql_definitions(*extra_roots: Path) -> dict[str, str]:
    """Load fully expanded SQL statements by name from this package and ``extra_roots``."""
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8"))
        for root in (Path(__file__).parent, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }

    def expand(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {ref: expand(ref) for ref in template.get_identifiers()}
        )

    return {name: expand(name) for name in templates}
