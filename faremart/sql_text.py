"""Load the reference SQL (DuckDB dialect) that defines each query's expected result.

Tests compare each query with its reference SQL. A statement can include another as a subquery
through a `$name` placeholder.
"""

from pathlib import Path
from string import Template

_LIBRARY = Path(__file__).parent


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load `sql/<name>.sql` from the package or `extra_roots` and inline its subqueries."""
    paths = [
        path
        for root in (_LIBRARY, *extra_roots)
        for path in root.rglob(f"sql/{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}")
    template = Template(paths[0].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql(ref, *extra_roots)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
