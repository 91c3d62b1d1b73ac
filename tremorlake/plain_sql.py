"""Single-node reference SQL (DuckDB) that defines each job's expected output, ignoring scale.

Queries are stored in the `sql` directory next to each job's code and read the input tables through
views of the same names. A `{{name}}` placeholder expands to the query `name` as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a reference query exists for `name`."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the query `name`, recursively inlining the queries it references."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_plain_sql(match[1])})", template
    )
