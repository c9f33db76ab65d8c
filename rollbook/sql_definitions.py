"""Reference DuckDB SQL for each query, used by the tests to verify the output of the jobs.

The statements are stored in a `sql` directory next to their query's code, and read the six source
tables by name. The placeholder `{{other}}` expands to the result of another statement. `{{other
after landing students attendance}}` is that result after the named feeds are loaded into bronze.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?: after landing ([a-z ]+))?\}\}")


def list_definitions() -> list[str]:
    return list(_SQL_FILES)


def render_definition(name: str, landed_feeds: Collection[str] = ()) -> str:
    """Return the named SQL statement with all placeholders expanded."""
    if name.removeprefix("bronze_") in landed_feeds:
        return render_definition(f"{name}_after_landing")
    return expand_placeholders(
        _SQL_FILES[name].read_text(encoding="utf-8"), landed_feeds
    )


def expand_placeholders(statement: str, landed_feeds: Collection[str] = ()) -> str:
    """Replace the placeholders in a statement with subqueries."""

    def render_subquery(placeholder: re.Match) -> str:
        name, feeds = placeholder.groups()
        return (
            f"(\n{render_definition(name, feeds.split() if feeds else landed_feeds)})"
        )

    return _PLACEHOLDER.sub(render_subquery, statement)
