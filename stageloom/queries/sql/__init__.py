"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file is named after its query. A ``-- include: NAME`` line expands to the contents of
``shared/NAME.sql``, a common table expression shared by several statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent


def load_statements() -> dict[str, str]:
    return {
        file.stem: _expand_includes(file) for file in sorted(_SQL_FOLDER.glob("*.sql"))
    }


def _expand_includes(file: Path) -> str:
    def resolve_include(match: re.Match[str]) -> str:
        return _expand_includes(_SQL_FOLDER / "shared" / f"{match[1]}.sql").rstrip()

    return re.sub(
        r"-- include: (\w+)", resolve_include, file.read_text(encoding="utf-8")
    )
