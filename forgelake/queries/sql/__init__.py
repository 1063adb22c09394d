"""Independent reference implementations of the queries, written in DuckDB SQL over views of the input tables.

Each file contains one query and is named after it. An optional first line, ``-- uses: a, b``, declares
its dependencies on relations in ``shared``.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_DIR = _ROOT / "shared"
_USES_PREFIX = "-- uses:"


@dataclass(frozen=True)
class Statement:
    """A query's ``body`` and the shared ``relations`` it requires, in dependency order."""

    body: str
    relations: dict[str, str]

    @classmethod
    def read(cls, path: Path) -> Statement:
        """Read a SQL file and recursively resolve its dependencies."""
        body = path.read_text(encoding="utf-8")
        deps = (
            body.partition("\n")[0].removeprefix(_USES_PREFIX).split(",")
            if body.startswith(_USES_PREFIX)
            else []
        )
        relations = {}
        for name in map(str.strip, deps):
            dependency = cls.read(_SHARED_DIR / f"{name}.sql")
            relations |= {**dependency.relations, name: dependency.body}
        return cls(body, relations)

    def standalone(self) -> str:
        """Return self-contained SQL with the shared relations inlined as CTEs."""
        ctes = ",\n".join(
            f"{name} AS (\n{body})" for name, body in self.relations.items()
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{self.body})" if ctes else self.body


def load_statements(sql_dir: Path = _ROOT) -> dict[str, Statement]:
    """Load all query files under ``sql_dir`` as statements, keyed by query name."""
    return {
        path.stem: Statement.read(path)
        for path in sorted(sql_dir.rglob("*.sql"))
        if path.parent != _SHARED_DIR
    }
