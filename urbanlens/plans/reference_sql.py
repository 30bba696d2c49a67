"""Reference SQL of the queries, for checking them against an independent engine.

Each query with a stated result has a ``<query>.sql`` file beside its code,
written for DuckDB over the stored tables registered as views by table name.
Files may use the domain's cleaned table (for example ``clean_listings``) as a
relation; :func:`load` puts that table's own SQL in front as a CTE.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(domain: str, name: str) -> str:
    return (_HERE / domain / f"{name}.sql").read_text(encoding="utf-8")


def available(domain: str) -> list[str]:
    return sorted(p.stem for p in (_HERE / domain).glob("*.sql"))


def load(domain: str, name: str, bases: tuple[str, ...] = ()) -> str:
    """The SQL of ``name``, with the SQL of each base table prepended as a CTE."""
    body = _read(domain, name)
    ctes = [(b, _read(domain, b)) for b in bases if b != name]
    if not ctes:
        return body
    prefix = ",\n".join(f"{b} AS (\n{sql.strip()}\n)" for b, sql in ctes)
    return f"WITH {prefix}\nSELECT * FROM (\n{body.strip()}\n) AS q"
