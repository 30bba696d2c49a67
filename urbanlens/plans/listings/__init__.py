"""Stored marketplace pages: ad cards, detail pages and the listings table built from them."""

from urbanlens.plans import reference_sql


def reference(name: str) -> str:
    """DuckDB reference SQL of a listings-file query."""
    return reference_sql.load("listings", name)


def reference_names() -> list[str]:
    return reference_sql.available("listings")
