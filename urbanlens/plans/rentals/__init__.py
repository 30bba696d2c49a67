"""Rental listings: cleaning and the dashboard queries."""

from urbanlens.plans import reference_sql


def reference(name: str) -> str:
    """DuckDB reference SQL of a rental query (``clean_listings`` available as a relation)."""
    return reference_sql.load("rentals", name, ("clean_listings",))


def reference_names() -> list[str]:
    return reference_sql.available("rentals")
