"""Bus routes: reading depot files, typing the register and network figures."""

from urbanlens.plans import reference_sql


def reference(name: str) -> str:
    """DuckDB reference SQL of a bus-route query (``clean_bus_routes`` available as a relation)."""
    return reference_sql.load("transit", name, ("clean_bus_routes",))


def reference_names() -> list[str]:
    return reference_sql.available("transit")
