"""Job vacancies: flattening API pages, cleaning, classification and insights."""

from urbanlens.plans import reference_sql


def reference(name: str) -> str:
    """DuckDB reference SQL of a vacancy query (``clean_vacancies`` available as a relation)."""
    return reference_sql.load("vacancies", name, ("clean_vacancies",))


def reference_names() -> list[str]:
    return reference_sql.available("vacancies")
