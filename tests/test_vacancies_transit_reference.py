"""Vacancy and bus-route queries against their DuckDB reference SQL, on regular and odd data."""

import pytest

from compare import assert_same_rows, duckdb_rows, find_query
from urbanlens.plans import transit, vacancies

CASES = [("vacancies", n) for n in vacancies.reference_names()] + [("transit", n) for n in transit.reference_names()]
DOMAINS = {"vacancies": vacancies, "transit": transit}


@pytest.mark.parametrize("domain,name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference(spark, request, domain, name, which):
    data_dir = request.getfixturevalue(which)
    df = find_query(name)(spark, data_dir)
    ref_cols, ref_rows = duckdb_rows(data_dir, DOMAINS[domain].reference(name))
    assert_same_rows(df.columns, df.collect(), ref_cols, ref_rows)
