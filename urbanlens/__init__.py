"""urbanlens: Spark jobs that turn collected rental ads, job vacancies and bus-route
registers into typed tables and answer descriptive questions about them.

Layout:
    sources/    reading the stored tables and raw files, writing CSV and JSON
    functions/  column expressions (parsing numbers, clock ranges, room counts, prices)
    operators/  generic DataFrame operators (ranking, exact quantiles, histograms, ...)
    plans/      the domain jobs and queries (rentals, vacancies, transit, listings)
    streaming/  incremental ingestion of newly stored pages
"""

from urbanlens.session import build_session

__all__ = ["build_session"]
