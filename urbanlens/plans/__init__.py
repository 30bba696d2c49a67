"""Domain jobs and queries: rentals, vacancies, transit and stored-page extraction."""
