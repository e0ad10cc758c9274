"""Reporting periods used by the standard plans."""

from datetime import date

from tillhouse.operators.filters import OrderFilter

FINANCIAL_YEAR = OrderFilter(date(2024, 4, 1), date(2025, 3, 31))
PREVIOUS_YEAR = OrderFilter(date(2023, 4, 1), date(2024, 3, 31))
SECOND_HALF_YEAR = OrderFilter(date(2024, 10, 1), date(2025, 3, 31))
FESTIVE_SEASON = OrderFilter(date(2023, 10, 15), date(2024, 2, 10))
END_OF_FIRST_HALF = date(2024, 9, 30)

# Train/test cutoff: models train on earlier orders and are evaluated on the quarter starting here.
START_OF_LAST_QUARTER = date(2025, 1, 1)
