"""Export filtered orders as downloadable CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.filters import OrderFilter, filter_orders
from tillhouse.sources.store import TableStore


def export_orders(store: TableStore, orders: DataFrame, selection: OrderFilter) -> str:
    """Write the selected orders as UTF-8 CSV with headers, and return the export's table name.

    Rows are sorted newest first, both within each file and across files in filename order. The
    export is named after its date range and overwrites any existing export with that name.
    """
    name = f"orders_{selection.date_from or 'start'}_{selection.date_to or 'end'}"
    with store.release() as release:
        release.replace(name, filter_orders(orders, selection), "export_csv")
    return name
