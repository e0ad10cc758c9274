"""Warehouse write jobs: extract, load, incremental updates, dashboard datasets and exports."""
