"""Tillhouse: PySpark warehouse jobs, reports, experiments and models for an online shop."""

__version__ = "0.1.0"
