"""Spark jobs and reports for a cafe chain, its payroll and its food-delivery service."""

__version__ = "0.1.0"
