"""Spark jobs that turn messy sales files into reliable tables, reports and site data."""

__version__ = "0.1.0"
