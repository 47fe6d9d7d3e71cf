"""Workforce skills analytics on Spark: skill profiles, gap analysis and change tracking."""

__version__ = "0.1.0"
