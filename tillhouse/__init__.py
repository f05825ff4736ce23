"""Tillhouse: build a validated star schema and reports from raw retail feeds."""

__version__ = "0.1.0"
