"""Spark jobs that turn the raw exports of a shop-ledger app into profiles and reports."""

__version__ = "0.1.0"
