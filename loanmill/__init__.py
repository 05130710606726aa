"""Loanmill: a consumer-loan warehouse and its credit-risk analytics on Apache Spark."""

__version__ = "0.1.0"
