"""Fraud-ring detection on Spark: account profiles, a link graph and a GraphSAGE classifier."""

__version__ = "0.1.0"
