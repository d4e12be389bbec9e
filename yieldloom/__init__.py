"""Spark jobs that transform polled token-market API responses into priced, cross-chain yield tables."""

__version__ = "0.1.0"
