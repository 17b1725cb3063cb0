"""Replicate ERP change data into typed analytics tables with Spark."""

from rowferry.options import Mode, Options

__all__ = ["Mode", "Options"]
