"""Daily inventory and sales tables, reports and forecasts for a retail chain, built on PySpark."""

from shelfledger.rules import DEFAULT_RULES, Rules
from shelfledger.sources.reader import Sources

__all__ = ["DEFAULT_RULES", "Rules", "Sources"]
