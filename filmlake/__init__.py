"""Crawl, load, search and analyse a movie catalogue on Apache Spark."""

from filmlake.rules import LoadRules
from filmlake.session import build_session
from filmlake.sources.catalog import Catalog
from filmlake.sources.landing import Landing

__all__ = ["Catalog", "Landing", "LoadRules", "build_session"]
