"""Spark jobs for an online shop: listing cleaning, sales reports, data quality and order intake."""

from shelfledger.session import get_session
from shelfledger.sources.tables import open_tables

__all__ = ["get_session", "open_tables"]
