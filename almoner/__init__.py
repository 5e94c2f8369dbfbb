"""Almoner: Spark jobs for managing a nonprofit's campaigns, donations, expenses and volunteers."""

from almoner.database import Database
from almoner.session import build_session
from almoner.sources.warehouse import Warehouse, open_database, read_requests

__all__ = ["Database", "Warehouse", "build_session", "open_database", "read_requests"]
