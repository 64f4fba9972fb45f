"""Build, maintain and analyse a sales mart from wide text exports, on Spark."""

from martwright.mart import Mart
from martwright.session import build_session
from martwright.sources.dataset import read_mart
from martwright.sources.export import Export
from martwright.sources.export_files import open_export
from martwright.sources.store import TableStore

__all__ = ["Export", "Mart", "TableStore", "build_session", "open_export", "read_mart"]
