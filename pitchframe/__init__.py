"""Spark jobs that turn landed football feed payloads into tables, reports and models."""

from pitchframe.readers import FmReader, SwReader
from pitchframe.runtime import build_session
from pitchframe.sources.landing import Landing
from pitchframe.sources.tables import read_table

__all__ = ["FmReader", "Landing", "SwReader", "build_session", "read_table"]
