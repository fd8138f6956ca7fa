"""One reader per feed, each resolving leagues, seasons and matches from the feed's catalog."""

from pitchframe.readers.feeds import readers_of
from pitchframe.readers.fm import FmReader
from pitchframe.readers.sw import SwReader

__all__ = ["FmReader", "SwReader", "readers_of"]
