"""Source file discovery and readers with schema inference."""

from lakesmelt.sources.files import Source, SourceRows
from lakesmelt.sources.folder import open_source
from lakesmelt.sources.reading import read_source

__all__ = ["Source", "SourceRows", "open_source", "read_source"]
