"""Readers for the nine feeds: Parquet with the declared schema, and CSV bound by column position."""

from vitrine.sources.feeds import read_feed, read_feeds

__all__ = ["read_feed", "read_feeds"]
