"""Feed schemas and readers for the raw clinical tables and governance logs."""

from carelake.sources.feeds import FEEDS, FEED_SCHEMAS, read_feed, feed_location

__all__ = ["FEEDS", "FEED_SCHEMAS", "read_feed", "feed_location"]
