"""Readers for the three inputs: posts, the feed folder and the export folder."""

from postpulse.sources.posts import POST_SCHEMA, read_post_csv, read_posts
from postpulse.sources.feed import (
    FEED_CSV_OPTIONS,
    bad_records,
    good_records,
    list_feed_files,
    read_feed,
)

__all__ = [
    "POST_SCHEMA", "read_post_csv", "read_posts",
    "FEED_CSV_OPTIONS", "bad_records", "good_records", "list_feed_files", "read_feed",
    
    
]
