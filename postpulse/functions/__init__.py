"""Column expressions shared by every job."""

from postpulse.functions.text import (
    explode_tokens,
    fold,
    is_hashtag,
    is_mention,
    is_word,
    split_tokens,
    utf16_at_least,
    utf16_longer_than,
    utf16_units,
)
from postpulse.functions.event_time import (
    event_time,
    hour_seconds,
    post_day,
    reject_reason,
)

__all__ = [
    "explode_tokens", "fold", "is_hashtag", "is_mention", "is_word", "split_tokens",
    "utf16_at_least", "utf16_longer_than", "utf16_units",
    "event_time", "hour_seconds", "post_day", "reject_reason",
    
]
