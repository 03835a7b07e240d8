"""Leaderboard update feed: forward one pub/sub channel's payloads unchanged.

Only messages of type exactly ``message`` on channel exactly
``leaderboard:updates`` pass; subscribe, unsubscribe and pattern messages are
control traffic. The filter is stateless, so the stream runs in append mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPDATE_CHANNEL = "leaderboard:updates"
MESSAGE_TYPE = "message"


def leaderboard_updates(messages: DataFrame) -> DataFrame:
    """``seq, data`` of the update channel's data messages (batch or stream)."""
    return (messages.where((F.col("channel") == UPDATE_CHANNEL) & (F.col("type") == MESSAGE_TYPE))
            .select("seq", "data"))
