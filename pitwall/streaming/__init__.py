"""Structured Streaming jobs over timing tables that arrive as files.

Each job keeps its progress in a checkpoint folder, so it can be stopped at
any point and restarted without losing or double-counting rows.
"""

from pitwall.streaming.battles import battles_query, battles_table
from pitwall.streaming.jobs import (
    file_stream,
    leaderboard_query,
    leaderboard_table,
    locations_dedup_query,
    run_to_end,
    track_status_query,
    track_status_table,
)

__all__ = ["battles_query", "battles_table", "file_stream", "leaderboard_query", "leaderboard_table", "locations_dedup_query",
           "track_status_query", "track_status_table", "run_to_end"]
