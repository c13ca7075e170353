"""Readers for the raw feeds and the landed file layouts."""

from hardwood.sources.feeds import (
    current_game_rows,
    current_plays,
    game_feed,
    game_feed_scan,
    latest_fetch,
    league_rows,
    play_feed,
    read_table,
    transactions,
)
from hardwood.sources.landed import gamelogs_csv_scan, plays_parquet_scan

__all__ = [
    "current_game_rows",
    "current_plays",
    "game_feed",
    "game_feed_scan",
    "gamelogs_csv_scan",
    "latest_fetch",
    "league_rows",
    "play_feed",
    "plays_parquet_scan",
    "read_table",
    "transactions",
]
