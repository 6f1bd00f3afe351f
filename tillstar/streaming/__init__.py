"""Structured Streaming jobs. ``start_*`` runs on a live stream, ``stream_*`` replays a table."""

from tillstar.streaming.corrections import stream_quick_corrections
from tillstar.streaming.kpis import (
    stream_conversion_by_month,
    stream_customer_share,
    stream_sliding_kpis,
)
from tillstar.streaming.mirror import stream_merge_facts
from tillstar.streaming.sessions import stream_shopping_sessions
from tillstar.streaming.wide_table import stream_star_append

__all__ = [
    "stream_conversion_by_month",
    "stream_customer_share",
    "stream_merge_facts",
    "stream_quick_corrections",
    "stream_shopping_sessions",
    "stream_sliding_kpis",
    "stream_star_append",
]
