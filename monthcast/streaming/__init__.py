"""Structured Streaming jobs."""

from monthcast.streaming.panel_stream import panel_updates, run_until_caught_up, start_panel_stream

__all__ = ["panel_updates", "run_until_caught_up", "start_panel_stream"]
