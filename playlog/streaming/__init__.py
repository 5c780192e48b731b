"""Structured Streaming jobs: loading pages or plays as they land, and live summaries."""
