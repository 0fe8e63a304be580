"""Structured Streaming jobs: the live sensor monitor and streaming trip scoring."""
