"""Structured Streaming jobs: running means, fan-out sinks, per-minute message rates."""
