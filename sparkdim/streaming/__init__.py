"""Structured Streaming jobs that keep the activity tables current from hits."""
