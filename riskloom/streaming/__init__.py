"""Structured Streaming jobs that keep persistent tables up to date and recover after restarts."""
