"""Structured Streaming jobs over landed export files, with checkpoints for restarts."""
