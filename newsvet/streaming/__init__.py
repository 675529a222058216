"""Streaming jobs. Each resumes from its progress directory and handles replayed batches idempotently."""
