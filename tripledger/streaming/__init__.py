"""Streaming versions of the jobs. Late rows are never dropped, and batch replays are idempotent."""
