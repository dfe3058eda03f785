"""Composed audit jobs: the batch audit run, replays, history and runnable jobs."""
