"""Structured Streaming jobs that keep the audit tables and reports current.

Each job reads a stream (usage pings, seat removal requests, subscription
changes), records its progress in a checkpoint folder so that a restart
resumes where it stopped, and writes its results so that replaying a
micro-batch after a failure neither loses nor doubles anything.
"""
