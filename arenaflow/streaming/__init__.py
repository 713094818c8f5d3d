"""Structured Streaming jobs: the topic and the landing area read as streams.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch as a version keyed by the batch id, so a replayed batch after a
restart supersedes its first attempt instead of adding to it.
"""
