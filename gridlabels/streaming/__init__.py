"""Structured Streaming jobs: continuous pass ingest, pass health and county labels.

Each job keeps its progress in a checkpoint folder and writes through an
idempotent or exactly-once sink, so a stopped or crashed job resumes where it
left off without losing or repeating work.
"""
