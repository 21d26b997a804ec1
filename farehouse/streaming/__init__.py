"""Streaming jobs that keep the lake's tables up to date.

Each job resumes from a checkpoint in the lake and processes micro-batches idempotently, so it can
stop at any point without losing or duplicating rows.
"""
