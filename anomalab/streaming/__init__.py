"""Structured Streaming jobs over arriving connection records and detector scores.

Every job keeps its progress in a checkpoint folder and writes with idempotent
micro-batches, so a stop and restart neither loses nor repeats output rows.
"""
