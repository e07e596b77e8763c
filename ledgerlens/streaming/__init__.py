"""Structured Streaming jobs over landed files.

Every sink is append-only and keyed by micro-batch id: a batch replayed after
a restart appends rows identical to those of its first attempt, and readers
take the latest batch per key, so nothing is lost, nothing counts twice and no
file is ever rewritten or deleted. Progress lives in checkpoint folders below
the job's output folder.
"""
