"""End-to-end jobs that read the ledger, run several operators and write tables.

Every run writes into a folder of its own (``out_dir``), which must not exist
yet; nothing is overwritten or deleted. Later stages read back what earlier
stages wrote, which cuts lineage and lets a restarted stage start from stored
data instead of recomputing from the sources.
"""
