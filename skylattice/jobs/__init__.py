"""Batch jobs that read input paths and publish tables to an output directory.

``flights`` may point to a flight table, an ingested table or raw flight files. ``register`` may
point to a table or coordinate files.
"""
