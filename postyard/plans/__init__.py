"""Predefined plans that run every job and report against a snapshot of the system.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The snapshot is never modified: a job
runs on copies in a new directory in shared scratch storage, and its output is read back.
"""
