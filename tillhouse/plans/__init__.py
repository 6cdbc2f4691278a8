"""Batch jobs that read a data directory, apply the shop's business rules and publish tables.

Jobs never modify their input. They write to `out_dir`, or to a scratch directory if none is given, and can be
rerun on the same directory to resume after an interruption.
"""
