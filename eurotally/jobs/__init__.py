"""Batch jobs that write tables to an output directory. Each is safe to rerun after an interruption."""
