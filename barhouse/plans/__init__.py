"""Batch jobs that write to a warehouse. Each is safe to rerun or restart after an interruption."""
