"""Batch jobs that write their results to storage. Each job is safe to rerun after an interruption."""
