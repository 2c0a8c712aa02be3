"""Structured Streaming versions of the reports, over tables that batches can write again."""
