"""Batch jobs: each takes its inputs and an output directory, writes its tables and returns them."""
