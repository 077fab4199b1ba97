"""Batch jobs that read and write named datasets through the catalog."""
