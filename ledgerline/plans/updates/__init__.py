"""Query plans for merging incremental extracts."""
