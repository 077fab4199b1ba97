"""Query plans for the streaming jobs."""
