"""Plans for running the batch jobs."""
