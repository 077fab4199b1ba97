"""Query plans for the take-up models."""
