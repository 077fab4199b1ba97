"""Plans for feature diagnostics and feature selection."""
