"""Feature dependence measures and the feature selection based on them."""
