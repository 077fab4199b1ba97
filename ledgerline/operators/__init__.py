"""DataFrame transformations for cleaning, feature engineering and profiling."""
