"""Window functions, percentiles and joins that stay parallel under heavy key skew."""
