"""Plans for analysing age outliers."""
