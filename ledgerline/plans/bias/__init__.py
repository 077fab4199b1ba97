"""Plans for analysing class imbalance and bias."""
