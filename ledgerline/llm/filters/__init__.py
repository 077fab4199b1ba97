"""Training data filters for low-quality text, toxic text and secrets."""
