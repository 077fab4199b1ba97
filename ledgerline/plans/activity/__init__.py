"""Plans for offer and account activity features."""
