"""Text tokenization and conversion of token ids into training sequences."""
