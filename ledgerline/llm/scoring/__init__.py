"""Text likelihood scoring with a corpus unigram model and a small attention model."""
