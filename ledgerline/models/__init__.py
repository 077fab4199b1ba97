"""Loan take-up models and their evaluation."""
