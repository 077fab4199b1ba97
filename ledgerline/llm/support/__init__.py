"""Shared utilities for the corpus operators: arrays, words, scratch tables and model fitting."""
