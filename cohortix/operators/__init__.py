"""Reusable DataFrame operators: clustering, statistics, encoding, splitting, evaluation and models."""
