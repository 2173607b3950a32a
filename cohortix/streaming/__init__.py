"""Incremental jobs: streaming monthly revenue and idempotent batch merges."""
