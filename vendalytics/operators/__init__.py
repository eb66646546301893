"""Reusable DataFrame building blocks used by the plans."""
