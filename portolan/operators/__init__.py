"""Reusable DataFrame operators.  They know nothing about countries or visas."""
