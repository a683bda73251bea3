"""Readers of landed employee lines, CSV files and document collections."""
