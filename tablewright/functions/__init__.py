"""Scalar column functions: derivations, text cleaning and SQL-registered helpers."""
