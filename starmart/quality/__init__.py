"""Data quality: key checks, quarantines and reconciliations."""
