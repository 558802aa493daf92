"""Scans of the landed raw tables and the stores results are written to."""
