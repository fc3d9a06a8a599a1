"""Scans of landed brokerage responses and the storage of flat tables."""
