"""Parsing and validation of raw inputs: notifications, the province lookup table, and stored offsets and counters."""
