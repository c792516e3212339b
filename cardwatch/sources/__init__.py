"""Readers for the bank's tables and the daily feeds, the landing-zone check, and sinks."""
