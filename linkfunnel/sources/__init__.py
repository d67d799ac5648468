"""Readers for the event tables and the raw export lines."""
