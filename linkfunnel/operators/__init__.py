"""Operators Spark has no single built-in for, composed from DataFrame ops."""
