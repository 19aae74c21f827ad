"""Externally published tables and their privacy rules."""
