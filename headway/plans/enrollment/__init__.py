"""Enrollment and test participation jobs."""
