"""Detect PII and secrets in text and replace them with realistic surrogates."""
