"""Readers for the raw inputs: headerless labeled lines and typed connection records."""
