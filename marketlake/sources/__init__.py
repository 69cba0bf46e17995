"""Readers that turn captured payloads into tables."""
