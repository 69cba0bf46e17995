"""Partitioned writers and read-back helpers."""
