"""Spark runtime utilities: sessions, file system access and scratch storage for intermediate tables."""
