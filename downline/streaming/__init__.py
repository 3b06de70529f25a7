"""Structured Streaming jobs over tables that grow by appended files."""
