"""Structured Streaming jobs that incrementally update tables, lookups and models."""
