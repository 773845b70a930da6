"""Structured Streaming loader for payment messages."""
