"""Readers for the project's tables and for the topic log (batch and streaming)."""
