"""Explicit schemas and file readers for batch and streaming jobs."""
