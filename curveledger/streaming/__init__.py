"""Structured Streaming jobs. Each can stop at any point and restart without losing or duplicating rows."""
