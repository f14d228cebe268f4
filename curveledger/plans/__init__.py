"""Yield curve analyses implemented as DataFrame transformations."""
