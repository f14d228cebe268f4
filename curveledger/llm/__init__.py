"""Operators that turn a text corpus into training data for language models.

This package is optional: nothing else in the library imports it, so deployments that do not need it can omit it.
"""
