"""Operators that turn a raw text corpus into training data for language models.

They build on the library's general helpers. Nothing else in the library imports them.
"""
