"""Operators that turn web pages and documents into training data for language models.

They work on any table with an integer ID and a text column. ``queries`` applies each of them to a
data directory, and ``stages`` wraps them as pipeline stages that filter or rewrite documents.
"""
