"""Operators that turn web pages, documents and conversations into language-model training data."""
