"""Operators for preparing language-model training text: scoring, counting, cleaning, de-duplication and mixing."""
