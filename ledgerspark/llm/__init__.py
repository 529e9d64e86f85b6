"""Operators that turn a raw text corpus into clean, counted and encoded training data."""
