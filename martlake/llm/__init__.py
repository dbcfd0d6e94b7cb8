"""Operators that turn a crawl of web documents into training data for language models."""
