"""Preparation of web pages and documents as language-model training data."""
