"""Parsers that turn raw feed rows, logs, pages and documents into rows."""
