"""Readers for the input tables, the append-only settlement store and the text-file sink."""
