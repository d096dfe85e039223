"""Batch and streaming readers for tables, text folders and generated sequences."""
