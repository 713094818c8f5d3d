"""Operators that turn a document corpus into training data: cleaning, deduplication, classification and packing."""
