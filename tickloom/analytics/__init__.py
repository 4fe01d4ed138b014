"""Batch analytics over stored bars and quotes, implemented as DataFrame transformations."""
