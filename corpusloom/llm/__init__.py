"""Operators for building language-model training sets: filtering, deduplication, mixing, packing, search."""
