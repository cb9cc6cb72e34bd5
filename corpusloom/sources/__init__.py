"""Readers and writers: JSON lines shards, named files, token arrays, corpora."""
