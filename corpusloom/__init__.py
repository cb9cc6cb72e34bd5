"""corpusloom: corpus-to-token preparation as composable Spark DataFrame jobs.

The package turns fetched corpus shards into training-ready token streams:
shard sampling and manifests, text extraction from JSON lines, exact seeded
splits, encoding, padding, ordered token streams with exact 64-bit
offsets, chunked token stores, binary and NPY exports, and a cache of
prepared corpora. Every step is a DataFrame transformation that Spark plans,
partitions and shuffles; Python runs only inside Arrow-batched tasks where a
tokenizer or a file writer has to.

Subpackages:

* ``functions``  column expressions (URL rules, JSON line status, token arrays)
* ``operators``  DataFrame operators (ordering, splits, segments, stores, ...)
* ``sources``    readers and writers (JSON lines, token arrays, corpora)
* ``plans``      whole jobs over named tables (cache reports, extraction, ...)
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
