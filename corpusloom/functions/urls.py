"""Rules for shard link lines and URLs.

A link list line holds a URL, or ``URL DEST`` in a processed list. URLs
compare in a normalized form: trimmed, scheme and host lower-cased, one
trailing ``?download=true`` removed; the path keeps its case. A shard's local
name joins the last three path parts with ``_``, because file base names
repeat across directories.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix that download links carry and local names drop.
DOWNLOAD_SUFFIX = "?download=true"

# Prefixes of the two kinds of link lists.
PLAIN_PREFIX = "links"
PROCESSED_PREFIX = "processed_links"

# Shard grid of the web corpus: 10 global shards x 10 local shards x 279 files.
GRID_DIMS = (10, 10, 279)

# The last three parts of a grid URL (global, local, file), anchored at the end of the URL.
GRID_TAIL = r"(?:^|/)global-shard_([0-9]+)_of_10/local-shard_([0-9]+)_of_10/shard_([0-9]+)_processed\.jsonl\.zst\z"

# One trailing download suffix; scheme://host, and everything after it.
DOWNLOAD_SUFFIX_AT_END = r"\?download=true\z"
SCHEME_HOST = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)"
AFTER_SCHEME_HOST = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/]*)?(.*)\z"

# Template of shard URLs: global from 1, padded to 2; local unpadded; file padded to 8.
DEFAULT_URL_TEMPLATE = ("https://data.corpus-mirror.example/resolve/main/"
                        "global-shard_%02d_of_10/local-shard_%d_of_10/shard_%08d_processed.jsonl.zst"
                        + DOWNLOAD_SUFFIX)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(line: str | Column) -> Column:
    """The line without leading and trailing white space."""
    return F.regexp_replace(_c(line), r"^\s+|\s+$", "")


def is_blank(line: str | Column) -> Column:
    """True when the line is empty or only white space."""
    return _c(line).rlike(r"^\s*$")


def first_field(line: str | Column) -> Column:
    """First space-separated field of a trimmed line."""
    return F.split(trimmed(line), r"\s+").getItem(0)


def last_field(line: str | Column) -> Column:
    """Last space-separated field of a trimmed line."""
    return F.element_at(F.split(trimmed(line), r"\s+"), -1)


def strip_download_suffix(url: str | Column) -> Column:
    """Remove one trailing ``?download=true``."""
    return F.regexp_replace(_c(url), DOWNLOAD_SUFFIX_AT_END, "")


def normalize_url(url: str | Column) -> Column:
    """Normalized URL: trimmed, scheme and host lower-cased, one download suffix removed.

    Written so the input appears twice in the expression tree, however it
    was itself built, which keeps generated code small inside aggregates.
    """
    u = strip_download_suffix(trimmed(url))
    return F.concat(F.lower(F.regexp_extract(u, SCHEME_HOST, 1)), F.regexp_extract(u, AFTER_SCHEME_HOST, 1))


def path_parts(url: str | Column) -> Column:
    """``/``-separated parts of a URL."""
    return F.split(_c(url), "/")


def last_parts(url: str | Column, n: int = 3) -> Column:
    """The last ``n`` ``/``-separated parts (all of them if fewer)."""
    parts = path_parts(url)
    k = F.least(F.size(parts), F.lit(n))
    return F.slice(parts, -k, k)


def shard_path(url: str | Column) -> Column:
    """Relative shard path: the last three parts joined by ``/``."""
    return F.array_join(last_parts(url, 3), "/")


def dest_name(url: str | Column) -> Column:
    """Local file name: suffix removed, last three parts joined by ``_``."""
    return F.array_join(last_parts(strip_download_suffix(url), 3), "_")


def list_pair(list_file: str | Column) -> Column:
    """The ``X`` of ``links_X`` or ``processed_links_X`` (null for other names)."""
    lf = _c(list_file)
    plain, processed = PLAIN_PREFIX + "_", PROCESSED_PREFIX + "_"
    return (F.when(lf.startswith(processed), F.substring(lf, F.lit(len(processed) + 1), F.length(lf)))
            .when(lf.startswith(plain), F.substring(lf, F.lit(len(plain) + 1), F.length(lf))))


def grid_coordinates(url: str | Column) -> Column:
    """Struct ``(global_id, local_id, file_id, shard_id, valid)`` decoded from a URL.

    The last three parts must read ``global-shard_GG_of_10``,
    ``local-shard_L_of_10`` and ``shard_FFFFFFFF_processed.jsonl.zst``; the
    id is ``(GG - 1) * 2790 + L * 279 + F``. Off-grid or malformed URLs get
    null ids and ``valid = false``.
    """
    u = _c(url)
    g = F.nullif(F.regexp_extract(u, GRID_TAIL, 1), F.lit("")).try_cast("long")
    l_ = F.nullif(F.regexp_extract(u, GRID_TAIL, 2), F.lit("")).try_cast("long")
    f = F.nullif(F.regexp_extract(u, GRID_TAIL, 3), F.lit("")).try_cast("long")
    n_g, n_l, n_f = GRID_DIMS
    valid = F.coalesce(g.between(1, n_g) & l_.between(0, n_l - 1) & f.between(0, n_f - 1), F.lit(False))
    return F.struct(
        F.when(valid, g.cast("int")).alias("global_id"),
        F.when(valid, l_.cast("int")).alias("local_id"),
        F.when(valid, f.cast("int")).alias("file_id"),
        F.when(valid, (g - 1) * (n_l * n_f) + l_ * n_f + f).alias("shard_id"),
        valid.alias("valid"),
    )


def decode_shard_id(shard_id: str | Column, dims: tuple[int, int, int] = GRID_DIMS) -> Column:
    """Mixed-radix decode of a shard id: global from 1, local and file from 0."""
    sid = _c(shard_id).cast("long")
    _, n_l, n_f = dims
    return F.struct(
        (F.floor(sid / (n_l * n_f)) + 1).cast("int").alias("global_id"),
        F.pmod(F.floor(sid / n_f), F.lit(n_l)).cast("int").alias("local_id"),
        F.pmod(sid, F.lit(n_f)).cast("int").alias("file_id"),
    )


def shard_url(global_id: Column, local_id: Column, file_id: Column, template: str = DEFAULT_URL_TEMPLATE) -> Column:
    """Fill a printf-style URL template with a shard's grid coordinates."""
    return F.format_string(template, global_id, local_id, file_id)
