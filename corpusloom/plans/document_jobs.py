"""Jobs over document and book tables: splits, encoding, padding, stream layout, export.

The stand-in encoding (BOS 1, ``byte + 3`` per UTF-8 byte, EOS 2 for
non-empty text) makes every token count and offset checkable by plain SQL.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.functions import tokens
from corpusloom.functions.tokens import BYTE_BOS_ID, byte_encode, byte_encoded_length, pad_count
from corpusloom.operators import splits
from corpusloom.operators.ordering import prefix_scan, range_bucket, rank_by, width_bucket
from corpusloom.session import fresh_dir, read_table
from corpusloom.sources import corpus

WEB_VAL_RATIO = 0.05
BOOKS_VAL_RATIO = 0.0005
BOOKS_FINETUNE_RATIO = 0.167
SPLIT_SEED = 2357
PAD_MULTIPLE = 8
BATCH_DOCS = 1000

# Stand-in ids of a text, in DuckDB: BOS, byte + 3 per UTF-8 byte, EOS unless empty.
_BYTE_IDS = ("list_transform(range(strlen(text)), lambda i: ('0x' || substr(hex(encode(text)), 2 * i + 1, 2))::INT + 3)")
_IDS = f"([1] || {_BYTE_IDS} || CASE WHEN text <> '' THEN [2] ELSE [] END)"
_LEN = "(1 + strlen(text) + CASE WHEN text <> '' THEN 1 ELSE 0 END)::BIGINT"

SPLIT_HOLDOUT_SQL = """
WITH r AS (SELECT doc_id, row_number() OVER (ORDER BY md5('2357:split:' || doc_id), doc_id) - 1 AS rn,
                  count(*) OVER () AS n FROM documents),
v AS (SELECT *, ceil(0.05::DOUBLE * n)::BIGINT AS nv FROM r)
SELECT doc_id, CASE WHEN rn < nv THEN 'validation' ELSE 'train' END AS split,
       CASE WHEN rn < nv THEN rn ELSE rn - nv END AS pos
FROM v
"""

SEEDED_SHUFFLE_SQL = """
SELECT doc_id, row_number() OVER (ORDER BY md5('2357:split:' || doc_id), doc_id) - 1 AS pos FROM documents
"""

ALIAS_SPLITS_SQL = f"""
WITH h AS ({SPLIT_HOLDOUT_SQL})
SELECT * FROM h UNION ALL SELECT doc_id, 'test', pos FROM h WHERE split = 'validation'
"""

SPLIT_SIZES_SQL = """
WITH n AS (SELECT count(*) AS n FROM documents),
c(val_ratio, finetune_ratio) AS (VALUES (0.0005::DOUBLE, NULL::DOUBLE), (0.05::DOUBLE, NULL), (0.07::DOUBLE, NULL),
                                        (0.0005::DOUBLE, 0.167::DOUBLE), (0.05::DOUBLE, 0.167::DOUBLE)),
v AS (SELECT val_ratio, finetune_ratio, n, ceil(val_ratio * n)::BIGINT AS nv FROM c, n),
f AS (SELECT *, coalesce(ceil(finetune_ratio * (n - nv))::BIGINT, 0) AS nf FROM v)
SELECT val_ratio, finetune_ratio, n AS n_docs, nv AS n_validation, nf AS n_finetune, n - nv - nf AS n_train,
       nv AS n_test
FROM f
"""

SPLIT_FINETUNE_SQL = """
WITH s AS (SELECT count(*) FILTER (WHERE split = 'train') AS t, count(*) FILTER (WHERE split = 'validation') AS nv
           FROM book_rows),
z AS (SELECT t, CASE WHEN nv > 0 THEN 0 ELSE ceil(0.0005::DOUBLE * t) END::BIGINT AS v FROM s),
z2 AS (SELECT v, ceil(0.167::DOUBLE * (t - v))::BIGINT AS f FROM z),
k AS (SELECT book_id, row_number() OVER (ORDER BY md5('2357:split:' || book_id), book_id) - 1 AS rn
      FROM book_rows WHERE split = 'train')
SELECT book_id, CASE WHEN rn < v THEN 'validation' WHEN rn < v + f THEN 'finetune' ELSE 'train' END AS split,
       CASE WHEN rn < v THEN rn WHEN rn < v + f THEN rn - v ELSE rn - v - f END AS pos
FROM k, z2
UNION ALL
SELECT book_id, split, row_number() OVER (PARTITION BY split ORDER BY book_id) - 1 AS pos
FROM book_rows WHERE split <> 'train'
"""

READ_CORPUS_SQL = "SELECT book_id, split, text FROM book_rows"

SELECT_TEXT_COLUMN_SQL = "SELECT book_id, text FROM book_rows"

QUARANTINE_NULL_BOOKS_SQL = "SELECT book_id, collection, split, title FROM book_rows WHERE text IS NULL"

APPEND_EOS_SQL = f"SELECT doc_id, {_IDS} AS input_ids, {_LEN} AS n_ids FROM documents"

PAD_TO_MULTIPLE_SQL = f"""
WITH e AS (SELECT doc_id, {_IDS} AS ids, {_LEN} AS n FROM documents),
p AS (SELECT *, ((8 - n % 8) % 8)::INT AS n_pad FROM e)
SELECT doc_id, ids || list_transform(range(n_pad), lambda i: 1) AS input_ids, (n + n_pad)::BIGINT AS n_ids, n_pad
FROM p
"""

TOKEN_OFFSETS_SQL = f"""
WITH e AS (SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS pos, {_LEN} AS len FROM documents),
o AS (SELECT *, coalesce(sum(len) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
      FROM e)
SELECT doc_id, pos, len, start::BIGINT AS start, (start + len)::BIGINT AS len_offset FROM o
"""

CONCAT_TOKENS_SQL = f"""
WITH e AS (SELECT (row_number() OVER (ORDER BY doc_id) - 1) AS pos, {_IDS} AS ids FROM documents),
b AS (SELECT pos // 1000 AS batch, flatten(list(ids ORDER BY pos)) AS input_ids FROM e GROUP BY 1),
o AS (SELECT batch, input_ids, len(input_ids)::BIGINT AS len,
             coalesce(sum(len(input_ids)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS start FROM b)
SELECT batch, input_ids, len, start::BIGINT AS start, (start + len)::BIGINT AS len_offset FROM o
"""

EXPORT_DOCUMENT_SHARDS_SQL = """
SELECT source, row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1 AS line, doc_id, text FROM documents
"""

PREPARE_CORPUS_STAND_IN_SQL = f"""
WITH h AS ({ALIAS_SPLITS_SQL}),
e AS (SELECT h.split, h.doc_id, h.pos, {_LEN} AS len FROM h JOIN documents d USING (doc_id))
SELECT split, doc_id, pos, len,
       coalesce(sum(len) OVER (PARTITION BY split ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                0)::BIGINT AS start
FROM e
"""

SPLIT_TOKEN_TOTALS_SQL = f"""
WITH h AS ({SPLIT_HOLDOUT_SQL}),
e AS (SELECT h.split, {_LEN} AS len FROM h JOIN documents d USING (doc_id))
SELECT split, count(*) AS n_docs, sum(len)::BIGINT AS n_tokens FROM e GROUP BY split
UNION ALL
SELECT 'test', count(*), sum(len)::BIGINT FROM e WHERE split = 'validation'
"""


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_rows")


def split_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Web recipe holdout: exactly ceil(5% of N) seeded validation documents, the rest train."""
    docs = _documents(spark, root).select("doc_id")
    return splits.split_holdout(docs, "doc_id", WEB_VAL_RATIO, SPLIT_SEED).select("doc_id", "split", "pos")


def seeded_shuffle(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable pseudo-random position for every document, its order in the token stream."""
    docs = _documents(spark, root).select("doc_id")
    return splits.seeded_shuffle_pos(docs, "doc_id", SPLIT_SEED, out="pos").select("doc_id", "pos")


def alias_splits(spark: SparkSession, root: str) -> DataFrame:
    """The holdout's validation rows exposed again as test, without storing them twice."""
    held = split_holdout(spark, root)
    return splits.alias_splits(held, present={"train", "validation"})


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Exact split sizes that five split configurations give on the document table."""
    configs = [(0.0005, None), (0.05, None), (0.07, None), (0.0005, 0.167), (0.05, 0.167)]
    n = F.col("n")
    rows = []
    for val, ft in configs:
        nv = F.ceil(F.lit(val) * n).cast("long")
        nf = F.ceil(F.lit(ft) * (n - nv)).cast("long") if ft is not None else F.lit(0).cast("long")
        rows.append(F.struct(F.lit(val).cast("double").alias("val_ratio"),
                             F.lit(ft).cast("double").alias("finetune_ratio"),
                             n.alias("n_docs"), nv.alias("n_validation"), nf.alias("n_finetune"),
                             (n - nv - nf).alias("n_train"), nv.alias("n_test")))
    counted = _documents(spark, root).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return counted.select(F.inline(F.array(*rows)))


def split_finetune(spark: SparkSession, root: str) -> DataFrame:
    """Books recipe split: shipped evaluation splits stay, validation if none, then a seeded finetune cut."""
    books = _books(spark, root).select("book_id", "split")
    out = splits.split_shipped(books, "book_id", "split", BOOKS_VAL_RATIO, SPLIT_SEED, BOOKS_FINETUNE_RATIO)
    return out.select("book_id", "split", "pos")


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The book corpus with the splits it ships and its text column."""
    return corpus.read_corpus(_books(spark, root), id_col="book_id").select("book_id", "split", "text")


def select_text_column(spark: SparkSession, root: str) -> DataFrame:
    """The text column of the book table (``text``), keeping only the book id."""
    return corpus.select_text_column(_books(spark, root), text_col=None, keep=["book_id"])


def quarantine_null_books(spark: SparkSession, root: str) -> DataFrame:
    """Books whose text is null and so cannot be encoded, set aside before tokenizing."""
    return corpus.null_texts(_books(spark, root)).select("book_id", "collection", "split", "title")


def append_eos(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in ids of every document, ended with EOS unless the text is empty."""
    docs = _documents(spark, root)
    ids = byte_encode("text", add_eos=True)
    return docs.select("doc_id", ids.alias("input_ids")).withColumn("n_ids", F.size("input_ids").cast("long"))


def pad_to_multiple(spark: SparkSession, root: str, multiple: int = PAD_MULTIPLE) -> DataFrame:
    """Stand-in ids with EOS, right-padded with BOS to a multiple of eight."""
    docs = _documents(spark, root)
    ids = byte_encode("text", add_eos=True)
    padded = docs.select("doc_id", ids.alias("_ids")).select(
        "doc_id", tokens.pad_to_multiple("_ids", multiple, BYTE_BOS_ID).alias("input_ids"),
        pad_count(F.size("_ids"), multiple).alias("n_pad"))
    return padded.select("doc_id", "input_ids", F.size("input_ids").cast("long").alias("n_ids"), "n_pad")


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one stream in doc_id order: length, start and exclusive end."""
    docs = _documents(spark, root).select("doc_id", byte_encoded_length("text").alias("len"))
    bucket = range_bucket(docs, "doc_id")
    placed = prefix_scan(docs, ["doc_id"], bucket, (), pos="pos", sum_of="len", start="start")
    return placed.select("doc_id", "pos", "len", "start", (F.col("start") + F.col("len")).alias("len_offset"))


def concat_tokens(spark: SparkSession, root: str, batch_docs: int = BATCH_DOCS) -> DataFrame:
    """Ids of consecutive batches of 1,000 documents joined in order, with each batch's offsets.

    Offsets are worked out on the lengths of documents. Ids are built last, where
    the texts of a batch already lie together, and are not moved again.
    """
    # where an id repeats, the hash puts lengths and texts in the same order
    docs = _documents(spark, root).select("doc_id", "text", F.xxhash64("text").alias("_hash"))
    batch = F.floor(F.col("pos") / batch_docs).cast("long").alias("batch")
    lengths = rank_by(docs.select("doc_id", "_hash", byte_encoded_length("text").alias("len")), "doc_id", ties=["_hash"])
    placed = prefix_scan(lengths.groupBy(batch).agg(F.sum("len").alias("len")), ["batch"], width_bucket("batch", 4096), (),
                         pos=None, sum_of="len", start="start")
    texts = (rank_by(docs, "doc_id", ties=["_hash"]).select(batch, "pos", "text")
             .groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("_d")))
    return texts.join(placed, "batch").select(
        "batch", tokens.byte_encode_joined(F.transform("_d", lambda d: d["text"])).alias("input_ids"), "len", "start",
        (F.col("start") + F.col("len")).alias("len_offset"))


def export_document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The document table written as JSON-lines shards, one output per source, rows in doc_id order."""
    docs = _documents(spark, root).select("doc_id", "source", "text")
    ranked = rank_by(docs, "doc_id", ["source"], pos="line")
    out = fresh_dir(spark, "document-shards")
    corpus.write_jsonl_by_group(ranked, out, group_col="source", order_col="line", fields=["text"])
    return ranked.select("source", "line", "doc_id", "text")


def split_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and stand-in tokens per split after the seeded 5% holdout, before anything is stored.

    The sizing question of a preparation run: how large each split's token
    stream will be. Lengths come from the text's byte count, so no ids are
    built; ``test`` repeats ``validation``.
    """
    docs = _documents(spark, root).select("doc_id", "text")
    held = splits.split_holdout(docs, "doc_id", WEB_VAL_RATIO, SPLIT_SEED)
    aliased = splits.alias_splits(held, present={"train", "validation"})
    return aliased.groupBy("split").agg(F.count(F.lit(1)).alias("n_docs"),
                                        F.sum(byte_encoded_length("text")).cast("long").alias("n_tokens"))
