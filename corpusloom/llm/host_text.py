"""Main text of web pages, with repeated text found by a suffix array over each host.

What a page marks as its article is its main text. Elements that are marked as
menus, adverts, footers and the like are not. Between the two lies text without
marks. To judge it, the words outside articles of all pages of a host form one
stream, and its suffixes are brought in order: those that begin with the same run
of words stand together. A run that distinct pages share is boilerplate and goes;
unmarked text that is unique stays. Pages with equal text count as one.

Articles hold notices and adverts without marks as well. There, whole blocks are
compared: one that nearly all articles of a host have goes, unless such blocks make up
most of the article, which is then a copy of others.

The suffix array of a large host does not fit one task. Only equal beginnings of
``RUN`` words matter, and a longer repeated run consists of such beginnings, so
suffixes are grouped by host and these words instead of sorted to their ends. Any
number of pages can share a run: it is one aggregated row.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpusloom.llm.shared import staged
from corpusloom.session import ship_package

# Words that a run, or a block of an article, needs to count as repeated.
RUN = 8

# A block is a notice if a host has so many different articles at least, and this share of them have it.
# Passages that stories share are in fewer.
ARTICLES, EVERYWHERE = 10, 0.8

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<more>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*>", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that stand within a line of text, so that words can go on across their edges.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong "
             "strike sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that the next one of their kind ends.
UNCLOSED = set("p li dt dd tr td th option".split())
ARTICLE = {"article", "main"}

# Elements, and words in their class, id or role, that mark what is not main text.
ASIDE = set("nav header footer aside form button select dialog menu".split())
ASIDE_WORDS = set("ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies disqus footer header login menu nav navbar navigation newsletter notice pagination "
                  "popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget".split())


# Words that mark what readers wrote, also where each comment is an article of its own.
READER_WORDS = set("comment comments disqus replies".split())
# A class such as "has-sidebar" says what is around an element, not what it is.
AROUND = re.compile(r"\b(?:has|with|no|without|hide|show)[-_][\w-]*", re.I)


def _marked_as(more: str, words: set[str]) -> bool:
    """Whether an element's class, id or role has one of these words."""
    marks = (AROUND.sub(" ", "".join(filter(None, m.groups())).lower()) for m in _MARKS.finditer(more))
    return any(w in words for mark in marks for w in re.split("[^a-z]+", mark))


def _is_aside(name: str, more: str, in_article: bool, hints: bool) -> bool:
    if name in EMPTY or name in ("html", "body", "main"):
        return False
    if name == "article":
        return _marked_as(more, READER_WORDS)
    if name in ASIDE and not (in_article and name == "header"):
        return True
    return hints and _marked_as(more, ASIDE_WORDS - {"header"} if in_article else ASIDE_WORDS)


def split_page(page: str | None) -> tuple[list[tuple[int, str]], list[str]]:
    """Main text candidates of a page, in order, and the words outside its articles.

    Each candidate is ``(place, text)``: -1 for a block of an article, else the
    place of the text's first word among the words outside. Character references
    are decoded, white space is one space, and edges of blocks count as white space.
    Words in classes are hints: if they leave nothing of a page, it is read without them.
    """
    found, outside = _split_page(page or "", True)
    return (found, outside) if found else _split_page(page or "", False)


def _split_page(page: str, hints: bool) -> tuple[list[tuple[int, str]], list[str]]:
    parts: list[tuple[str, str]] = []  # kind of text (article, aside or open) and text as written
    article, skipped, depth, last, seen_article, by_readers = 0, "", 0, 0, False, False
    edge = False

    def add(text: str) -> None:
        nonlocal edge
        kind = "aside" if skipped else "article" if article else "open"
        if parts and parts[-1][0] == kind and not (edge and kind == "article"):
            parts[-1][1].append(text)
        else:
            parts.append((kind, [text]))
        edge = False

    for m in _MARKUP.finditer(page):
        if m.start() > last:
            add(page[last:m.start()])
        last = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            add(" ")
            edge = True
        if m["end"]:
            if name in ARTICLE and not skipped:
                article = max(0, article - 1)
            if name == skipped:
                depth -= 1
                skipped = skipped if depth else ""
            continue
        if skipped and not by_readers and (name == skipped and name in UNCLOSED or name in ARTICLE and not seen_article):
            skipped = ""  # left open, or around the whole page
        if skipped:
            depth += name == skipped
        elif _is_aside(name, m["more"], article > 0, hints):
            skipped, depth, by_readers = name, 1, _marked_as(m["more"], READER_WORDS)
        elif name in ARTICLE:
            article, seen_article = article + 1, True
    add(page[last:])
    found, outside = [], []
    for kind, texts in parts:
        words = html.unescape("".join(texts)).split()
        if words and kind != "aside":
            found.append((-1 if kind == "article" else len(outside), " ".join(words)))
        if kind != "article":
            outside += words
    return found, outside


def block_hash(place: int, text: str) -> int | None:
    """What tells a block of an article from others; none if it is short or outside articles."""
    return xxh64_intdigest(text) - 2 ** 63 if place < 0 and text.count(" ") >= RUN - 1 else None


def without_repeats(found: list[dict], repeated: list[int] | None, notices: list[int] | None) -> str:
    """Join candidates without repeated text.

    That is words in runs that start at one of the ``repeated`` places, and blocks of
    articles whose hash is among ``notices``, unless these are most of the page's articles.
    """
    if notices:
        blocks = [len(part["text"]) for part in found if part["place"] < 0]
        among = [part["hash"] in notices for part in found]
        if 2 * sum(len(part["text"]) for part, gone in zip(found, among) if gone) < sum(blocks):
            found = [part for part, gone in zip(found, among) if not gone]
    gone, kept = {p + i for p in repeated or () for i in range(RUN)}, []
    for part in found:
        if part["place"] < 0 or not gone:
            kept.append(part["text"])
        else:
            kept += [w for i, w in enumerate(part["text"].split(" "), part["place"]) if i not in gone]
    return " ".join(kept)


def _notices(pages: DataFrame) -> DataFrame:
    """Blocks that nearly all different articles of a host have: ``(host, notices)``."""
    blocks = F.filter(F.transform("found", lambda x: x["hash"]), lambda h: h.isNotNull())
    stories = pages.where(F.size(blocks) > 0).groupBy("host", "page").agg(F.first(blocks).alias("blocks"))
    sizes = stories.groupBy("host").agg(F.count("*").alias("stories")).where(F.col("stories") >= ARTICLES)
    often = (stories.select("host", F.explode(F.array_distinct("blocks")).alias("block")).groupBy("host", "block")
             .agg(F.count("*").alias("n")).where(F.col("n") >= EVERYWHERE * ARTICLES))
    return often.join(sizes, "host").where(F.col("n") >= EVERYWHERE * F.col("stories")).groupBy("host").agg(F.collect_list("block").alias("notices"))


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``(page_id, url, text, n_chars)``.

    Null html counts as empty and gives empty text. Rows that repeat a page, and pages
    with equal text, each give a row and do not make that text repeated. Pages without a host in their
    url are one host together.
    """
    ship_package(pages.sparkSession)
    kinds = pa.struct([("place", pa.int32()), ("text", pa.string()), ("hash", pa.int64())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, starts, stories = [], [], []
            for page in batch.column(3).to_pylist():
                parts, words = split_page(page)
                found.append([{"place": p, "text": t, "hash": block_hash(p, t)} for p, t in parts])
                stories.append(xxh64_intdigest(" ".join(t for _, t in parts)) - 2 ** 63)
                starts.append([xxh64_intdigest(" ".join(words[i:i + RUN])) - 2 ** 63 for i in range(len(words) - RUN + 1)])
            yield pa.record_batch([*batch.columns[:3], pa.array(stories, pa.int64()), pa.array(found, pa.list_(kinds)),
                                   pa.array(starts, pa.list_(pa.int64()))],
                                  ["page_id", "url", "host", "page", "found", "starts"])

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    split_pages = staged(pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        split, f"page_id {dict(pages.dtypes)['page_id']}, url string, host string, page long, "
               "found array<struct<place: int, text: string, hash: long>>, starts array<long>"), "pages")

    suffixes = split_pages.select("host", "page", "found", F.posexplode("starts").alias("place", "start"))
    shared = (suffixes.groupBy("host", "start").agg(F.min("page").alias("a"), F.max("page").alias("b"))
              .where("a < b").select("host", "start"))
    # places matter on pages with unmarked text only
    unmarked = F.exists("found", lambda x: x["place"] >= 0)
    repeated = (suffixes.where(unmarked).select("host", "page", "place", "start").join(shared, ["host", "start"])
                .groupBy("host", "page").agg(F.collect_set("place").alias("repeated")))

    def join(found: pa.Array, repeated: pa.Array, notices: pa.Array) -> pa.Array:
        return pa.array(map(without_repeats, found.to_pylist(), repeated.to_pylist(), notices.to_pylist()), pa.string())

    join.__annotations__ = {"found": pa.Array, "repeated": pa.Array, "notices": pa.Array, "return": pa.Array}
    text = F.arrow_udf(join, "string")("found", "repeated", "notices")
    # only texts with unmarked parts have to meet their repeated runs; the others stay where they are
    marked = split_pages.where(~unmarked).withColumn("repeated", F.lit(None).cast("array<int>"))
    judged = split_pages.where(unmarked).join(repeated, ["host", "page"], "left")
    notices = staged(_notices(split_pages), "notices")
    return (marked.unionByName(judged).join(notices, "host", "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
