"""Secrets in texts, found through an inverted index of trigrams.

A text can match a rule's regular expression only if it holds certain runs of
three characters. :func:`trigram_query` derives from an expression which of them
are needed, joined by "and" and "or". The index lists for each such trigram the
texts that hold it. A rule's query is answered by intersecting and uniting these
lists, and only the texts that remain are searched with the expression.

A rule without needed trigrams, such as a long run of hexadecimal digits, is
searched for in every text, in the same pass that fills the index.

All work on texts is DataFrame expressions. Positions count code points.
"""

from __future__ import annotations

import re._constants as kinds
from dataclasses import dataclass
from re import _parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.llm.shared import staged


@dataclass(frozen=True)
class Rule:
    """What one kind of secret looks like.

    ``pattern`` is an expression that Java and Python read alike. Matches are
    taken from left to right without overlap; those whose ``group`` is shorter than
    ``least`` characters are then dropped.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


# The first three are the base rules. The others are published formats of keys.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
)

# Texts whose postings stand in one row of the index.
TEXTS_PER_BLOCK = 20_000

# Different strings that a part of an expression may stand for before it counts as open.
FEW = 64


def _strings(part: tuple) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few."""
    kind, value = part
    if kind is kinds.LITERAL:
        return {chr(value)}
    if kind is kinds.IN:
        if all(k is kinds.LITERAL for k, _ in value) and len(value) <= FEW:
            return {chr(v) for _, v in value}
        return None
    if kind is kinds.SUBPATTERN:
        return _joined(value[-1])
    if kind is kinds.BRANCH:
        found = [_joined(way) for way in value[1]]
        return None if None in found else set().union(*found)
    if kind is kinds.MAX_REPEAT and value[1] <= 4:
        found = [_products([_joined(value[2])] * times) for times in range(value[0], value[1] + 1)]
        return None if None in found else set().union(*found)
    return None


def _products(sets: list[set[str] | None]) -> set[str] | None:
    """Every string that takes one of each set in turn, if they are few."""
    found = {""}
    for more in sets:
        if more is None or len(found) * len(more) > FEW:
            return None
        found = {a + b for a in found for b in more}
    return found


def _joined(parts) -> set[str] | None:
    return _products([_strings(p) for p in parts])


def trigram_query(pattern: str):
    """The trigrams, in lower case, that every match of an expression has.

    The result is a trigram, ``("and", queries)``, ``("or", queries)``, or None if
    nothing is needed.
    """
    return _query(_parser.parse(pattern))


def _all(queries: list):
    needed = sorted({q for q in queries if q is not None}, key=str)
    return needed[0] if len(needed) == 1 else ("and", tuple(needed)) if needed else None


def _any(queries: list):
    if None in queries:
        return None
    ways = sorted(set(queries), key=str)
    return ways[0] if len(ways) == 1 else ("or", tuple(ways))


def _of_strings(strings: set[str]):
    return _any([_all([s[i:i + 3].lower() for i in range(len(s) - 2)]) for s in strings])


def _query(parts):
    needed, run = [], {""}
    for part in parts:
        strings = _strings(part)
        longer = _products([run, strings])
        if longer is not None:
            run = longer
            continue
        needed.append(_of_strings(run))
        run = strings if strings is not None else {""}
        kind, value = part
        if strings is None and kind is kinds.SUBPATTERN:
            needed.append(_query(value[-1]))
        elif strings is None and kind is kinds.BRANCH:
            needed.append(_any([_query(way) for way in value[1]]))
        elif strings is None and kind is kinds.MAX_REPEAT and value[0] > 0:
            needed.append(_query(value[2]))
    return _all([*needed, _of_strings(run)])


def trigrams_of(query) -> set[str]:
    """The trigrams that a query names."""
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(trigrams_of, query[1]))


def answer(query, postings: Column) -> Column:
    """The texts that fulfil a query, from a map of trigrams to the texts that have them."""
    if isinstance(query, str):
        return F.coalesce(F.try_element_at(postings, F.lit(query)), F.array().cast("array<struct<k1:bigint,k2:bigint>>"))
    found = [answer(q, postings) for q in query[1]]
    whole = found[0]
    for more in found[1:]:
        whole = F.array_intersect(whole, more) if query[0] == "and" else F.array_union(whole, more)
    return whole


def _candidates(number: int, texts: Column) -> Column:
    """Texts that are to be searched with a rule."""
    return F.transform(texts, lambda t: F.struct(t.alias("text"), F.lit(number).alias("rule")))


def matches(text: Column, rule: Rule) -> Column:
    """Every match of a rule: characters since the match before, its length, and whether it is long enough."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    long_enough = (lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least) if rule.group else (
        lambda m: F.length(m) >= rule.least)
    return F.zip_with(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)), found, lambda before, m: F.struct(
        F.length(before).alias("gap"), F.length(m).alias("size"), long_enough(m).alias("kept")))


def _hits(rules: list[tuple[int, Rule]], text: Column, asked: Column | None = None) -> Column:
    """Matches of those rules that a text has, each with the rule's number."""
    kind = "array<struct<rule:int,found:array<struct<gap:int,size:int,kept:boolean>>>>"
    if not rules:
        return F.array().cast(kind)
    # a match that is long enough has this many characters, so most texts need no second look
    rows = []
    for number, rule in rules:
        enough = text.rlike(rule.pattern[:-1] + f"{{{rule.least},}}" if _is_run(rule) else rule.pattern)
        rows.append(F.when(enough if asked is None else F.array_contains(asked, number) & enough,
                           F.struct(F.lit(number).alias("rule"), matches(text, rule).alias("found"))))
    return F.array_compact(F.array(*rows)).cast(kind)


def _is_run(rule: Rule) -> bool:
    """Whether a rule is one class of characters, once or more, so that its least length can stand in the pattern."""
    parts = _parser.parse(rule.pattern)
    return (not rule.group and rule.least > 0 and len(parts) == 1 and parts[0][0] is kinds.MAX_REPEAT
            and rule.pattern.endswith("]+"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Secrets of every document: ``(doc_id, secrets)``, an array of ``(start, rule, end, kind)`` by start and rule.

    ``start`` and ``end`` count code points from 0, the end exclusive, and ``rule`` is the
    rule's place in ``rules``. There is one row for each row of ``docs``, with an empty
    array where nothing is found. Null and empty texts have no secrets. Repeated rows
    get the same secrets, also where an id has several texts. An empty table gives
    no rows.
    """
    queries = {n: trigram_query(rule.pattern) for n, rule in enumerate(rules)}
    trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("k1"),
                        F.xxhash64(text, F.lit(1), "doc_id").alias("k2"))

    # one pass over all texts: which needed trigrams they have, and the matches of rules that need none
    lower = keyed.withColumn("lower", F.lower("text"))
    open_rules = [(n, rule) for n, rule in enumerate(rules) if queries[n] is None]
    read = staged(lower.select(
        "doc_id", "k1", "k2", _hits(open_rules, F.col("text")).alias("hits"),
        F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
        .cast("array<string>").alias("trigrams")), "trigrams")

    # the index: a row has the postings of some twenty thousand texts
    blocks = 1 + read.count() // TEXTS_PER_BLOCK
    index = (read.select(F.pmod("k1", F.lit(blocks)).alias("block"), F.struct("k1", "k2").alias("text"),
                         F.explode("trigrams").alias("trigram"))
             .groupBy("block", "trigram").agg(F.collect_set("text").alias("texts"))
             .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "texts"))).alias("postings")))
    asked = [_candidates(n, answer(query, F.col("postings"))) for n, query in queries.items() if query is not None]
    hits = read.select("k1", "k2", "hits")
    if asked:
        candidates = staged(index.select(F.explode(F.concat(*asked)).alias("c")).groupBy("c.text.k1", "c.text.k2")
                            .agg(F.collect_set("c.rule").alias("asked")), "candidates")
        closed = [(n, rule) for n, rule in enumerate(rules) if queries[n] is not None]
        hits = hits.unionByName(keyed.join(candidates, ["k1", "k2"]).select(
            "k1", "k2", _hits(closed, F.col("text"), F.col("asked")).alias("hits")))

    # a match starts after all gaps and matches before it
    so_far = Window.partitionBy("k1", "k2", "rule").orderBy("at")
    placed = (hits.where(F.size("hits") > 0).dropDuplicates(["k1", "k2", "hits"])
              .select("k1", "k2", F.explode("hits").alias("hit"))
              .select("k1", "k2", "hit.rule", F.posexplode("hit.found").alias("at", "m"))
              .withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far)).where("m.kept"))
    names = F.array(*[F.lit(rule.kind) for rule in rules])
    secrets = placed.groupBy("k1", "k2").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("end") - F.col("m.size")).alias("start"), "rule", "end", names[F.col("rule")].alias("kind")))).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return (read.select("doc_id", "k1", "k2").join(secrets, ["k1", "k2"], "left")
            .select("doc_id", F.coalesce("secrets", none).alias("secrets")))


def of_rule(number: int) -> Column:
    """How many secrets a rule found."""
    return F.size(F.filter("secrets", lambda s: s["rule"] == number)).cast("long")


def written(secrets: Column) -> Column:
    """Secrets as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
