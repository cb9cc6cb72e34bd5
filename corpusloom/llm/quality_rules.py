"""Document quality from many weak rules that vote or abstain.

No single rule decides. Each votes for good or bad text or abstains, and
expectation-maximisation over all documents finds how accurate each rule's votes
are: how often it casts them on good and on bad text. A document's probability
of being good follows from its votes and these accuracies.

Everything here is DataFrame expressions. Documents with equal votes are alike
to the estimate, so only the number of documents for each combination of votes
comes to the driver: at most three to the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusloom.llm.shared import staged

# Columns with the facts of a text, in the order in which they are returned.
FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

MORE_FACTS = ["n_symbol_runs", "n_capitals", "n_lines", "n_marked_lines"]

SYMBOLS = "[#*$%&|<>]"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_facts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The facts of every text that rules look at, beside the other columns of ``docs``.

    Words are runs of anything but ASCII white space; null text has none.

    * ``n_words``, and ``word_chars``, the code points in them
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in a run of three words that the text holds twice or more
    * ``n_capitals``: upper-case letters
    * ``n_symbol_runs``: places where one or more of these symbols stand together
    * ``n_lines`` and ``n_marked_lines``: lines with a word, and those of them with such a symbol
    """
    others = [c for c in docs.columns if c != text_col]
    trimmed = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(WHITE_SPACE))
    lines = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\x09-\\x0D]+"))
    read = docs.select(
        *others, words.alias("_words"), lines.alias("_lines"), *[F.regexp_count(trimmed, F.lit(pattern)).cast("long").alias(name) for name, pattern in
                                 (("n_symbols", SYMBOLS), ("n_symbol_runs", SYMBOLS + "+"), ("n_capitals", "\\p{Lu}"))])

    # a hash for each run of three words; all differ in most texts, which ends the search
    n = F.size("_words")
    runs = F.greatest(n - 2, F.lit(0))
    hashed = F.zip_with(F.zip_with(F.slice("_words", F.lit(1), runs), F.slice("_words", F.lit(2), runs),
                                   lambda a, b: F.xxhash64(a, b)),
                        F.slice("_words", F.lit(3), runs), lambda h, c: F.xxhash64(h, c))
    read = read.select(
        *others, n.cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols", "n_symbol_runs", "n_capitals", F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.filter("_lines", lambda x: x.rlike(SYMBOLS))).cast("long").alias("n_marked_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), hashed.alias("_runs"))

    # sorted by hash, equal runs are neighbours, which gives their places; each covers three words
    by_hash = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    read = read.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), by_hash))
    rest = F.slice("_sorted", F.lit(2), F.greatest(F.size("_sorted") - 1, F.lit(0)))
    first = F.slice("_sorted", F.lit(1), F.greatest(F.size("_sorted") - 1, F.lit(0)))
    equal = F.zip_with(first, rest, lambda a, b: F.when(a["h"] == b["h"], F.array(
        a["i"], a["i"] + 1, a["i"] + 2, b["i"], b["i"] + 1, b["i"] + 2)))
    covered = F.size(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull()))))
    return read.select(*others, *FACTS[:-1], F.when(F.col("_sorted").isNull(), 0).otherwise(covered).cast("long")
                       .alias("n_repeat_words"), *MORE_FACTS)


def base_failed() -> Column:
    """Too short (under 50 words), or more than half of the words are in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote on a text's facts: 1 for good, -1 for bad, 0 abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    lines = F.greatest(F.col("n_lines"), F.lit(1))
    symbols, repeats = F.col("n_symbols") / words, F.col("n_repeat_words") / words
    length, runs = F.col("word_chars") / words, F.col("n_symbol_runs") / words
    capitals = F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))
    marked_lines, dup_lines = F.col("n_marked_lines") / lines, F.col("n_dup_lines") / lines
    return {
        "symbols": vote(symbols > 0.1, symbols < 0.02),
        "symbol_runs": vote(runs > 0.08, runs < 0.02),
        "marked_lines": vote(marked_lines > 0.5, marked_lines < 0.2),
        "repeats": vote(repeats > 0.4, repeats < 0.15),
        "same_lines": vote(dup_lines > 0.3, dup_lines < 0.1),
        "word_length": vote((length < 3) | (length > 10), length.between(4, 8)),
        "shouting": vote(capitals > 0.3, capitals < 0.1),
    }


def estimate(counts: list[tuple[tuple[int, ...], int]], prior: float = 0.8, rounds: int = 200) -> tuple[float, list[dict]]:
    """Share of good documents, and what each rule's votes say, from documents by combination of votes.

    For each rule and each of its votes the result has the logarithm of how
    much likelier a good document gets it than a bad one. To begin with, documents
    without a vote for bad are taken to be good. A vote for bad never speaks for
    a document and a vote for good never against it, which keeps the two kinds
    apart. Ten documents' weight on even votes keeps rules that hardly ever
    vote, and tables with few documents, from extremes.
    """
    good = [0.95 if min(c) >= 0 else 0.2 for c, _ in counts]
    total = sum(n for _, n in counts)
    share, says = prior, [dict.fromkeys((-1, 0, 1), 0.0) for _ in (counts[0][0] if counts else ())]
    for _ in range(rounds):
        good_docs = sum(n * g for (_, n), g in zip(counts, good))
        share = (good_docs + 10 * prior) / (total + 10)
        for i, said in enumerate(says):
            for vote in said:
                n_good = sum(n * g for (c, n), g in zip(counts, good) if c[i] == vote)
                n_bad = sum(n * (1 - g) for (c, n), g in zip(counts, good) if c[i] == vote)
                ratio = (n_good + 10 / 3) / (good_docs + 10) / ((n_bad + 10 / 3) / (total - good_docs + 10))
                said[vote] = vote * max(0.0, vote * math.log(ratio))
        new = [posterior(c, share, says) for c, _ in counts]
        moved, good = max((abs(a - b) for a, b in zip(new, good)), default=0), new
        if moved < 1e-6:
            break
    return share, says


def posterior(combination: tuple[int, ...], share: float, says: list[dict]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(share / (1 - share)) + sum(said[v] for v, said in zip(combination, says))
    return 1 / (1 + math.exp(-odds))


def judge(facts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability of being good) and ``kept`` to rows of :func:`text_facts`.

    ``kept`` is false where ``base_failed`` is true, and elsewhere says whether
    ``quality`` reaches ``threshold``. The votes are weighed by what they say
    about documents that are still open. ``facts`` is read twice, so it should
    come from a stored table. An empty table gives no rows.
    """
    rules = votes()
    seen = facts.where(~base_failed()).groupBy(*[v.alias(k) for k, v in rules.items()]).count().collect()
    share, says = estimate(sorted((tuple(r[:-1]), r[-1]) for r in seen))
    odds = F.lit(math.log(share / (1 - share)))
    for vote, said in zip(rules.values(), says):
        odds = odds + F.when(vote < 0, said[-1]).when(vote > 0, said[1]).otherwise(said[0])
    judged = facts.withColumn("base_failed", base_failed()).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that :func:`judge` keeps; columns stay as they are, whatever their names."""
    facts = staged(text_facts(docs.select(F.struct("*").alias("_row"), "text")), "facts")
    return judge(facts, threshold).where("kept").select("_row.*")
