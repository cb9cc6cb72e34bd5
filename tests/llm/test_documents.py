"""Operators on documents against brute force, on small tables that the tests build.

All texts here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpusloom.llm import byte_language, factor_quality, mixing, quality_rules, ring_shards, simhash
from corpusloom.llm.shared import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, id int, count int, _row int"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd and ordinary texts: null, empty, blank, short, copies, near copies, repeated runs and lines, one long."""
    rng = random.Random(3)
    base = [words(rng, 80) for _ in range(12)]
    near = [base[0].replace(base[0].split()[i], "Zz", 1) for i in (40, 60)]
    return [None, "", " \t\n", "one", "two words", "a b c", *base, *near, base[1], base[1], base[2].upper(),
            "x y z " * 40, "same line here\n" * 30 + "end", "a b c d e", "$$$ *** " * 30 + base[3],
            words(rng, 9000), " \x0bleading and trailing \r\n", "é ñ ß " * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", 1, 2, 3)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_fingerprint(text):
    found = [w.lower() for w in (text or "").encode().split()]
    if not found:
        return 0
    hashes = [xxh64_intdigest(b" ".join(found[i:i + 3]), 42) for i in range(max(1, len(found) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest id reachable over links of at most ``distance`` bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_equal_all_comparisons(docs, texts):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints, 3)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_links_between_fingerprints_are_complete(spark, distance):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(30)] + [0, 2 ** 64 - 1]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for s in seeds for _ in range(25)}
    by_id = dict(enumerate(sorted(prints)))
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in by_id.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "fp long, id long"), distance)
    found = {r["id"]: r["component_id"] for r in components(links).collect()}
    want = plain_groups(by_id, distance)
    assert {i: found.get(i, i) for i in by_id} == want


def test_one_of_each_group_stays(docs, texts):
    kept = simhash.keep_one_of_each_group(docs.unionByName(docs.where("doc_id in (6, 7)")))
    groups = plain_groups({i: plain_fingerprint(t) for i, t in enumerate(texts)}, 3)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, g in groups.items() if i == g)


def plain_facts(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = list(zip(found, found[1:], found[2:]))
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_facts_equal_plain_counts(docs, texts):
    rows = quality_rules.text_facts(docs.select("doc_id", "text")).collect()
    assert {r["doc_id"]: tuple(r[c] for c in quality_rules.FACTS) for r in rows} == dict(enumerate(map(plain_facts, texts)))


def test_rules_learn_from_each_other():
    # three rules that agree on bad text, and one that votes at random
    rng, votes = random.Random(1), Counter()
    for _ in range(3000):
        bad = rng.random() < 0.1
        sure = [(-1 if bad else 1) if rng.random() < 0.9 else 0 for _ in range(3)]
        votes[(*sure, rng.choice([-1, 1]))] += 1
    share, says = quality_rules.estimate(sorted(votes.items()))
    assert 0.85 < share < 0.95
    assert quality_rules.posterior((-1, -1, 0, 1), share, says) < 0.1
    assert quality_rules.posterior((1, 1, 1, -1), share, says) > 0.9


def test_quality_keeps_rows_and_columns(docs, spark):
    kept = quality_rules.keep_good(docs)
    assert kept.schema == docs.schema
    ids = {r["doc_id"] for r in kept.collect()}
    assert 6 in ids and not ids & {0, 1, 2, 3, 4, 5}
    assert quality_rules.keep_good(docs.where("false")).count() == 0


def test_shards_are_even_and_few_rows_move(spark):
    rng = random.Random(2)
    rows = [(i if i % 50 else None, rng.choice(["hot", None, "", "é"]) if i % 3 else f"text {i}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    even = ring_shards.shard_documents(docs, 7).collect()
    sizes = Counter(r["shard"] for r in even)
    assert len(even) == 4000 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in even if r["shard"] == shard) == list(range(n))
    assert Counter((r["size"], r["text_crc32"]) for r in even) == Counter(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    few, more = ({r["doc_id"]: r["shard"] for r in ring_shards.shard_documents(docs.where("doc_id > 0"), n, slack=0.2).collect()}
                 for n in (7, 8))
    assert sum(few[i] != more[i] for i in few) < 0.3 * len(few)
    assert ring_shards.shard_documents(docs.where("false"), 7).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_mix_is_less_than_a_block_off_the_exact_weights(seed):
    rng = random.Random(seed)
    names = [None, "a", "b", "c", "d", "e"][:2 + seed]
    blocks = {s: rng.choice([0, 1, 40, 3000]) for s in names} | {"a": 9000}
    weights = {s: rng.choice([5, 2, "0.01", 1, 0.9999, 7.25]) for s in names}
    plan, at = mixing.plan_mix(blocks, weights), {}
    for source, stretches in plan.items():
        for block in range(blocks[source]):
            first, base, period, places, parts = [s for s in stretches if s[0] <= block][-1]
            turn, part = divmod(block - first, parts)
            at[base + turn * period + places[part]] = source
    assert sorted(at) == list(range(sum(blocks.values())))
    left, given, exact = dict(blocks), Counter(), {s: Fraction(str(w)) for s, w in weights.items()}
    active = [s for s in left if left[s]]
    for place in range(len(at)):
        given[at[place]] += 1
        left[at[place]] -= 1
        total = sum(exact[s] for s in active)
        assert all(abs(given[s] - given.total() * exact[s] / total) < 1 for s in active)
        if not left[at[place]]:  # the others share its weight from here on
            active, given = [s for s in left if left[s]], Counter()


def test_many_shards_lose_no_rows(spark):
    placed = ring_shards.shard_documents(spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")), 1000)
    assert [r["count"] for r in placed.groupBy("shard").count().collect()] == [20] * 1000


def test_mix_keeps_all_rows(docs):
    repeated = docs.unionByName(docs.where("doc_id < 9"))
    mixed = mixing.mix(repeated, block_rows=2)
    assert mixed.schema == docs.schema
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r["doc_id"] for r in repeated.collect())
    assert mixing.mix(docs.where("false")).count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"xx": "abcdef", "yy": "uvwxyé"}
    rows = [(i, words(rng, 60, letters[lang]), lang) for i in range(300) for lang in [rng.choice(sorted(letters))]]
    rows += [(300, None, "xx"), (301, "", "yy"), (302, "12 34 !!", "xx"), (303, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in byte_language.identify(docs).collect()}
    tested = [r for r in rows[:300] if found[r[0]]["held_out"]]
    assert len(tested) > 30
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in tested) >= 0.95 * len(tested)
    assert [found[i]["lang_pred"] for i in (300, 301, 302, 303)] == ["und", "und", "und", rows[0][2]]
    assert byte_language.identify(docs.where("false")).count() == 0


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    rows = [(f"text {i % 40 if i < 80 else 7}", "xx") for i in range(400)] + [("text 7", "yy")]
    seen = {}
    monkeypatch.setattr(byte_language, "train", lambda windows, targets, languages: seen.update(windows=windows, targets=targets))
    byte_language.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=30)
    own = seen["windows"][seen["targets"] == 0]
    assert len(own) == 30 == len({w.tobytes() for w in own}) and (seen["targets"] == 1).sum() == 1


def test_factor_machine_equals_sum_over_pairs():
    rng = np.random.default_rng(1)
    machine = factor_quality.FactorMachine(0.1, rng.normal(size=50), rng.normal(size=(50, 4)))
    places, values = np.array([3, 8, 20, 41]), np.array([0.5, 1.0, 0.2, 0.7])
    odds = 0.1 + machine.weights[places] @ values + sum(
        machine.factors[places[i]] @ machine.factors[places[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert machine.score(places, values) == pytest.approx(1 / (1 + np.exp(-odds)))


def test_quality_score_of_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 60) if i % 2 else words(rng, 30) + " $$$ ###" * 9) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(401, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in factor_quality.classify(docs, labels, byte_language.held_out()).collect()}
    tested = [i for i in range(400) if found[i]["held_out"]]
    assert sum(found[i]["predicted"] == i % 2 for i in tested) >= 0.95 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in found.values()) and len(found) == 402
