"""Encoding with word pieces equals merging one pair after another; the stream stores every line once."""

import random

from corpusloom.operators.pieces import REMEMBERED_LENGTH, SPACE, PieceVocabulary

# made up for the test: a small vocabulary; smaller ids are joined first
PIECES = [SPACE * 2, "ab", SPACE + "a", "abc", "ca", SPACE + "ab", "bb", "aa", "aab", SPACE, "a", "b", "c"]
VOCABULARY = {p: 259 + i for i, p in enumerate(PIECES)}


def one_after_another(text):
    parts = list(SPACE + text.replace(" ", SPACE)) if text else []
    while pairs := [(VOCABULARY[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in VOCABULARY]:
        at = min(pairs)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [i for p in parts for i in ([VOCABULARY[p]] if p in VOCABULARY else [b + 3 for b in p.encode()])]


def test_merges_go_by_smallest_id_then_leftmost():
    rng, vocabulary = random.Random(1), PieceVocabulary(VOCABULARY)
    texts = ["", " ", "  a", "aaaa", "é<s>\t"] + ["".join(rng.choices("aabbc é", k=rng.randint(1, 40))) for _ in range(500)]
    assert [vocabulary.encode(t) for t in texts] == [one_after_another(t) for t in texts]


def test_long_stretches_are_not_remembered():
    vocabulary = PieceVocabulary({"▁": 300, "a": 301, "▁a": 302})
    assert vocabulary.encode("a " + "a" * REMEMBERED_LENGTH) == [302, 302, *[301] * (REMEMBERED_LENGTH - 1)]
    assert list(vocabulary.known) == ["▁a"]
