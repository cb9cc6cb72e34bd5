"""A corpus that grows twice against one prepared at once. All texts are made up for the tests."""

import math

import numpy as np

from corpusloom.operators import pieces
from corpusloom.plans import growing
from corpusloom.session import read_table


def test_growth_keeps_places_and_encodes_new_texts_only(spark, sf_small, tmp_path):
    vocab, path = read_table(spark, sf_small, "piece_vocab"), str(tmp_path / "corpus")
    rows = [(i, f"text {i % 30}" if i % 11 else "") for i in range(90)] + [(90, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    first = growing.grow_corpus(docs.where("id < 25"), vocab, path, ["id"], val_ratio=0.1)
    before = {r["id"]: (r["split"], r["start"], r["len"]) for r in growing.prepared_documents(spark, path).collect()}
    assert first["texts_encoded"] == len({t for _, t in rows[:25]}) and len(before) == 25

    second = growing.grow_corpus(docs, vocab, path, ["id"], val_ratio=0.1)
    assert growing.grow_corpus(docs, vocab, path, ["id"], val_ratio=0.1) == second
    found = growing.prepared_documents(spark, path).collect()
    assert second["texts_encoded"] == len({t for _, t in rows[:90]} - {t for _, t in rows[:25]})
    after = {r["id"]: (r["split"], r["start"], r["len"]) for r in found}
    assert len(found) == 90 and {i: after[i] for i in before} == before
    assert sum(s == "validation" for s, *_ in after.values()) == math.ceil(9)

    plain = pieces.PieceVocabulary({r["piece"]: r["piece_id"] for r in vocab.collect()})
    for split in ("train", "validation"):
        want = []
        for i, (_, start, length) in sorted(((i, x) for i, x in after.items() if x[0] == split), key=lambda x: x[1][1]):
            assert start == len(want)
            want += [1, *plain.encode(rows[i][1]), 2] if rows[i][1] else [1]
            assert length == len(want) - start
        stored = [np.load(f) for e in (first, second) for f in sorted((tmp_path / "corpus" / e["extension"] / "arrays" / split).glob("*.npy"))]
        assert np.concatenate(stored).tolist() == want and second["splits"][split]["total"] == len(want)
