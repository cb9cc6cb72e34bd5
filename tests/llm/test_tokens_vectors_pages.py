"""Token files, packing, vector search and page text, on small tables that the tests build.

All texts and pages here are made up for the tests.
"""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusloom.llm import host_text, mixing, packing, small_world, token_files, tokens
from corpusloom.llm.shared import staged
from corpusloom.llm.tokens import PieceEncoder
from corpusloom.session import fresh_dir

TEXTS = ["The quick brown fox", None, "", "''s 's'll  a\n\n b  ", "é½ ²³x — “q”", "<|endoftext|> a", "b <|endoftext|>c", "日本 語 text", " ", "\r\n\r\n x\ny",
         "nbsp\xa0here", "word " * 3000, "The quick brown fox"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int")


@pytest.fixture(scope="module")
def expected(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    return {3 * i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4") for i, t in enumerate(TEXTS)}


def test_pieces_give_the_ids_of_whole_texts(vocabulary, expected):
    got = PieceEncoder(vocabulary).encode(TEXTS)
    assert [x + expected[0][-1:].tobytes() for x in got] == [x.tobytes() for x in expected.values()]


def test_a_word_is_looked_up_once_for_many_texts(vocabulary):
    pieces, asked = PieceEncoder(vocabulary), Counter()

    class Counted(type(pieces.words)):
        def __getitem__(self, word):
            asked[word] += 1
            return super().__getitem__(word)

    pieces.words = Counted(pieces._word)
    texts = [f"a shared word {i}" for i in range(50)]
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in pieces.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(pieces.encode(texts)) == want
    assert asked["shared"] == asked["word"] == 1


@pytest.mark.parametrize("size", [1, 20, 4000])
def test_ids_do_not_depend_on_which_texts_are_looked_up_together(vocabulary, expected, monkeypatch, size):
    monkeypatch.setattr(tokens, "TOGETHER", size)
    assert [x + expected[0][-1:].tobytes() for x in PieceEncoder(vocabulary).encode(TEXTS)] == [x.tobytes() for x in expected.values()]
    assert list(PieceEncoder(vocabulary).encode([])) == []


def test_token_files_hold_all_ids(spark, docs, vocabulary, expected):
    path = fresh_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path, vocabulary)
    rows = sorted(map(tuple, token_files.read_token_files(spark, path).collect()), key=lambda r: r[1])
    start, want = 0, []
    for doc_id, ids in expected.items():
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows == want
    # single documents, read without their neighbours
    dictionary, found = token_files.read_dictionary(spark, path), {}
    for name in os.listdir(f"{path}/tokens"):
        if name.startswith("part-") and os.path.getsize(f"{path}/tokens/{name}"):
            with open(f"{path}/tokens/{name}", "rb") as f:
                file = token_files.TokenFile(f, dictionary)
                found |= {i: ids for i in (0, 18, 30) if (ids := file.document(i)) is not None}
                assert file.document(1) is None
    assert all((found[i] == expected[i]).all() for i in (0, 18, 30))


def test_dictionary_learns_from_the_whole_table(spark, vocabulary, monkeypatch):
    train, seen = token_files.train_dictionary, []
    monkeypatch.setattr(token_files, "train_dictionary", lambda samples: seen.extend(samples) or train(samples))
    docs = spark.createDataFrame([(i, "early" if i < 500 else "late") for i in range(1000)], "doc_id long, text string")
    token_files.write_token_files(docs.coalesce(1), fresh_dir(spark, "test-tokens"), vocabulary, sample=100)
    assert len(seen) == 100 and min(Counter(seen).values()) > 25 and len(set(seen)) == 2


@pytest.mark.parametrize("lengths", [[5], [1024] * 7, [400] * 50 + [500] * 50 + [1] * 9, "spread", "middle"])
def test_plan_holds_every_piece(lengths):
    rng = random.Random(1)
    if lengths == "spread":
        lengths = [rng.randint(1, 1024) for _ in range(20_000)]
    elif lengths == "middle":
        lengths = [rng.randint(300, 700) for _ in range(20_000)]
    runs, held = packing.plan_packing(Counter(lengths)), Counter()
    for n, each in runs:
        assert sum(each) <= 1024
        for length in each:
            held[length] += n
    assert held == Counter(lengths)
    if len(lengths) == 20_000:
        assert sum(n for n, _ in runs) <= 1.01 * sum(lengths) / 1024


def test_most_sequences_are_filled_as_planned(monkeypatch):
    planned = []
    fill = packing._substitute
    monkeypatch.setattr(packing, "_substitute", lambda *a: [planned.append(run[0]) or run for run in fill(*a)])
    rng = random.Random(2)
    lengths = Counter(min(1023, int(rng.lognormvariate(5.8, 0.6)) + 1) for _ in range(20_000))
    runs = packing.plan_packing(lengths)
    assert sum(planned) > 0.7 * sum(n for n, _ in runs)
    assert sum(n for n, _ in runs) <= 1.005 * sum(x * n for x, n in lengths.items()) / 1024


def test_packed_documents_fill_sequences_without_gaps(docs, vocabulary, expected):
    rows = packing.pack_documents(docs, vocabulary).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(expected)
    for doc_id, ids in expected.items():
        at = 0
        for i, (piece, start, length, crc) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start) == (i, at) and crc == zlib.crc32(ids[at:at + length].tobytes())
            assert length == 1024 or i == 0
            at += length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert packing.pack_documents(docs.where("false"), vocabulary).count() == 0


def test_packed_sequences_keep_the_mix_of_sources(spark, vocabulary):
    rng = random.Random(5)
    rows = [(i, "word " * rng.randint(20, 700), "rare" if i % 10 == 0 else "hot") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = staged(mixing.mix(docs, weights={"hot": 1.0, "rare": 1.0}, block_rows=4), "test-mix")
    placed = mixing.stored_positions(mixed.withColumn("position", F.lit("x")), ["doc_id", "text"], "place")
    order = {r["doc_id"]: r["place"] for r in placed.select("doc_id", "place").collect()}
    assert sorted(order.values()) == list(range(3000))
    # both sources have half of the mix until the 300 rare documents are used up, after a fifth of it
    cut = staged(packing.cut_pieces(placed, vocabulary, 2, order="place"), "test-pieces")
    pieces = packing.pack_in_order(cut, stretch_rows=600).collect()
    last, tokens = max(r["sequence_id"] for r in pieces), Counter()
    for r in pieces:
        tokens[5 * r["sequence_id"] // (last + 1), rows[r["doc_id"]][2]] += r["length"]
    shares = [tokens[fifth, "rare"] / (tokens[fifth, "rare"] + tokens[fifth, "hot"]) for fifth in range(5)]
    assert 0.45 < shares[0] < 0.55 and max(shares[1:]) < 0.02


@pytest.mark.parametrize("stretch_rows", [100, 10_000])
def test_packing_in_order_fills_sequences_from_one_stretch(spark, stretch_rows):
    rng = random.Random(6)
    rows = [(i, p, rng.randint(1, 1024), i) for i in range(800) for p in range(1 + (i % 9 == 0))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length int, position long")
    sequences = defaultdict(list)
    for r in packing.pack_in_order(pieces, stretch_rows=stretch_rows).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["position"], r["piece"]))
    assert sorted((i, p, n, i) for held in sequences.values() for _, n, i, p in held) == sorted(rows)
    assert sorted(sequences) == list(range(len(sequences)))
    for held in sequences.values():
        assert [at for at, *_ in sorted(held)] == [sum(n for _, n, *_ in sorted(held)[:k]) for k in range(len(held))]
        assert sum(n for _, n, *_ in held) <= 1024
        assert len({i // stretch_rows for _, _, i, _ in held}) == 1
    middles = [sum(n * i for _, n, i, _ in sequences[s]) / sum(n for _, n, _, _ in sequences[s]) for s in sorted(sequences)]
    assert middles == sorted(middles)


def test_search_finds_true_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[100:140] = x[100]  # more copies than an answer has places
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, [None] * 16, 1), (604, [1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = small_world.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 600, 50):
        distances = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(600), distances)) if i != q][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert all(s == pytest.approx(distances[i], abs=1e-12) for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(want))
        if q == 100:
            assert [i for _, i, _ in own] == want
    assert hits >= 0.9 * 120 and {r["query_id"] for r in found} == set(range(0, 600, 50))
    assert small_world.nearest(vectors.where("false"), vectors, k=3).count() == 0


def test_marked_parts_leave_the_article():
    page = """<html><head><title>T</title><script>var t="</p><article>";</script></head><body class="has-sidebar">
    <nav>Menu</nav><article><header><h1>Ti<b>t</b>le</h1></header><p>One &amp; two<br>three<p>four
    <div class="share-box">Share <div>me</div></div><form>Mail</form><aside>More</aside> five
    <section id="comments"><p>First!</p></section></article><div class="ad">Buy</div><footer>&copy; x</footer>"""
    found, outside = host_text.split_page(page)
    assert {place for place, _ in found} == {-1}
    assert [text for _, text in found] == ["Title", "One & two", "three", "four", "five"]
    assert outside == "Menu Share me Mail More First! Buy © x".split()


def test_repeated_runs_of_a_host_go(spark):
    terms = "Please read our terms of use and the privacy policy today."
    rows = [(1, "http://a.b/1", f"<div>{terms}</div><p>First story about a fox.</p>"),
            (2, "https://A.b/2?x", f"<p>Second tale of the hen house.</p><div>{terms}</div>"),
            (3, "http://c.d/3", f"<div>{terms}</div>"), (3, "http://c.d/3", f"<div>{terms}</div>"),
            (4, None, None), (5, "x", ""), (6, "http://a.b/6", "<article>" + terms + "</article>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = Counter((r["page_id"], r["text"], r["n_chars"]) for r in host_text.main_text(pages).collect())
    want = [(1, "First story about a fox."), (2, "Second tale of the hen house."), (3, terms), (3, terms), (4, ""), (5, ""), (6, terms)]
    assert got == Counter((i, t, len(t)) for i, t in want)


def texts_of(spark, rows):
    pages = spark.createDataFrame([(i, f"http://h.x/{i}", html) for i, html in enumerate(rows)], "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in host_text.main_text(pages).collect()}


def test_marks_are_hints_only(spark):
    story = "A fox ran over the hill and met a hen that was not afraid."
    pages = [f"<div>{story}</div>", f"<div><p>{story}</p></div>",  # the same story twice, without an article
             f'<div class="has-sidebar"><p>Two {story}</p></div>', f'<div class="widget"><p>Three {story}</p></div>',
             f'<article><header class="entry-header"><h1>Title</h1></header><p>{story}</p></article>',
             f'<div><p>Five of {story}</p></div><section id="comments"><article>First!</article><article class="comment">No.</article></section>',
             f'<div><p>Six of {story}</p></div><article class="comment">Me too.</article>']
    found = texts_of(spark, pages[:2])
    assert found == {0: story, 1: story}
    apart = [texts_of(spark, [page])[0] for page in pages[2:]]
    assert apart == [f"Two {story}", f"Three {story}", f"Title {story}", f"Five of {story}", f"Six of {story}"]


def test_notices_inside_articles_go_and_shared_passages_stay(spark):
    # made up for the test: a notice in all articles, and a passage in half of them
    notice, passage = "We use small files to remember you on this site.", "This passage stands in many stories of the same author here."
    stories = [f"Story {i} " + " ".join(f"w{i}x{k}" for k in range(30)) for i in range(12)]
    pages = [f"<article><div>{notice}</div><p>{s}</p>" + f"<p>{passage}</p>" * (i % 2) + "</article>" for i, s in enumerate(stories)]
    pages += [f"<article><p>{notice}</p></article>"]
    want = {i: f"{s} {passage}" if i % 2 else s for i, s in enumerate(stories)} | {12: notice}
    assert texts_of(spark, pages) == want
