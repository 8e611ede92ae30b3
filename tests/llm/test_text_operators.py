"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxstrength.llm import (fingerprints, language_model, line_dedup, packing, page_text, piece_lattice, repetition,
                            shingle_join, token_counts, toxicity)
from fxstrength.llm.packed import squeeze
from fxstrength.llm.page_blocks import read_blocks
from fxstrength.llm.page_layouts import MAIN, made_up_page

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, size long, ref long, block int"  # with names that the operators use inside


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: empty, missing, repeated and very long ones, copies with edits, and odd characters."""
    rng = np.random.default_rng(1)
    names = ["".join(rng.choice(list("abcdeéß日"), rng.integers(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(names, n))
    texts = [None, "", " \n\t", "one", "One", "two words\n", "shared line\n" + text(30), text(20_000), "a" * 70 + " " * 20 + "b", "x\r\n\r\ny   z 'S don't"]
    for _ in range(12):
        original = text(80).split()
        texts += [" ".join(original)] * 2
        for _ in range(4):
            copy = list(original)
            for i in rng.integers(0, 80, rng.integers(1, 5)):
                copy[i] = str(rng.choice(names)).upper()
            texts.append(" ".join(copy) + ("\nShared line " if rng.random() < 0.5 else ""))
    return [(i if i != 5 else None, t, 7, 8, 9) for i, t in enumerate(texts)] + [(6, texts[6], 0, 0, 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_are_the_components_of_all_links(docs, rows):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r[1])) else set() for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    assert Counter(map(tuple, shingle_join.near_duplicates(docs).collect())) == want


def test_one_of_each_without_unique_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(20))
    rows = [(None, text("a")), (None, text("a")), (1, text("b")), (1, text("c")), (2, text("c")), (3, text("d")), (3, text("d")), (None, text("d")), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(None, text("a")), (1, text("b")), (1, text("c")), (3, text("d")), (None, text("e"))])


def test_repetition_counts(docs, rows):
    def count(text):
        found, seen, repeated = WORD.findall(text or ""), set(), 0
        windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
        inside = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside)

    got = repetition.measure(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((r[0], *count(r[1])) for r in rows)
    assert repetition.keep_good(docs).columns == docs.columns


def test_common_lines_are_dropped_everywhere(docs, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc_id is None else doc_id)
    common = {k for k, ids in holders.items() if k and len(ids) >= 10}
    assert common == {"shared line"}
    want = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in common]
        want[doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert Counter(map(tuple, line_dedup.digest(line_dedup.drop_common_lines(docs)).collect())) == want


def test_language_model_base_and_gain(spark, rows):
    # Made-up texts in which each word tells the next one, a fifth of them held out.
    follows = [(1000 + i, " ".join(f"step{(i * 7 + k) % 90}" for k in range(80)), 7, 8, 9) for i in range(600)]
    rows = rows + follows
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    scored = language_model.score_texts(docs).collect()
    counts = Counter()
    for doc_id, text, *_ in rows:
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1:
            counts.update([*words(text), None])
    total = sum(counts.values())
    base = lambda text: sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*words(text), None])
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 3)) for r in scored) == Counter(
        (r[0], len(words(r[1])) + 1, round(float(base(r[1])), 3)) for r in rows)
    assert {r.train_tokens for r in scored} == {total}
    assert sum(r.score for r in scored if r.held_out) > sum(r.base_score for r in scored if r.held_out)


@pytest.mark.parametrize("task_text", [language_model.TASK_TEXT, 20_000])
def test_every_context_has_its_own_counts(spark, monkeypatch, task_text):
    monkeypatch.setattr(language_model, "TASK_TEXT", task_text)
    # Each of 10,000 words is always followed by one of its own, and never by that of the next.
    learned = [(3 * n, f"left{n} right{n}") for n in range(10_000)] * 3
    asked = [(-1 - n, text) for n in range(100) for text in (f"left{n} right{n}", f"left{n} right{n + 1}")]
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(language_model, "held_out", lambda doc_id: doc_id < 0)
    scores = {}
    for r in language_model.score_texts(docs).where("doc_id < 0").collect():
        scores.setdefault(r.doc_id, []).append(r.score)
    # Three customers at one table or more: the follower has a chance near (3 - discount) / 4, any other a tiny one.
    assert len(scores) == 100
    assert all(max(x) - min(x) > 3 for x in scores.values())
    assert np.mean([max(x) for x in scores.values()]) > -5


def test_chances_in_a_context_sum_to_one():
    texts = pa.array(["a b a c a b", "b a", "c c d"])
    tokens, first = language_model.text_tokens(texts)
    names, word = np.unique(tokens, return_inverse=True)
    n = len(names)
    counts = np.zeros((n, n), np.int64)
    for begin, end in zip(first, first[1:], strict=False):
        for before, now in zip([word[end - 1], *word[begin:end - 1]], word[begin:end], strict=True):
            counts[now, before] += 1
    own = language_model.Seating(squeeze(np.diff(names, prepend=np.uint64(0))), squeeze(np.diff(names, prepend=np.uint64(0))),
                                 squeeze(np.diff(np.arange(n * n), prepend=0)), squeeze(counts.ravel()), 1)
    totals = language_model.Totals(int(counts.sum()), n, int((counts > 0).sum()))
    unknown = (1 + totals.parent_discount * n) / (1 + totals.tables)
    tables = (counts > 0).sum(axis=0)
    left = (1 + totals.discount * tables) / (1 + counts.sum(axis=0)) * unknown
    assert np.allclose(own.chances(totals).reshape(n, n).sum(axis=0) + left, 1)


def test_token_ids_and_packing(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update((doc_id, i, 4096 * i, len(p := ids[4096 * i:4096 * (i + 1)]), zlib.crc32(p.tobytes())) for i in range(-(-len(ids) // 4096)))
    assert Counter(tuple(r)[:5] for r in packed) == want
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(places) <= -(-sum(r.length for r in packed) // 4096) + 1


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    found = spark.createDataFrame([(i, 0, 0, 5, 1) for i in ids], packing.PIECES)
    assert {r.doc_id for r in packing.pack(found).collect()} == set(ids)


def test_common_lines_of_very_long_texts(spark):
    lines = "\n".join(f"line {i}" for i in range(30_000))
    docs = spark.createDataFrame([(i, f"{lines}\nown {i}") for i in range(12)], "doc_id long, text string").repartition(4)
    began = time.monotonic()
    assert {r.text for r in line_dedup.drop_common_lines(docs).collect()} == {f"own {i}" for i in range(12)}
    assert time.monotonic() - began < 60


def test_token_counts_come_from_the_cache(docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = Counter((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "").ids)) for r in rows)
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, str(tmp_path / "cache")).collect()
        assert Counter(tuple(r)[:3] for r in got) == want
    stored = docs.sparkSession.read.parquet(str(tmp_path / "cache"))
    assert stored.count() == len({r[1] or "" for r in rows})


def test_sentence_pieces_equal_the_library_and_decode(docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_lattice.encode_texts(docs, path)
    got = encoded.collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((r[0], tuple(library.encode(r[1] or ""))) for r in rows)
    assert all(r.round_trip for r in got)
    assert Counter(map(tuple, piece_lattice.decode_texts(encoded, path).collect())) == Counter((r[0], r[1] or "") for r in rows)


def test_fingerprints_follow_the_next_document(docs, rows):
    got = sorted(fingerprints.compare_with_edited(docs).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    texts = [r[1] or "" for r in order]
    edited = [t[:len(t) - len(t) // 2] + u[:len(t) // 2] for t, u in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert Counter((r.doc_id, r.edited_sha256) for r in got) == Counter((r[0], hashlib.sha256(e.encode()).hexdigest()) for r, e in zip(order, edited, strict=True))
    prints = {}
    for r in got:
        text = next(t for o, t in zip(order, texts, strict=True) if o[0] == r.doc_id)
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    names = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    insults = ["vilewort", "grimwort", "foulwort"]  # made up for the test
    made = [(i, " ".join([*rng.choice(names, 30), *rng.choice(insults, rng.integers(1, 5) if i % 5 == 0 else 0)])) for i in range(600)]
    texts = spark.createDataFrame([*made, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.severity(texts, toxicity.learn(texts, labels)).where("doc_id >= 400").collect()
    assert all(r.toxic == (r.doc_id % 5 == 0 and r.doc_id < 600) for r in scored)
    assert not toxicity.severity(texts, toxicity.learn(texts, labels.limit(0))).where("toxic").count()


def test_a_long_clean_text_gains_no_severity():
    rng = np.random.default_rng(3)
    marks = [f"{i}wort" for i in range(100)]  # made up for the test
    texts = [" ".join(rng.choice(marks, rng.integers(5, 30))) if i % 2 else f"clean words {i}" for i in range(400)]
    found, first = toxicity.features(pa.array(texts))
    model = toxicity.fit([found[a:b] for a, b in zip(first, first[1:], strict=False)], np.arange(400) % 2 == 1)
    long = " ".join(f"{i:x}" for i in range(1 << 20, (1 << 20) + 300_000))
    severity = model.expected(pa.array(["", long, texts[1]]))
    assert severity[0] == severity[1] < toxicity.TOXIC_FROM < severity[2]


def test_main_text_of_pages(spark):
    page = ("<html><head><title>no</title></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav><article><h1>A &amp; b</h1>"
            "<p>First  long\n paragraph of it.<p><b>Second one here.</p></article><footer>&copy; us</footer></body></html>")  # made up for the test
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert got == {1: "A & b\n\nFirst long paragraph of it.\n\nSecond one here.", 2: "", 3: ""}


ARTICLE = ["Flood in the old town", "The river rose by two metres overnight and flooded the old town.",
           "Volunteers filled sandbags until dawn while the fire brigade pumped water out of cellars near the bridge.",
           "The mayor said that repairs would take months and asked the state for help. Schools stay closed until Thursday."]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])


@pytest.mark.parametrize("page", [  # made up for the test, with parts that only their words or places tell from the article
    f"<div><a href=/>Home</a> <a href=/n>News</a></div><div>{BODY}</div><div>Buy cheap running shoes now, 40% off!</div><div>© 2023 Daily Post</div>",
    f"<nav><a href=/>Home</a></nav><div>{BODY}</div><div>Bob: Great article, thanks for writing this!</div><div>Jane: I agree with Bob, well said.</div>",
    f"<table><tr><td><a href=/>Home</a><br><a href=/a>Archive</a></td><td>{BODY}</td></tr></table>",
    f"<div>This site uses cookies. <button>OK</button></div><div>{BODY}</div><div><p>Get our newsletter</p><p>Enter your email</p></div>",
    f"<article>{BODY}<p>All rights reserved.</p></article><footer>Imprint</footer>"])
def test_words_and_places_tell_the_article_from_other_parts(page):
    blocks = read_blocks(f"<html><body>{page}</body></html>")
    main = [block.text for block, chosen in zip(blocks, page_text.trained_labeller().label([blocks])[0], strict=True) if chosen]
    assert main == ARTICLE + ["All rights reserved."] * ("All rights" in page)


def test_labels_of_held_out_pages():
    rng = np.random.default_rng(99)
    pages = [read_blocks(made_up_page(rng)) for _ in range(300)]
    truth = [block.text.startswith(MAIN) for page in pages for block in page]
    for page in pages:
        for block in page:
            block.text = block.text.removeprefix(MAIN) or "."
    assert np.mean(np.concatenate(page_text.trained_labeller().label(pages)) == truth) > 0.99


@pytest.mark.parametrize("html, want", [  # made up for the test
    ("<head><title>no</title><p>One.<p>Two.", ["One.", "Two."]),
    ("<head><title>no</title><noscript><img src=x></noscript></head>One.", ["One."]),
    *[(f"<article><p>One.</p><div>A <{tag}>no</div><p>Two.</p></article><p>Three.", ["One.", "A", "Two.", "Three."]) for tag in ("button", "select", "svg", "object", "noscript")],
    ("<article><p>One. <button>no<p>Two.</article><p>Three.", ["One.", "Two.", "Three."]),
    ("<p>One <button><p>no</p><div>no</div>no</button>two.<p>Three.", ["One", "two.", "Three."]),
    ("<p>One <svg><title>no</title><text>no</text></svg>two.", ["One two."]),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> holds.", ["So x=1 holds."])])
def test_hidden_elements_hide_only_their_own_text(html, want):
    assert [block.text for block in read_blocks(html)] == want


@pytest.mark.parametrize("job", [
    shingle_join.near_duplicates, repetition.measure, line_dedup.drop_common_lines, language_model.score_texts, fingerprints.compare_with_edited,
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: piece_lattice.encode_texts(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))])
def test_empty_tables_give_empty_results(docs, job):
    assert job(docs.where(F.lit(False))).count() == 0
