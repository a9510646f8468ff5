"""Corpus operators against brute force, the tokenizers library, and worked cases. All texts are made up."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinerank.llm.bpe_codec import encode_and_decode
from cinerank.llm.decontamination import find_benchmark_passages
from cinerank.llm.html_text import PageTree, default_model, extract_text
from cinerank.llm.language_id import LanguageModel, identify_languages
from cinerank.llm import language_model, near_duplicates, piece_encoder
from cinerank.llm.language_model import score_texts
from cinerank.llm.near_duplicates import group_near_duplicates
from cinerank.llm.nearest_neighbours import nearest_neighbours
from cinerank.llm.pii import find_personal_data, mask_personal_data
from cinerank.llm.range_coder import RangeCoder, scaled_frequencies
from cinerank.llm.token_counts import count_tokens
from cinerank.llm.token_files import read_token_files, write_token_files

ODD = [None, "", " \n\t ", "...", "it's we'LL 's ''s  x\n\n y", "É ΑΣ 漢字 ́x 12٣", "a<|endoftext|>b", "ab" * 5000, "same text here twice", "same text here twice"]


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def docs(spark):
    # Columns beside id and text have names that the operators use themselves.
    rows = [(i, t, "clash", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, score double").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_token_counts_and_their_cache(spark, docs, nothing, tmp_path):
    path, library = tokenizer("byte_bpe_50k.json")
    cache = str(tmp_path / "cache")
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path, cache).collect()} == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD})
    assert count_tokens(nothing, path, cache).count() == 0


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    path, library = tokenizer("byte_bpe_50k.json")
    write_token_files(docs, path, str(tmp_path / "files"))
    at = 0
    for row, text in zip(read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect(), ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.ids) == (at, ids)
        at += len(ids)
    write_token_files(nothing, path, str(tmp_path / "empty"))
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_token_files_keep_rows_without_an_id(spark, tmp_path):
    path, library = tokenizer("byte_bpe_50k.json")
    rows = [(3, "last"), (None, "b c"), (1, "a"), (None, None), (1, "a")]
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), path, str(tmp_path / "files"))
    found = [(r.doc_id, r.ids) for r in read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()]
    assert found == [(i, [*library.encode(t, add_special_tokens=False).ids, 0]) for i, t in [(None, ""), (None, "b c"), (1, "a"), (1, "a"), (3, "last")]]


def test_a_full_piece_table_keeps_frequent_pieces(monkeypatch):
    monkeypatch.setattr(piece_encoder, "MOST_PIECES", 8)
    path, library = tokenizer("byte_bpe_50k.json")
    encoder = piece_encoder.PieceEncoder(piece_encoder.read_tokenizer(path)[0])
    for i in range(40):
        text = f"the river rose {i} times, unheard{i * i}of"
        [(_, ids, _)] = encoder.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert " river" in encoder.table.rows and len(encoder.table.rows) < 30


@pytest.mark.parametrize("size", [0, 1, 200, 50_000])
def test_range_coder_round_trip(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 999).astype(np.uint32)
    coder = RangeCoder(scaled_frequencies(np.bincount(ids, minlength=1000)))
    assert (coder.decode(size, *coder.encode(ids)) == ids).all()


def test_word_bpe_equals_the_library(docs, nothing):
    path, library = tokenizer("word_bpe_49k.json")
    for row in encode_and_decode(docs, path).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_and_decode(nothing, path).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs, nothing):
    draw = random.Random(5)
    base = [draw.choice("abcdefgh") * 3 + str(draw.randint(0, 99)) for _ in range(120)]
    texts = dict(enumerate(ODD))
    for i in range(20, 700):
        words = list(base)
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = draw.choice("xyz")
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[s : s + 5]) for s in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    found = group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), low[i], low[i] == i) for i in texts}
    assert group_near_duplicates(nothing).count() == 0


def test_benchmark_passages(spark, docs, nothing):
    draw = random.Random(2)
    some = lambda n: " ".join(draw.choice(["a", "b", "c", "É", "x1", "Zz"]) for _ in range(n))
    items = dict(enumerate([some(n) for n in (3, 5, 9, 10, 11, 14) for _ in range(4)] + [None, ""]))
    texts = dict(enumerate([some(draw.randint(0, 30)) + ", " + items[i % 24] + ". " + some(5) for i in range(150)] + ODD))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, text in items.items():
        own = words(text)
        for s in range(len(own) - min(10, len(own)) + 1) if own else ():
            windows.setdefault(tuple(own[s : s + 10]), set()).add(str(i))
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    for row in find_benchmark_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), bench).collect():
        own, hit, which = words(texts[row.doc_id]), set(), set()
        for n in {len(w) for w in windows}:
            for s in range(len(own) - n + 1):
                if found := windows.get(tuple(own[s : s + n])):
                    hit.update(range(s, s + n))
                    which |= found
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(which))
    assert find_benchmark_passages(docs, bench.where("false")).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(nothing, bench).count() == 0
    unnamed = spark.createDataFrame([(None, t) for t in texts.values()], "doc_id bigint, text string")
    named = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    hits = [sorted(r.n_hit for r in find_benchmark_passages(d, bench).collect()) for d in (unnamed, named)]
    assert hits[0] == hits[1] and hits[0][-1] > 0


def test_personal_data(spark, docs, nothing):
    text = "write to a.b@mail.example.com or +1 (714) 555-9345; card 4111 1111 1111 1111, not 4111 1111 1111 1112; 10.0.0.256 and 10.0.0.25; iban GB82 WEST 1234 5698 7654 32"
    one = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    spans = find_personal_data(one).first().spans
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (714) 555-9345"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert mask_personal_data(one).first().text == "write to [EMAIL] or [PHONE]; card [CARD], not 4111 1111 1111 1112; 10.0.0.256 and [IP]; iban [IBAN]"
    assert {r.doc_id: r.text for r in mask_personal_data(docs).collect()} == dict(enumerate(ODD))
    assert find_personal_data(nothing).count() == 0


@pytest.mark.parametrize("frequent_share", [language_model.FREQUENT_SHARE, 0.02])
def test_language_model_scores(spark, docs, nothing, monkeypatch, frequent_share):
    # With a large share most tokens are looked up in the stored counts; rows may repeat.
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", frequent_share)
    held_out = docs.where("doc_id >= 9")
    rows = score_texts(docs.union(held_out).union(held_out), docs.doc_id < 9).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t in enumerate(ODD)}
    seen = Counter(w for i in range(9) for w in tokens[i])
    whole = seen.total() + 0.1 * (len(seen) + 1)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), seen.total())
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 0.1) / whole) for w in own))
        assert r.score <= 0
    assert score_texts(nothing, nothing.doc_id < 9).count() == 0


@pytest.mark.parametrize("round_bytes", [1 << 27, 1])
def test_filter_scores_follow_exact_counts(spark, round_bytes):
    draw = random.Random(3)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6))}" for _ in range(draw.randint(0, 60))) for _ in range(400)]
    tokens = [["\n", *text.split(), "\n"] for text in texts]
    seen = Counter(w for own in tokens[:300] for w in own[1:])
    pairs = Counter(p for own in tokens[:300] for p in zip(own, own[1:]))
    whole = seen.total() + 0.1 * (len(seen) + 1)

    def chance(a, b):
        alone = (seen[b] + 0.1) / whole
        return 0.8 * alone + 0.2 * pairs[a, b] / seen[a] if seen[a] else alone

    rows = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id bigint, text string").repartition(3)
    found = score_texts(rows, rows.doc_id < 300, round_bytes=round_bytes).collect()
    assert len(found) == 401
    # A count is known to within half a doubling, and about one unseen pair in a hundred is taken for a seen one.
    off = [(r.score - sum(log10(chance(*p)) for p in zip(tokens[r.doc_id or 0], tokens[r.doc_id or 0][1:]))) / r.n_tokens for r in found]
    assert max(map(abs, off)) < 0.5 and np.mean(np.abs(off)) < 0.05


def test_languages(docs, nothing):
    model = LanguageModel({"en": ["the cat and the dog went there with them"] * 3, "de": ["der Hund und die Katze gingen über die Straße"] * 3})
    assert model.predict(["with the other", "über der Straße", None, "12 !"])[0] == ["en", "de", "und", "und"]
    found = identify_languages(docs, model)
    assert set(docs.columns) <= set(found.columns)
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} == {0, 1, 2, 3}
    assert identify_languages(docs, None).where("lang_pred != 'und'").count() == identify_languages(nothing, model).count() == 0


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=1>Menu</a></nav><article><h1>A &amp; b</h1><p>One<br>two <i>three</i>.<p>Next &lt;x&gt;
      line.</p><script>var t="</p>";</script><section class="comments"><p>Nice!</p></section></article><footer>End</footer>"""
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x")], "page_id bigint, html string, text string")
    assert [r.text for r in extract_text(rows).orderBy("page_id").collect()] == ["A & b\nOne two three.\nNext <x> line.", "", ""]


@pytest.mark.parametrize("head", ["<head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title>", "<head></head><body>"])
@pytest.mark.parametrize("image", ["<svg/>", '<svg class="a>b" hidden />', "<svg width=1/><text>no</text></svg>"])
def test_pages_with_open_heads_and_empty_images(head, image):
    page = f"<html>{head}<article><h1>A title</h1>{image}<p>One two three.</p><p>Next line.</p></article></html>"
    assert default_model().main_text([page]) == ["A title\nOne two three.\nNext line."]


def test_links_of_an_article_stay_and_menus_go():
    # A page made up for the test.
    menu = "<ul><li><a href=/>Home</a></li><li><a href=/a>News</a></li></ul>"
    page = f"""<body><nav>{menu}</nav><article><h1>A title</h1><p title=don't>First part of it.</p><p><a href=/q>One link</a></p><p class="a>b">Second part of it.</p>
      <ul><li><a href=/1>Report of the board</a></li><li><a href=/2>Letters of 1911</a></li></ul></article><footer>{menu}</footer></body>"""
    assert default_model().main_text([page]) == ["A title\nFirst part of it.\nOne link\nSecond part of it.\nReport of the board\nLetters of 1911"]


def test_deeply_nested_pages_take_linear_time():
    depth = 50_000
    tree = PageTree("<body><p>One.</p>" + "<div>" * depth + "Two." + "</div>" * depth)
    assert [text for _, text in tree.blocks] == ["One.", "Two."] and len(tree.parents) == depth + 5


def test_neighbours_equal_brute_force_on_copies_and_odd_vectors(spark):
    random_vectors = np.random.default_rng(1).normal(size=(300, 8)).round(2)
    random_vectors[100:180] = random_vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] * 8), (480, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, lambda i: i % 20 == 0).collect()
    hits = 0
    for q in range(0, 300, 20):
        score = np.einsum("nd,d->n", random_vectors, random_vectors[q])
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:20]
        hits += len({*want} & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 15 * 20 and hits >= 0.95 * len(found)
    assert nearest_neighbours(table.where("false"), lambda i: i % 20 == 0).count() == 0


def test_sketches_take_little_memory_beside_the_texts():
    # Made-up texts of 4,000 characters.
    texts = pa.array([" ".join(str(i * 7919 + j) for j in range(500)) for i in range(1000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), texts], ["id", "text"])
    tracemalloc.start()
    sketches = [part.num_rows for part in near_duplicates._sketch(5)([batch])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sketches) == 1000
    assert peak < 80e6
