"""Fingerprints are equal for equal texts, and similar ones are found as by comparing every pair."""

import random

import numpy as np
import pytest

from cinerank.llm.spot_signatures import likeness, signature_sets, similar_documents, with_fingerprints


def _prose(rng, n):
    common = ["the", "of", "and", "la", "und"]
    return [rng.choice(common) if rng.random() < 0.3 else f"w{rng.randrange(500)}" for _ in range(n)]


def test_signatures_of_every_kind_of_text():
    texts = ["", "the", "!!!", "??", "one", "the cat", "The Cat!", "naïve", "of the", "a b " * 3]
    sets = signature_sets(texts)
    assert [len(s) for s in sets[:5]] == [0, 1, 1, 1, 1]
    assert (sets[2] != sets[3]).all() and (sets[5] == sets[6]).all()
    assert all((np.diff(s.astype(object)) > 0).all() for s in sets if len(s) > 1)
    # A text's signatures do not depend on its neighbours.
    assert all((a == b).all() for text, a in zip(texts, sets, strict=True) for b in signature_sets([text]))
    assert signature_sets([]) == []


def test_an_edit_changes_the_signatures_around_it_only():
    words = _prose(random.Random(1), 600)
    edited = [*words[:300], "other", *words[301:]]
    a, b = signature_sets([" ".join(words), " ".join(edited)])
    assert 0.9 < likeness(a, b) < 1
    assert likeness(a, b, least=0.999) == 0
    assert likeness(a, a[:10], least=0.5) == 0


def test_columns_and_null_values(spark):
    rows = [(1, None, "", 5), (2, "of the cat and dog", "of the cat and dog", 6), (2, "of the cat and dog", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, other string, likeness int")
    got = with_fingerprints(docs, {"text": "print"}, {"likeness": ("text", "other")})
    assert got.columns == ["doc_id", "print", "likeness"]
    found = sorted(map(tuple, got.collect()))
    assert [(r[0], r[2]) for r in found] == [(1, 1.0), (2, 0.0), (2, 1.0)]
    assert found[0][1] == "" and found[1][1] == found[2][1] != ""


@pytest.mark.parametrize("seed", range(2))
def test_similar_documents_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = [_prose(rng, rng.choice([5, 30, 120])) for _ in range(40)]
    for _ in range(110):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
        texts.append(words if rng.random() < 0.7 else words[: rng.randrange(1, len(words) + 1)])
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(900, ""), (901, None), (902, ""), (None, " ".join(texts[0])), (903, "?!"), (903, "?!")]
    sets = {i: signature_sets([text or ""])[0] for i, text in rows if i is not None}
    group = {i: i for i in sets}
    while True:
        new = {i: min(group[j] for j in sets if i == j or (len(sets[i]) and len(sets[j]) and likeness(sets[i], sets[j]) >= 0.8)) for i in sets}
        if new == group:
            break
        group = new
    found = similar_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.group_id for r in found if r.doc_id is not None} == group
    assert len(set(group.values())) < len(group) - 20
