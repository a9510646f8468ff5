"""The queries over the whole stored documents, row by row against plain Python."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinerank.llm.bpe_codec import document_round_trips
from cinerank.llm.decontamination import document_contamination
from cinerank.llm.near_duplicates import document_near_duplicates
from cinerank.llm.pii import document_personal_data
from cinerank.llm.token_counts import document_token_counts
from cinerank.llm.token_files import document_token_files


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def library(name: str) -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found.no_truncation()
    found.no_padding()
    return found


def rows_of(found, *columns):
    rows = {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()}
    assert found.columns[0] == "doc_id"
    return rows


def test_byte_tokens_of_all_documents(spark, tiny_dir, texts):
    tokenizer = library("byte_bpe_50k.json")
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    counts = {i: (len(texts[i].encode()), len(own), len(own) > 1024) for i, own in ids.items()}
    assert rows_of(document_token_counts(spark, tiny_dir), "n_bytes", "n_tokens", "over_limit") == counts
    want, at = {}, 0
    for i in sorted(ids):
        own = np.array([*ids[i], 0], "<u4")
        want[i] = (at, len(own), zlib.crc32(own))
        at += len(own)
    assert rows_of(document_token_files(spark, tiny_dir), "start", "n_tokens", "ids_crc32") == want


def test_word_tokens_of_all_documents(spark, tiny_dir, texts):
    tokenizer, want = library("word_bpe_49k.json"), {}
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(tokenizer.decode(ids, skip_special_tokens=False)))
    assert rows_of(document_round_trips(spark, tiny_dir), "n_tokens", "ids_sha256", "decoded_sha256") == want


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_of_all_documents(spark, tiny_dir, texts):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    want = {}
    for i, text in texts.items():
        found = [[(m.start(), k, m.end()) for m in re.finditer(pattern, text) if valid(m[0])] for k, (_, pattern, valid) in enumerate(kinds)]
        spans = ",".join(f"{kinds[k][0]}:{start}:{end}" for start, k, end in sorted(sum(found, [])))
        want[i] = (*map(len, found), sha256(spans))
    assert rows_of(document_personal_data(spark, tiny_dir), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want
    assert any(sum(row[:4]) for row in want.values())


def test_benchmark_passages_of_all_documents(spark, tiny_dir, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows: dict[tuple, set] = {}
    for row in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect():
        own = words(row.text)
        for s in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[s : s + 10]), set()).add(str(row.item_id))
    lengths, want = {len(w) for w in windows}, {}
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in lengths:
            for s in range(len(own) - n + 1):
                if found := windows.get(tuple(own[s : s + n])):
                    hit.update(range(s, s + n))
                    items |= found
        want[i] = (len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    assert rows_of(document_contamination(spark, tiny_dir), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_near_duplicates_of_all_documents(spark, tiny_dir, texts):
    sets = {}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(own[s : s + 4]) for s in range(max(1, len(own) - 3))} if own else set()
    group = {i: i for i in sets}
    order = sorted(sets)
    for at, a in enumerate(order):
        for b in order[at + 1 :]:
            joint = len(sets[a] & sets[b])
            if joint and 100 * joint >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    want = {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert rows_of(document_near_duplicates(spark, tiny_dir), "n_shingles", "component_id", "kept") == want
