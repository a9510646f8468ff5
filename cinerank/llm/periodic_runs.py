"""Stretches of text that repeat themselves word for word, such as a phrase that a model or a template got stuck on.

A run is a stretch of consecutive words with a smallest period q, at least two
periods long, that neither neighbour extends.  Runs are found with a suffix
automaton: every prefix of the words has a state, and the states above it in
the tree of suffix links are the prefix's suffixes, which remember where they
last ended.  Appending a word recolours its path to the root with the new end.
A suffix of d words whose last end lies d words back is a square, and a square
that its left neighbour does not extend opens a run of period d.

The recolouring is the access operation of a link-cut tree: a path is cut
where the last ends on it change, and each piece is replaced as a whole.  The
tree is complete before the first access, so its heavy paths, each with a
stack of coloured pieces, stand in for splay trees.  Texts are first cut to
the stretches in which some words repeat at all; only those need an automaton.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD = re.compile(r"[^ \t-\r]+")
LEAST_WORDS = 12
OUTPUT_CHARS = 8_000_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state of the words' suffix automaton, and the state of each prefix."""
    length, link, steps, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            old = steps[at][word]
            if length[old] != length[at] + 1:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[old])
                steps.append(steps[old].copy())
                link[old] = copy
                while at >= 0 and steps[at].get(word) == old:
                    steps[at][word] = copy
                    at = link[at]
                old = copy
            link[state] = old
        prefixes.append(state)
        last = state
    return length, link, prefixes


def _heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The top state of each state's heavy path."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(length)))
    for state in order[1:]:
        above = link[state]
        if above and heavy[above] == state:
            top[state] = top[above]
    return top


def opening_squares(words: list[int]) -> list[tuple[int, int]]:
    """(start, period) of the first square of every run of ``words``."""
    length, link, prefixes = _suffix_tree(words)
    top = _heavy_paths(length, link)
    # Pieces of each heavy path as (longest suffix, last end), the piece next to the root last.
    pieces: list[list[tuple[int, int]]] = [[] for _ in length]
    found = []

    for end, state in enumerate(prefixes):
        while state:
            head, longest = top[state], length[state]
            path = pieces[head]
            covered = 0
            while path and covered < longest:
                suffix, last = path[-1]
                covered = min(suffix, longest)
                period = end - last
                if covered == period:
                    start = end - 2 * period + 1
                    if start == 0 or words[start - 1] != words[start - 1 + period]:
                        found.append((start, period))
                if suffix <= longest:
                    path.pop()
            path.append((longest, end))
            state = link[head]
    return found


def _repeating_stretches(codes: np.ndarray, width: int) -> list[tuple[int, int]]:
    """(begin, end) of stretches of words in which every word stands in a ``width``-gram that occurs twice in the stretch."""
    todo, done = [(0, len(codes))], []
    grams = np.zeros(max(len(codes) - width + 1, 0), np.uint64)
    for i in range(width):
        grams = (grams + codes[i : i + len(grams)] + np.uint64(1)) * _MULTIPLIER
        grams ^= grams >> np.uint64(29)
    while todo:
        begin, end = todo.pop()
        if end - begin <= width:
            continue
        own = grams[begin : end - width + 1]
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]
        if not same.any():
            continue
        twice = np.zeros(len(own), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        edges = np.zeros(end - begin + 1, np.int64)
        np.add.at(edges, np.flatnonzero(twice), 1)
        np.add.at(edges, np.flatnonzero(twice) + width, -1)
        covered = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
        bounds = np.flatnonzero(covered[1:] != covered[:-1]) + begin
        parts = list(zip(bounds[0::2].tolist(), bounds[1::2].tolist(), strict=True))
        if parts == [(begin, end)]:
            done.append((begin, end))
        else:
            todo.extend(parts)
    return done


def find_runs(words: list[str], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words, in that order."""
    # A run of `least` words repeats half of them at its period.
    width = max((least + 1) // 2, 1)
    if len(words) < max(least, 2):
        return []
    index: dict[str, int] = {}
    codes = np.fromiter([index.setdefault(word, len(index)) for word in words], np.uint64, len(words))
    runs = []
    for begin, end in _repeating_stretches(codes, width):
        part = codes[begin:end].astype(np.int64)
        listed = part.tolist()
        for start, period in opening_squares(listed):
            differ = start + 2 * period
            while differ < len(listed) and listed[differ] == listed[differ - period]:
                differ += 1
            if differ - start >= least:
                runs.append((begin + start, differ - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that lie in a run after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def collapse_repetitions(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the ``runs`` of each whole text and, as ``collapsed``, the text with one period left of each run.

    Words are what stands between ASCII white space; one blank joins them
    again.  A null or blank text has no runs and collapses to the empty text.
    Columns of ``docs`` that share a name with the two new ones are replaced.
    Texts are handled one at a time, without a shuffle.
    """
    kept = docs.drop("runs", "collapsed")
    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL(f"runs {RUNS}, collapsed string").fields])

    def collapsed(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_col))
            begin, size, runs, texts = 0, 0, [], []
            for i in range(batch.num_rows):
                words = WORD.findall(column[i].as_py() or "")
                found = find_runs(words, least)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(" ".join(collapse_runs(words, found)))
                size += len(texts[-1])
                if size >= OUTPUT_CHARS or i == batch.num_rows - 1:
                    part = batch.slice(begin, i + 1 - begin)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(runs, _RUN), pa.array(texts, pa.string())], names=schema.names)
                    begin, size, runs, texts = i + 1, 0, [], []

    return kept.mapInArrow(collapsed, schema)
