"""Main text of web pages from a tree-structured graphical model.

The elements and text blocks of a page form a tree.  Each node is main text or
not; a node's tag, class names and text are evidence for one or the other, and
a potential between parent and child says how often the two agree.  Messages
passed up to the root and back down again give every text block its exact
marginal probability.  Evidence and potentials are counted on labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.labelled_pages import LABELLED_PAGES

# What stands in a tag after its name.  A quote opens a quoted value only right after "=".
REST = r"(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*+)?)*+"
TOKEN = re.compile(
    r"<!--.*?(?:--!?>|$)"
    r"|<svg(?=[\s/])(?:[^>\"'=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*+)|\"[^\"]*\"|'[^']*')*/>"
    rf"|<(script|style|noscript|template|textarea|title|iframe|svg|select|object)\b{REST}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({REST})(>|$)"
    r"|<[!?/][^>]*(?:>|$)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that end an open element of the same group, as browsers do.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("html body table td th caption button ul ol dl".split())
# How far a child follows its parent depends on its kind: text blocks nearly always do, sections of a page less so.
SECTIONS = frozenset("article aside body center div dialog fieldset footer form header hgroup html main menu nav ol section table td tr ul".split())
TEXT_BLOCK, PLAIN, SECTION = range(3)
NO_TEXT = frozenset(("head", "button"))
# Any other element, and any text, ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta".split())


class PageTree:
    """Elements and text blocks of one page, parents before children."""

    def __init__(self, page: str):
        self.parents: list[int] = [-1]
        self.evidence: list[list[str]] = [[]]
        self.kinds: list[int] = [SECTION]
        self.blocks: list[tuple[int, str]] = []
        self.marks: list[str] = [""]
        open_tags: list[tuple[str, int]] = [("", 0)]  # tag, node; an inline tag shares the node of what holds it
        text: list[str] = []
        linked = at = hidden = links = 0
        opened: Counter[str] = Counter()  # how many elements of each tag are open

        def end_block() -> None:
            nonlocal linked
            words = " ".join("".join(text).split())
            if words:
                share = min(3, 4 * linked // max(1, sum(map(len, text))))
                self._add(open_tags[-1][1], [f"linked {share}", f"sentence {words[-1] in '.!?…'}"], TEXT_BLOCK)
                self.blocks.append((len(self.parents) - 1, words))
            text.clear()
            linked = 0

        def close(depth: int) -> None:
            nonlocal hidden, links
            if any(tag not in INLINE for tag, _ in open_tags[depth:]):
                end_block()
            for tag, _ in open_tags[depth:]:
                opened[tag] -= 1
                hidden -= tag in NO_TEXT
                links -= tag == "a"
            del open_tags[depth:]

        def innermost(tags: Iterable[str], limits: frozenset[str]) -> int:
            if not any(opened[tag] for tag in tags):
                return 0
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] in tags:
                    return depth
                if open_tags[depth][0] in limits:
                    return 0
            return 0

        def end_head() -> None:
            if open_tags[-1][0] == "head":
                close(len(open_tags) - 1)

        def read(part: str) -> None:
            nonlocal linked
            if hidden and part.strip():
                end_head()
            if part and not hidden:
                part = html.unescape(part)
                text.append(part)
                linked += len(part) if links else 0

        for token in TOKEN.finditer(page):
            read(page[at : token.start()])
            at = token.end()
            ends, tag, attributes, whole = token.group(2, 3, 4, 5)
            if not tag or not whole:  # comments, skipped elements, and a tag cut off by the end of the page
                continue
            tag = tag.lower()
            if ends:
                if depth := innermost((tag,), frozenset()):
                    close(depth)
                continue
            if tag not in IN_HEAD:
                end_head()
            if tag in INLINE:
                if tag == "br":
                    read(" ")
                elif tag not in VOID:
                    open_tags.append((tag, open_tags[-1][1]))
                    opened[tag] += 1
                    links += tag == "a"
                continue
            if depth := innermost(("p",), SCOPE):
                close(depth)
            if tag in SIBLINGS and (depth := innermost(SIBLINGS[tag], SCOPE - {"td", "th"} if tag == "tr" else SCOPE - SIBLINGS[tag])):
                close(depth)
            end_block()
            if tag in VOID:
                continue
            names = {w for a in ATTRIBUTE.finditer(attributes) for w in WORD.findall(a[2].lower())}
            mark = "main" if "data-main" in attributes else "not" if "data-not" in attributes else ""
            self._add(open_tags[-1][1], [f"tag {tag}", *(f"name {w}" for w in sorted(names))], SECTION if tag in SECTIONS else PLAIN, mark)
            open_tags.append((tag, len(self.parents) - 1))
            opened[tag] += 1
            hidden += tag in NO_TEXT
        read(page[at:])
        end_block()

    def _add(self, parent: int, evidence: list[str], kind: int, mark: str = "") -> None:
        self.parents.append(parent)
        self.kinds.append(kind)
        self.evidence.append(evidence)
        self.marks.append(mark)

    def labels(self) -> list[int]:
        """1 for nodes in a region marked as main text, else 0."""
        out: list[int] = []
        for parent, mark in zip(self.parents, self.marks, strict=True):
            out.append({"main": 1, "not": 0}.get(mark, out[parent] if parent >= 0 else 0))
        return out


class PageModel:
    """Potentials counted on labelled pages; ``main_text`` applies them to others."""

    def __init__(self, pages: Iterable[str] = tuple(LABELLED_PAGES)):
        agree, seen, nodes = np.ones((3, 2, 2)) / 2, (Counter(), Counter()), np.ones(2)
        for tree in map(PageTree, pages):
            labels = tree.labels()
            for parent, kind, label, evidence in zip(tree.parents, tree.kinds, labels, tree.evidence, strict=True):
                nodes[label] += 1
                seen[label].update(evidence)
                if parent >= 0:
                    agree[kind, labels[parent], label] += 1
        self.pairs = np.log(agree / agree.sum(2, keepdims=True))  # by the child's kind, the parent's label and its own
        self.weights = {e: tuple(np.log((seen[x][e] + 0.1) / (nodes[x] + 0.2)) for x in (0, 1)) for e in {*seen[0], *seen[1]}}

    def marginals(self, trees: list[PageTree]) -> np.ndarray:
        """Probability of being main text, for all nodes of all trees in a row."""
        sizes = [len(t.parents) for t in trees]
        offset = np.repeat(np.cumsum(sizes) - sizes, sizes)
        parent = np.fromiter((p for t in trees for p in t.parents), np.int64, len(offset))
        parent = np.where(parent < 0, -1, parent + offset)
        known = self.weights.get
        belief = np.array([[sum(known(e, (0.0, 0.0))[x] for e in own) for x in (0, 1)] for t in trees for own in t.evidence], float).reshape(-1, 2)
        belief[parent < 0] += np.log([1 - 1e-6, 1e-6])  # a page as a whole is more than its main text
        depth = np.zeros(len(parent), np.int64)
        for tree, start in zip(trees, np.cumsum(sizes) - sizes, strict=True):
            own = [0] * len(tree.parents)
            for i, p in enumerate(tree.parents[1:], 1):
                own[i] = own[p] + 1
            depth[start : start + len(own)] = own
        pairs = self.pairs[np.fromiter((k for t in trees for k in t.kinds), np.int64, len(parent))]
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        upward = np.zeros_like(belief)
        for level in reversed(levels[1:]):
            upward[level] = np.logaddexp.reduce(pairs[level] + belief[level][:, None, :], axis=2)
            np.add.at(belief, parent[level], upward[level])
        for level in levels[1:]:
            above = belief[parent[level]] - upward[level]
            above -= np.logaddexp.reduce(above, axis=1)[:, None]
            belief[level] += np.logaddexp.reduce(pairs[level] + above[:, :, None], axis=1)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700)))

    def main_text(self, pages: list[str | None]) -> list[str]:
        trees = [PageTree(page or "") for page in pages]
        likely = self.marginals(trees) if trees else []
        out, start = [], 0
        for tree in trees:
            out.append("\n".join(text for node, text in tree.blocks if likely[start + node] > 0.5))
            start += len(tree.parents)
        return out


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return PageModel()


def extract_text(pages: DataFrame, html_col: str = "html", model: PageModel | None = None) -> DataFrame:
    """``pages`` with the main text of the page in ``html_col`` instead of its source, as ``text``.

    Blocks (paragraphs, headings, list items, cells) stand in page order on
    lines of their own, with character references decoded and white space cut
    to single blanks.  Null and empty pages, and pages without main text, give
    an empty text.  Other columns and repeated rows pass through; a column
    already named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(*(F.col(f"`{c}`") for c in kept), F.lit("").alias("text")).schema

    def run(batches):
        own = model or default_model()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(own.main_text(part[html_col].to_pylist()), pa.string())], [*kept, "text"])

    return pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html_col}`")).mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page and its length in code points."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
