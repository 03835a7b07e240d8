"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in sample text of a language.
In its own language the phrases are long, so few are needed. A suffix automaton
of the sample, which accepts every substring, finds a phrase in one pass. Many
texts take each step together, for all languages at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import ship_by_value

SAMPLE_CHARS = 60_000  # of all sample texts of a language together
UNKNOWN = "und"
TOGETHER_CHARS = 8_000_000  # of the texts that are parsed at once
ALONE = 16  # texts, the longest of these, are parsed by themselves: the others would end long before
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> str:
    """The words in lower case; marks and digits say little about a language and much about a text's layout."""
    return NO_LETTERS.sub(" ", text.lower())


def suffix_automaton(text: str) -> dict:
    """The start node; a node maps a character to the next node."""
    nodes, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(nodes)
        nodes.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in nodes[p]:
            nodes[p][c] = new
            p = link[p]
        if p >= 0:
            q = nodes[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(nodes)
                nodes.append(dict(nodes[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and nodes[p].get(c) == q:
                    nodes[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    for node in nodes:
        for c, target in node.items():
            node[c] = nodes[target]
    return nodes[0]


def count_phrases(text: str, start: dict) -> int:
    """Phrases that a text falls into, each the longest that the automaton accepts.

    A character that the sample lacks is a phrase by itself.
    """
    phrases, node = 0, start
    for c in text:
        following = node.get(c)
        if following is None:
            phrases += node is not start
            following = start.get(c)
            if following is None:
                phrases += 1
                following = start
        node = following
    return phrases + (node is not start)


class PhraseCounter:
    """The automata of several samples in common arrays, to parse many texts at once.

    A node's transitions lie at its ``base`` plus the number of the letter, between
    those of other nodes; ``owner`` tells whose they are. What follows a start node is
    in ``first``, so every phrase begins with a transition that the node itself lacks.
    """

    def __init__(self, samples: list[str]):
        self.samples = samples
        self.letters = sorted(set().union(*samples))
        number = {c: i for i, c in enumerate(self.letters, 1)}  # 0 is any other letter
        nodes, place = [], {}
        starts = [suffix_automaton(sample) for sample in samples]
        for start in starts:
            place[id(start)] = len(nodes)
            nodes.append(start)
        for node in nodes:  # grows on the way
            for following in node.values():
                if id(following) not in place:
                    place[id(following)] = len(nodes)
                    nodes.append(following)
        self.first = np.tile(np.arange(len(starts), dtype=np.int32), (len(number) + 1, 1))
        for i, start in enumerate(starts):
            for c, following in start.items():
                self.first[number[c], i] = place[id(following)]
        room = 2 * sum(map(len, nodes)) + 1
        self.base = np.zeros(len(nodes), np.int32)
        self.owner = np.full(room + len(number) + 1, -1, np.int32)
        self.following = np.zeros(len(self.owner), np.int32)
        taken = bytearray(len(self.owner))
        for i in sorted(range(len(starts), len(nodes)), key=lambda i: -len(nodes[i])):
            steps = [(number[c], place[id(following)]) for c, following in nodes[i].items()]
            base = i * 40_503 % room
            while any(taken[base + c] for c, _ in steps):
                base = (base + 1) % room
            self.base[i] = base
            for c, following in steps:
                taken[base + c] = 1
                self.owner[base + c], self.following[base + c] = i, following

    def count(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text, by sample."""
        counts = np.zeros((len(texts), len(self.samples)), np.int64)
        by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for i in by_length[:ALONE]:
            counts[i] = [count_phrases(texts[i], start) for start in self._starts()]
        rest = by_length[ALONE:]
        if rest:
            counts[rest] = self._count_together([texts[i] for i in rest])
        return counts

    def _starts(self) -> list[dict]:
        if not hasattr(self, "starts"):
            self.starts = [suffix_automaton(sample) for sample in self.samples]
        return self.starts

    def _count_together(self, texts: list[str]) -> np.ndarray:
        """The same for texts that are sorted by length, the longest first."""
        number = np.zeros(0x110000, np.int32)
        number[[ord(c) for c in self.letters]] = np.arange(1, len(self.letters) + 1)
        letters = number[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        lengths = np.array([len(text) for text in texts])
        at = np.cumsum(lengths) - lengths
        base, owner, following, first = (a.astype(np.intp) for a in (self.base, self.owner, self.following, self.first))
        node = np.tile(np.arange(len(self.samples)), (len(texts), 1))
        counts = np.zeros(node.shape, np.int64)
        left = len(texts)
        for step in range(lengths[0]):
            while lengths[left - 1] <= step:
                left -= 1
            letter = letters.take(at[:left] + step)
            node = node[:left]
            place = base.take(node) + letter[:, None]
            known = owner.take(place) == node
            node = np.where(known, following.take(place), first.take(letter, axis=0))
            counts[:left] += ~known
        return counts


def _portions(texts: list[str]) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= TOGETHER_CHARS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def language_samples(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     id_col: str = "doc_id", chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Sample text per language: whole texts of up to ``chars`` characters together.

    Documents are picked by a hash of their id. Texts longer than ``chars`` are
    picked only for a language that has no others, and then one of them. Rows with
    a null language or without letters are left out. The driver holds the samples,
    whose size is bounded per language.
    """
    long = F.length("text") > chars
    known = documents.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("draw"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"), F.sum(F.when(~long, F.length("text"))).alias("total"))
    # several times as many as needed pass by their hash, so that the sum below is small for any language
    share = F.greatest(F.lit(4.0 * chars) / F.col("total"), F.lit(64.0) / F.col("rows"))
    # the sizes are one row per language, far less than the samples that the driver holds anyway
    drawn = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.col("draw"), F.lit(1 << 32)) < share * (1 << 32))
    in_order = Window.partitionBy("lang").orderBy(long, "draw", "text")
    so_far = F.sum(F.length("text")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    rows = (drawn.select("lang", "text", F.row_number().over(in_order).alias("rank"), so_far.alias("so_far"))
            .where((F.col("so_far") <= chars) | (F.col("rank") == 1)).orderBy("lang", "rank").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(letters_of(row["text"]))
    return {lang: "\n".join(parts) for lang, parts in samples.items()}


def identify_language(text: Column, samples: dict[str, str]) -> Column:
    """``struct<lang, score>`` of a whole text.

    A phrase costs as many bits as it takes to point into the sample, and the
    language with the fewest bits per character wins; ties go to the first in
    alphabetical order. The score is 0.5 if the second language is as good and
    nears 1 the worse it is. A null text, or one without letters, is ``und`` with
    score 0, as is any text if there are no samples.
    """
    ordered = sorted(samples.items())
    counter = PhraseCounter([sample for _, sample in ordered]) if samples else None

    def nearest(small: str, counts: list[int]) -> tuple[str, float]:
        costs = sorted((log2(len(sample) + 1) * phrases / len(small), lang)
                       for (lang, sample), phrases in zip(ordered, counts, strict=True))
        second = costs[1][0] if len(costs) > 1 else float("inf")
        return costs[0][1], 1 - costs[0][0] / (costs[0][0] + second)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(UNKNOWN, 0.0)] * len(texts)
            told = [i for i, text in enumerate(texts) if counter and text is not None and any(map(str.isalpha, text))]
            small = [letters_of(texts.iloc[i]) for i in told]
            counts = [row for portion in _portions(small) for row in counter.count(portion).tolist()]
            for i, text, phrases in zip(told, small, counts, strict=True):
                rows[i] = nearest(text, phrases)
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return identify(text)


ship_by_value(__name__)
