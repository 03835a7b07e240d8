"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field tags every word as outside of a secret, its begin or its inside. It looks
at the word's shape, at the words and signs around it, and at the file as a whole.
A line is one chain. The best tags come from a Viterbi search that steps through all
lines of some texts at once.

It is trained on a bounded sample of the texts themselves, into which made-up secrets
and harmless look-alikes are put, so it learns what surrounds neither.
"""

from __future__ import annotations

import base64
import random
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_by_value

MAX_TRAINING_TEXTS = 3000
WINDOWS, WINDOW = 4, 32   # per training text, and tokens in each
GROUP_BYTES = 1 << 20     # texts are tagged together up to this size

# Fixed patterns with the shortest hit that counts. The secret itself is the last group, if there is one.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 24),
}
TAGGED = "tagged"  # kind of the spans that the field adds
OUTSIDE, BEGIN, INSIDE = range(3)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """``kind, start, end`` of all pattern hits, and where the secret in each starts, in code points."""
    return [(kind, m.start(), m.end(), m.start(m.lastindex or 0))
            for kind, (pattern, shortest) in PATTERNS.items() for m in pattern.finditer(text)
            if m.end() - m.start(m.lastindex or 0) >= shortest]


# Bytes by kind. Words are made of the first four, the others are signs between them.
_LOWER, _UPPER, _DIGIT, _WIDE, _SPACE, _LINE, _QUOTE, _ASSIGN, _JOIN, _OTHER = range(10)
_KINDS = np.full(256, _OTHER, np.uint8)
for _kind, _chars in ((_LOWER, string.ascii_lowercase), (_UPPER, string.ascii_uppercase), (_DIGIT, string.digits),
                      (_SPACE, " \t"), (_LINE, "\r\n\f\v"), (_QUOTE, "\"'`"), (_ASSIGN, "=:"), (_JOIN, "-_./+")):
    _KINDS[list(_chars.encode())] = _kind
_KINDS[128:] = _WIDE
_COUNTS = np.zeros(256, np.int64)  # four counts in one number
for _kind in (_LOWER, _UPPER, _DIGIT):
    _COUNTS[_KINDS == _kind] = 1 << 16 * _kind
_COUNTS[list(b"aeiouyAEIOUY")] += 1 << 48
_SIGNS = np.where(_KINDS >= _SPACE, 1 << np.maximum(_KINDS.astype(int) - _SPACE, 0), 0).astype(np.uint8)
_NEW_LINE = 1 << _LINE - _SPACE
_EQUALS = 1 << _ASSIGN - _SPACE

_LENGTHS = np.array([2, 3, 4, 6, 8, 10, 13, 16, 20, 26, 34])
_WORDS = 2048  # neighbouring words are told apart by a hash
_SIZES = [16 * 12, 8 * 12, 6 * 12, 64, 64, _WORDS, _WORDS, _WORDS, 32]
_OFFSETS = np.cumsum([1, *_SIZES[:-1]])  # feature 0 stands for no token
FEATURES = 1 + sum(_SIZES)


@dataclass
class Tokens:
    """Words of some texts: byte positions, the text and line of each, and its features."""

    start: np.ndarray
    end: np.ndarray
    line: np.ndarray
    text: np.ndarray
    features: np.ndarray  # (words, kinds of features)


def tokenize(raw: bytes, text_starts: np.ndarray) -> Tokens:
    """Words of texts that lie behind each other in ``raw``, each ended by a line break."""
    codes = np.frombuffer(raw, np.uint8)
    kinds = _KINDS[codes]
    in_word = np.concatenate(([False], kinds < _SPACE, [False]))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return Tokens(start, end, start, start, np.empty((0, len(_SIZES)), np.int64))
    length = end - start
    counts = np.add.reduceat(_COUNTS[codes], edges[:-1])[::2]
    lower, upper, digits, vowels = (counts >> shift & 0xFFFF for shift in (0, 16, 32, 48))
    changes = np.add.reduceat(np.concatenate(([0], kinds[1:] != kinds[:-1])), edges[:-1])[::2] - 1
    place = np.arange(len(codes), dtype=np.uint32)  # in the word
    place -= np.repeat(np.append(0, start), np.diff([0, *start, len(codes)])).astype(np.uint32)
    hashed = np.add.reduceat((codes | 32) * (place * np.uint32(2654435761) | np.uint32(1)), edges[:-1])[::2]
    word = 1 + (hashed >> np.uint32(7)).astype(np.int64) % (_WORDS - 1)
    between = np.bitwise_or.reduceat(_SIGNS[codes], edges[1:])[::2]  # signs after every word
    before, after = np.concatenate(([_NEW_LINE], between[:-1])).astype(np.int64), between.astype(np.int64)
    line = np.cumsum(before & _NEW_LINE > 0)
    text = np.searchsorted(text_starts, start, side="right") - 1

    def neighbour(distance: int) -> np.ndarray:
        """Hash of a word some places off in the same line, or 0."""
        at = np.arange(len(word)) + distance
        inside = (at >= 0) & (at < len(word))
        at = np.where(inside, at, 0)
        return np.where(inside & (line[at] == line), word[at], 0)

    long = np.searchsorted(_LENGTHS, length, side="right")
    has = (lower > 0) + 2 * (upper > 0) + 4 * (digits > 0) + 8 * (lower + upper + digits < length)
    letters = np.maximum(lower + upper, 1)
    size = np.maximum(np.bincount(text, length), 1)
    busy = np.minimum(3, (20 * np.bincount(text, digits) / size).astype(int)) \
        + 4 * np.minimum(3, (100 * np.bincount(text, after & _EQUALS > 0) / size).astype(int))
    values = [has * 12 + long, np.minimum(changes, 7) * 12 + long, (5 * vowels // letters).clip(0, 5) * 12 + long,
              before, after, neighbour(-1), neighbour(-2), neighbour(1), busy[text] * 2 + (digits > 0)]
    return Tokens(start, end, line, text, np.stack(values, axis=1) + _OFFSETS)


@dataclass
class Tagger:
    """Weights of the field: per feature and tag, and from tag to tag."""

    weights: np.ndarray
    moves: np.ndarray

    def tags(self, tokens: Tokens) -> np.ndarray:
        """Best tags, by a Viterbi search over all lines at once."""
        scores = sum(self.weights[column] for column in tokens.features.T)
        lines, starts, lengths = np.unique(tokens.line, return_index=True, return_counts=True)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        steps = lengths[0] if len(lines) else 0
        active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # lines longer than each step
        came_from = np.zeros(scores.shape, np.int8)
        best = scores[starts]
        for step in range(1, steps):
            n = active[step]
            at = starts[:n] + step
            ways = best[:n, :, None] + self.moves
            came_from[at] = ways.argmax(axis=1)
            best[:n] = ways.max(axis=1) + scores[at]
        tags = np.zeros(len(scores), np.int8)
        tags[starts + lengths - 1] = best.argmax(axis=1)
        for step in range(steps - 1, 0, -1):
            at = starts[:active[step]] + step
            tags[at - 1] = came_from[at, tags[at]]
        return tags

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Start and end of every tagged secret, per text, in code points."""
        encoded = [t.encode("utf-8", "replace") + b"\n" for t in texts]
        text_starts = np.cumsum([0, *map(len, encoded)])[:-1]
        raw = b"".join(encoded)
        tokens = tokenize(raw, text_starts)
        tags = self.tags(tokens)
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        secret = tags != OUTSIDE
        begins = np.flatnonzero(secret & ((tags == BEGIN) | ~np.concatenate(([False], secret[:-1]))
                                          | (np.diff(tokens.line, prepend=-1) > 0)))
        if not len(begins):
            return found
        chars = np.concatenate(([0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)))
        ends = np.flatnonzero(secret & np.concatenate((~secret[1:] | (tags[1:] == BEGIN) | (np.diff(tokens.line) > 0), [True])))
        for first, last in zip(begins, ends, strict=True):
            text = tokens.text[first]
            offset = chars[text_starts[text]]
            found[text].append((int(chars[tokens.start[first]] - offset), int(chars[tokens.end[last]] - offset)))
        return found


def fit_tagger(features: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 128,
               rate: float = 0.05, ridge: float = 1e-4) -> Tagger:
    """Fit the field to windows of tokens by stochastic gradients of their likelihood.

    ``features`` has the shape (windows, tokens, kinds), ``tags`` (windows, tokens).
    Without windows, everything is outside.
    """
    model = Tagger(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    model.weights[:, OUTSIDE] = 0.1
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.moves)]
    rng, step = np.random.default_rng(0), 0
    for _ in range(epochs):
        order = rng.permutation(len(tags))
        for k in range(0, len(order), batch):
            step += 1
            gradients = _gradients(model, features[order[k:k + batch]], tags[order[k:k + batch]])
            for value, gradient, (mean, square) in zip((model.weights, model.moves), gradients, moments, strict=True):
                gradient += ridge * value
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def _gradients(model: Tagger, features: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus seen counts per window, by the forward-backward algorithm."""
    scores = np.exp(model.weights[features].sum(axis=2).clip(-30, 30))
    moves, (windows, length) = np.exp(model.moves), tags.shape
    forward, backward = np.empty_like(scores), np.empty_like(scores)
    forward[:, 0], backward[:, -1] = scores[:, 0], 1
    forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        forward[:, t] = forward[:, t - 1] @ moves * scores[:, t]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        backward[:, t] = (backward[:, t + 1] * scores[:, t + 1]) @ moves.T
        backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
    likely = forward * backward
    likely /= likely.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * moves * (backward * scores)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    seen = np.eye(3)[tags]
    excess = np.repeat((likely - seen).reshape(-1, 3), features.shape[2], axis=0)
    by_feature = np.stack([np.bincount(features.ravel(), excess[:, y], FEATURES) for y in range(3)], axis=1)
    moved = pairs.sum(axis=(0, 1)) - np.einsum("wti,wtj->ij", seen[:, :-1], seen[:, 1:])
    return by_feature / windows, moved / windows


# Made-up surroundings of secrets and of harmless values, for training.
SECRET_PLACES = [
    'password = "{}"', "passwd: {}", "PASSWORD={}", "pwd={}", "the password is {} for now", "login admin / {}",
    'api_key = "{}"', "export API_KEY={}", '"client_secret": "{}"', "aws_secret_access_key = {}", "access key {}",
    "Authorization: Bearer {}", "token: {}", "auth={}", "https://admin:{}@db.example.org/main", "private_key: {}",
    "ghp_{}", "sk_live_{}", "credentials {}", "passphrase '{}'", "{}",
]
HARMLESS_PLACES = [
    "version = {}", "order {} was sent", "id: {}", "see https://example.org/{}", "call {}", 'name = "{}"', "path={}",
    "color: {}", "file {}.txt", "card {}", "mail {}@example.org", "total: {} EUR", "{}",
]


def made_up_secret(pick: random.Random) -> str:
    """A random value as programs make them, or a password as people do."""
    kind, mixed = pick.randrange(6), string.ascii_letters + string.digits
    if kind == 0:
        return pick.randbytes(pick.randint(12, 32)).hex()
    if kind == 1:
        return base64.b64encode(pick.randbytes(pick.randint(15, 45))).decode()
    if kind == 2:
        return "".join(pick.choices(mixed, k=pick.randint(16, 44)))
    if kind == 3:
        return "".join(pick.choices(string.ascii_uppercase + string.digits, k=pick.randint(16, 24)))
    if kind == 4:
        return "".join(pick.choices(string.ascii_lowercase, k=pick.randint(4, 9))) + str(pick.randrange(10_000))
    return "".join(pick.choices(mixed + "!#$%&*-_", k=pick.randint(8, 16)))


def harmless_value(pick: random.Random, words: list[str]) -> str:
    number = str(pick.randrange(10 ** pick.randint(1, 16)))
    word = pick.choice(words)
    return pick.choice([number, word, word, f"{word}-{number[:4]}", f"{number[:2]}.{number[2:4]}", f"{word}_{pick.choice(words)}",
                        word.upper(), f"{word}/{pick.choice(words)}"])


def training_windows(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and tags of some windows of a text, spread over all of it, with values put in."""
    pick = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    done, pieces, secrets, size = 0, [], [], 0
    for border in sorted(text.find(" ", pick.randint(0, len(text))) + 1 for _ in range(WINDOWS)):
        secret = pick.random() < 0.6
        value = made_up_secret(pick) if secret else harmless_value(pick, text[border:border + 300].split() or ["text"])
        lead, tail = pick.choice(SECRET_PLACES if secret else HARMLESS_PLACES).split("{}")
        pieces += [text[done:border], lead, value, tail, pick.choice([" ", " ", "\n"])]
        size += border - done + len(lead)
        secrets.append((size, size + len(value) * secret))
        size += len(value) + len(tail) + 1
        done = border
    text = "".join([*pieces, text[done:]])
    spans = [s for s in secrets if s[0] < s[1]] + [(start, end) for _, _, end, start in pattern_spans(text)]
    raw = text.encode("utf-8", "replace") + b"\n"
    tokens = tokenize(raw, np.zeros(1, int))
    chars = np.concatenate(([0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)))
    start, end = chars[tokens.start], chars[tokens.end]
    tags = np.zeros(len(start), np.int64)
    for a, b in sorted(spans):
        inside = np.flatnonzero((start < b) & (end > a))
        tags[inside[tags[inside] == OUTSIDE]] = INSIDE
        tags[inside[:1]] = BEGIN
    windows = []
    for at, _ in secrets:
        first = max(0, int(np.searchsorted(start, at)) - pick.randint(4, WINDOW - 8))
        features, labels = tokens.features[first:first + WINDOW], tags[first:first + WINDOW]
        missing = WINDOW - len(labels)
        windows.append((np.pad(features, ((0, missing), (0, 0))), np.pad(labels, (0, missing))))
    return windows


def train_tagger(documents: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 max_texts: int = MAX_TRAINING_TEXTS) -> Tagger:
    """Fit the field on at most ``max_texts`` texts, picked by a hash of the id."""
    ids = (documents.select(F.col(id_col).alias("id")).dropna().distinct()
           .orderBy(F.xxhash64("id"), "id").limit(max_texts))
    texts = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
             .join(F.broadcast(ids), "id").select("id", "text"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, f.ravel(), t) for i, text in zip(batch["id"], batch["text"], strict=True)
                     for f, t in training_windows(text)]
            yield pd.DataFrame(found, columns=["id", "features", "tags"])

    id_type = documents.schema[id_col].dataType.simpleString()
    sample = texts.mapInPandas(windows, f"id {id_type}, features array<int>, tags array<int>").toPandas()
    # rows arrive in task order; a fixed order makes the fitted model repeatable
    features = np.array(sample["features"].tolist(), np.int64).reshape(-1, WINDOW, len(_SIZES))
    tags = np.array(sample["tags"].tolist(), np.int64).reshape(-1, WINDOW)
    order = np.lexsort([[zlib.crc32(f.tobytes()) for f in features], sample["id"]])
    return fit_tagger(features[order], tags[order])


def find_secrets(text: Column, model: Tagger) -> Column:
    """Spans of all secrets in a whole text, in code points with the end exclusive, ordered by start.

    Spans of the fixed patterns always stay, also where they overlap each other. The
    field adds those that overlap none of them. Null and empty texts have no spans.
    """
    kinds = {kind: k for k, kind in enumerate([*PATTERNS, TAGGED])}

    def group(texts: list[str]) -> Iterator[list[tuple[str, int, int]]]:
        for text, tagged in zip(texts, model.spans(texts), strict=True):
            spans = [span[:3] for span in pattern_spans(text)]
            spans += [(TAGGED, a, b) for a, b in tagged if not any(a < end and start < b for _, start, end in spans)]
            yield sorted(spans, key=lambda span: (span[1], kinds[span[0]]))

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found, waiting, size = [], [], 0
            for text in batch:
                waiting.append(text or "")
                size += len(waiting[-1])
                if size >= GROUP_BYTES:
                    found += group(waiting)
                    waiting, size = [], 0
            found += group(waiting)
            yield pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found], dtype=object)

    return find(text)


ship_by_value(__name__)
