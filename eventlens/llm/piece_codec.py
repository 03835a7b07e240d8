"""SentencePiece ids of whole texts, by a Viterbi search that runs along the text.

For models of merged pairs, the pieces of a text are the only path on which every
two neighbours are what merging their own characters gives. So one back pointer
per position is enough. The search keeps the positions that a next piece may
still start from, no more than the longest piece, and commits ids as soon as the
paths from all of them lead to one boundary. Memory does not grow with the text.
Short words take the longest piece first and go back where none may follow, which
leads to the same path and leaves most positions out.
"""

from __future__ import annotations

import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import ship_by_value

SPACE = "▁"  # stands for a space inside pieces
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_BYTES = 128 << 20  # of words and their ids
LONGEST_REMEMBERED = 64      # characters of a word
REMEMBERED_PAIRS = 300_000
PORTION_IDS = 200_000        # that leave the encoder together
OPEN = 64                # characters searched before the paths are first compared
FIRST_UNKNOWN = 1 << 24  # characters without a piece are numbered from here
NOTHING = FIRST_UNKNOWN - 1  # stands before the first piece


def read_pieces(model_path: str | None = None) -> dict:
    """Pieces of a SentencePiece model of merged pairs with bytes for unknown characters.

    The path defaults to the model in the folder that ``TOKENIZER_DIR`` names. The
    model is read here, and tasks get the vocabulary. Other kinds of models are refused,
    since their pieces don't follow from merging.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if not all(model.get_score(i).is_integer() for i in plain):  # a merged pair's score is its rank
        raise ValueError("not a model of merged pairs")
    return {"ids": {model.id_to_piece(i): i for i in plain},
            "ranks": {model.id_to_piece(i): -model.get_score(i) for i in plain},
            "bytes": {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}}


class PieceCodec:
    """Encoder and decoder over the vocabulary that :func:`read_pieces` returns."""

    def __init__(self, pieces: dict):
        self.ids, self.ranks, self.bytes = pieces["ids"], pieces["ranks"], pieces["bytes"]
        self.longest = max(map(len, self.ids), default=1)
        # no piece holds a space after another character, so words can be searched one by one
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.edges: dict[str, tuple] = {}
        self.names = {i: piece for piece, i in self.ids.items()} | {NOTHING: ""}
        self.neighbours: dict[int, dict[int, bool]] = defaultdict(dict)
        self.pairs = 0
        self.tree: dict = {}  # by letter: what may follow it, and the id of a piece that ends there
        for piece, i in self.ids.items():
            node, place = self.tree, [None, None]
            for letter in piece:
                place = node.setdefault(letter, [{}, None])
                node = place[0]
            place[1] = i
        self.words: dict[str, tuple[int, ...]] = {}
        self.word_bytes = 0
        self.texts = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.texts |= {i: bytes([b]) for b, i in self.bytes.items()}

    def _edges(self, piece: str) -> tuple[list, list]:
        """Parts of a piece that stand at its right end and at its left end while it is merged.

        Each comes with the rank of the merge that takes it up. A piece that merging
        its own characters does not give has None for both.
        """
        if (known := self.edges.get(piece)) is not None:
            return known
        parts, right, left = list(piece), [], []
        while True:
            ranks = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            rank = min(ranks, default=np.inf)
            if rank == np.inf:
                break
            best = ranks.index(rank)  # the lowest rank first, then from the left
            if best == 0:
                left.append((parts[0], rank))
            if best == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        whole = [(piece, np.inf)]
        self.edges[piece] = known = (right + whole, left + whole) if len(parts) == 1 else (None, None)
        return known

    def _may_follow(self, piece: str, after: str) -> bool:
        """Whether merging the characters of both gives just these two pieces.

        It does unless parts that meet at the boundary merge before either is taken up.
        """
        left = self._edges(piece)[1]
        if left is None or not after:
            return left is not None
        right = self._edges(after)[0]
        ranks = self.ranks
        for a, a_taken in right:
            for b, b_taken in left:
                rank = ranks.get(a + b)
                if rank is not None and rank < a_taken and rank <= b_taken:
                    return False
        return True

    def _fits(self, before: int, piece: int) -> bool:
        fits = self.neighbours[before][piece] = self._may_follow(self.names[piece], self.names[before])
        self.pairs += 1
        return fits

    def search(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already written as ``SPACE``."""
        ids: list[int] = []
        done = 0       # everything before this position is committed
        # by distance from there: the piece that ends at a position, and where it starts
        ending, origin = [NOTHING] + [None] * self.longest, [0] * (self.longest + 1)
        for start, letter in enumerate(text):
            here = start - done
            if here >= OPEN:
                taken = self._common_path(ending, origin, range(here, here + self.longest))
                if taken:
                    ids += [ending[k] for k in taken]
                    done, here = done + taken[-1], here - taken[-1]
                    ending, origin = ending[taken[-1]:], [k - taken[-1] for k in origin[taken[-1]:]]
            ending.append(None)
            origin.append(0)
            before = ending[here]
            if before is None:
                continue
            fits = self.neighbours[before]
            node, end = self.tree, here
            for c in text[start:start + self.longest]:
                place = node.get(c)
                if place is None:
                    break
                node, piece = place
                end += 1
                if piece is not None and ending[end] is None:
                    known = fits.get(piece)
                    if known or known is None and self._fits(before, piece):
                        ending[end], origin[end] = piece, here
            if ending[here + 1] is None and letter not in self.tree:
                ending[here + 1], origin[here + 1] = self._unknown(letter), here
        return ids + [ending[k] for k in self._common_path(ending, origin, [len(text) - done])]

    def search_word(self, word: str) -> list[int]:
        """What :meth:`search` finds, sooner for a short word."""
        ids: list[int] = []
        untried: list[list] = []  # shorter pieces, for each of the ids
        before, at, length = NOTHING, 0, len(word)
        while at < length:
            node, end, pieces = self.tree, at, []
            for c in word[at:]:
                place = node.get(c)
                if place is None:
                    break
                node, piece = place
                end += 1
                if piece is not None:
                    pieces.append((piece, end))
            if not pieces and word[at] not in self.tree:
                pieces.append((self._unknown(word[at]), at + 1))
            while True:
                fits = self.neighbours[before]
                while pieces:
                    piece, at = pieces.pop()
                    known = fits.get(piece)
                    if known or known is None and self._fits(before, piece):
                        break
                else:
                    if not ids:
                        return self.search(word)
                    ids.pop()
                    pieces, before = untried.pop(), ids[-1] if ids else NOTHING
                    continue
                break
            ids.append(piece)
            untried.append(pieces)
            before = piece
        return ids

    def _unknown(self, letter: str) -> int:
        """A number past all ids for a character that no piece has; it becomes bytes later."""
        number = FIRST_UNKNOWN + ord(letter)
        self.names[number] = letter
        return number

    @staticmethod
    def _common_path(ending: list, origin: list, ends) -> list[int]:
        """Boundaries that the paths from all reached positions of ``ends`` go through, in order."""
        common = None
        for end in ends:
            if end < len(ending) and ending[end] is not None:
                path = set()
                while end > 0:
                    path.add(end)
                    end = origin[end]
                common = path if common is None else common & path
        return sorted(common or ())

    def _word_ids(self, word: str) -> tuple[int, ...]:
        if self.pairs >= REMEMBERED_PAIRS:
            self.neighbours.clear()
            self.pairs = 0
        found = self.search_word(word) if len(word) <= OPEN else self.search(word)
        if max(found) >= FIRST_UNKNOWN:
            found = chain.from_iterable(
                [i] if i < FIRST_UNKNOWN else [self.bytes[b] for b in self.names[i].encode()] for i in found)
        ids = tuple(found)
        if len(word) <= LONGEST_REMEMBERED:
            if self.word_bytes >= REMEMBERED_BYTES:
                self.words.clear()
                self.word_bytes = 0
            self.words[word] = ids
            self.word_bytes += sys.getsizeof(word) + sys.getsizeof(ids) + 100  # and its place in the table
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked) if self.by_word else [marked]
        known = self.words
        return np.fromiter(chain.from_iterable(
            [known.get(word) or self._word_ids(word) for word in words]), np.int32)

    def decode(self, ids) -> str:
        texts = self.texts
        return b"".join([texts[i] for i in ids]).decode("utf-8", "replace")[1:]


def encode_rows(rows: DataFrame, pieces: dict, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``row, ids``, and ``decoded`` if asked: the ids of whole texts and the text that the ids give back.

    ``row`` holds the other columns, so their names can't clash. An empty text has no
    ids, and a null text gives null. The decoded text equals the encoded one, but for
    U+2581, which comes back as a space. Both happen in one step, and results leave it
    in small portions, so memory depends on the longest text and not on the batch.
    """
    keyed = rows.select(F.struct(*[c for c in rows.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([keyed.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if decode:
        schema.add("decoded", "string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(pieces)

        def portion(rows: pa.Array, ids: list) -> pa.RecordBatch:
            columns = [rows, pa.array(ids, pa.list_(pa.int32()))]
            if decode:
                columns.append(pa.array([None if row is None else codec.decode(row.tolist()) for row in ids], pa.string()))
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            start, ids, size = 0, [], 0
            for text in batch.column("text"):
                ids.append(codec.encode(text.as_py()) if text.is_valid else None)
                size += len(ids[-1]) if text.is_valid else 0
                if size >= PORTION_IDS:
                    yield portion(batch.column("row").slice(start, len(ids)), ids)
                    start, ids, size = start + len(ids), [], 0
            yield portion(batch.column("row").slice(start), ids)

    return keyed.mapInArrow(encode, schema)


ship_by_value(__name__)
