"""Encoding texts as SentencePiece ids and back, with a streaming Viterbi search.

The search walks over the boundaries between characters.  Each boundary keeps one backpointer:
the only last piece that byte-pair merging can leave there, which is the one compatible with the
piece before it.  Pieces have a bounded length, so only the latest boundaries can still be built
on; where their backpointers all lead through one boundary, the ids before it are final and are
handed out, and the next window starts there.

Each word is searched once and its ids are kept.  Letters and signs that no piece holds side by
side never merge, so words are also split between them: "end", "end." and "end," share their ids.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WINDOW = 64
MOST_KNOWN = 600_000
LARGE_ALPHABET = 20


class KnownWords(dict):
    """The ids of each word as bytes, encoded when the word is first asked for; long words are not held."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = array("i", self.encode(word)).tobytes()
        if len(word) <= WINDOW:
            self[word] = found
        return found

    def forget_unused(self) -> None:
        """Drop the words that were not asked for since the last call."""
        self.older = dict(self)
        self.clear()


class Neighbours(dict):
    """Whether ``piece`` can follow each other piece, found out when first asked for; -1 stands for no piece."""

    def __init__(self, piece: int, compatible: Callable[[int, int], bool]):
        super().__init__({-1: True})
        self.piece, self.compatible = piece, compatible

    def __missing__(self, before: int) -> bool:
        found = self[before] = self.compatible(before, self.piece)
        return found


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Words with the spaces before them, split wherever no piece reaches from one character to the next.

    Characters that share a piece, directly or through others, form an alphabet.  The large alphabets
    are told apart; all other characters count as one more.
    """
    joined: dict[str, str] = {}

    def first(char: str) -> str:
        while joined.setdefault(char, char) != char:
            joined[char] = char = joined[joined[char]]
        return char

    for piece in pieces:
        chars = piece.replace(SPACE, "")
        for char in chars:
            joined[first(char)] = first(chars[0])
    alphabets = defaultdict(list)
    for char in joined:
        alphabets[first(char)].append(char)
    large = [re.escape("".join(a)) for a in alphabets.values() if len(a) >= LARGE_ALPHABET]
    parts = [*(f"[{a}]+" for a in large), f"[^ {SPACE}{''.join(large)}]+"]
    return re.compile(f"[ {SPACE}]*(?:{'|'.join(parts)})|[ {SPACE}]+")


class PieceCoder:
    """Encodes and decodes as the model's own library does, for BPE models with byte fallback."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in range(size) if library.is_byte(i)}
        usable = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        names = {library.id_to_piece(i): i for i in usable}
        self.runs = {len(p): i for p, i in names.items() if not p.strip(SPACE)}
        self.longest = max(map(len, names))
        self.rank = dict(zip(sorted(usable, key=lambda i: (-library.get_score(i), i)), range(1, size + 1)))
        #: The piece that two neighbouring pieces make, by both ids.
        self.made = {self._pair(names[p[:k]], names[p[k:]]): i for p, i in names.items() if p.strip(SPACE)
                     for k in range(1, len(p)) if p[:k] in names and p[k:] in names}
        #: The two pieces that each piece is merged from last.  Pieces that merging never makes are left out.
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.pieces: dict[str, int] = {}
        for piece, i in names.items():
            parts = self._last_merge([names.get(c, -1) for c in piece])
            if len(piece) == 1 or parts:
                self.pieces[piece], self.parts[i] = i, parts
        #: The length of each piece; the last entry is that of a character outside the vocabulary.
        self.sizes = [0] * size + [1]
        self.endings = ahocorasick.Automaton()
        self.neighbours = [Neighbours(i, self._judge) for i in self.pieces.values()]
        self.judged = 0
        for (piece, i), before in zip(self.pieces.items(), self.neighbours):
            self.sizes[i] = len(piece)
            self.endings.add_word(piece, (i, len(piece), before))
        self.endings.make_automaton()
        self.words = word_pattern(self.pieces)
        self.surface = [b""] * size
        for piece, i in names.items():
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.known = KnownWords(self.word)

    @staticmethod
    def _pair(left: int, right: int) -> int:
        return left << 32 | right

    def _last_merge(self, symbols: list[int]) -> tuple[int, int] | None:
        """Merge ``symbols`` by rank; the last pair if one piece is left."""
        last = None
        while len(symbols) > 1:
            found = [(self.rank[self.made[p]], k) for k, p in enumerate(map(self._pair, symbols, symbols[1:])) if p in self.made]
            if not found:
                return None
            k = min(found)[1]
            last = symbols[k], symbols[k + 1]
            symbols[k:k + 2] = [self.made[self._pair(*last)]]
        return last

    def _judge(self, left: int, right: int) -> bool:
        self.judged += 1
        return self.compatible(left, right)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Their merges are undone from the latest back; at no moment may the two symbols at the
        border have had a better merge with each other than the one that was made.
        """
        made, rank = self.made, self.rank
        limit = len(rank)
        while True:
            best = made.get(left << 32 | right)
            if best and rank[best] <= limit:
                return False
            a, b = self.parts[left], self.parts[right]
            if a and (not b or rank[left] > rank[right]):
                limit, left = rank[left] - 1, a[1]
            elif b:
                limit, right = rank[right], b[0]
            else:
                return True

    def _walk(self, text: str, found: list[int]) -> list[int]:
        """The piece that ends at each boundary of ``text``, of which the first are ``found``; -1 for none.

        Characters outside the vocabulary are written as bytes and never merge.
        """
        last, done = found + [-1] * (len(text) + 1 - len(found)), len(found) - 2
        for place, (piece, size, fits) in self.endings.iter(text):  # for each place the longest piece comes first
            if place > done and fits[last[place + 1 - size]]:
                last[place + 1] = piece
                done = place
        return last

    def _path(self, text: str, last: list[int], end: int) -> list[int]:
        """The ids that lead to the boundary ``end``."""
        ids: list[int] = []
        while end > 0:
            if last[end] >= 0:
                ids.append(last[end])
            else:
                ids.extend([self.bytes[b] for b in reversed(text[end - 1].encode())])
            end -= self.sizes[last[end]]
        ids.reverse()
        return ids

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text``, which has no inner word start, in the parts in which they become final."""
        start, last = 0, [-1]
        while start < len(text):
            part = text[start:start + 2 * max(WINDOW, len(last))]
            last = self._walk(part, last)
            cut = len(part)
            if start + cut < len(text):
                ends = set(range(max(0, cut + 1 - self.longest), cut + 1))
                while len(ends) > 1:
                    latest = max(ends)
                    ends.remove(latest)
                    ends.add(latest - self.sizes[last[latest]])
                cut = ends.pop()
            if cut:
                yield self._path(part, last, cut)
                # the piece before the cut still decides what can follow it
                start, last = start + cut, last[cut:]

    def spaces(self, count: int) -> list[int]:
        """Ids of a row of spaces: the longest pieces first."""
        most = max(self.runs)
        return [self.runs[most]] * (count // most) + ([self.runs[count % most]] if count % most else [])

    def word(self, text: str) -> list[int]:
        """Ids of any number of spaces followed by other characters."""
        text = text.replace(" ", SPACE)
        rest = text.lstrip(SPACE)
        count = len(text) - len(rest)
        if not rest:
            return self.spaces(count)
        start = text[count - 1:] if count else text
        if len(start) <= WINDOW:
            ids = self._path(start, self._walk(start, [-1]), len(start))
        else:
            ids = [i for part in self.stream(start) for i in part]
        if count > 1:  # spaces join each other only after the word has taken its own
            alone = ids[0] == self.pieces[SPACE]
            ids = self.spaces(count - 1 + alone) + ids[alone:]
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if len(self.known) > MOST_KNOWN // 2:
            self.known.forget_unused()
        if self.judged > MOST_KNOWN:
            for before in self.neighbours:
                before.clear()
                before[-1] = True
            self.judged = 0
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.words.findall(" " + text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given; a piece of a character becomes U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    """The coder of ``model``, which a Python worker keeps with its known words for its next tasks."""
    return PieceCoder(model)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int), ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back; the model writes a space and
    U+2581 alike, so only texts that hold U+2581 are not restored.  ``model`` is the path of a
    SentencePiece BPE model, read once where the job is started.  NULL and empty texts have no
    ids.  Columns of ``docs`` with the new names are replaced; no rows give no rows.
    """
    with open(model, "rb") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    added = ["piece_ids", "n_pieces", "restored"]
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column("text").fill_null("").to_pylist()
                ids = [coder.encode(t) for t in texts]
                offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, pa.array(np.diff(offsets), pa.int64()), pa.array([coder.decode(i) == t for i, t in zip(ids, texts)])],
                    [*part.schema.names, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "piece_ids array<int>, n_pieces long, restored boolean"])
    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)
