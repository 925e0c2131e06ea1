"""SentencePiece encoding and decoding of whole texts, many words at a time.

Words of equal length advance together, one character a step.  At each
position the hashes of all substrings that end there are looked up among the
sorted hashes of the pieces, and the best piece that may follow what stands
before it is kept with its length, as in Viterbi's algorithm.

The models read here are byte-pair models, whose result is not the path of
the highest total score.  What they would produce is nevertheless decided
between neighbours: a path is theirs exactly if each two adjacent pieces stay
apart when merged on their own.  That test takes the place of added scores.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.llm.token_counts import merge_pairs
from eventide.session import ship_package

SPACE = "▁"

#: Letters, and all other characters, among which raised digits count.
LETTER, OTHER = r"[^\W\d_²³¹]", r"[\W\d_²³¹]"

BASE = np.uint64(0x100000001B3)

#: A task remembers the encodings of words of so many characters in all; a word counts 50 more.
REMEMBERED_CHARS = 8_000_000

#: New words are gathered from about so many characters before they are encoded.
LEARNED_CHARS = 1_500_000

#: Words of eight letters that advance together, at most; fewer if they are longer.
TOGETHER = 50_000


class Pieces(dict):
    """Encodings (int32 bytes) of words under a byte-pair model."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = lib.normalize
        ids = range(lib.vocab_size())
        self.byte_ids = {int(lib.id_to_piece(i)[3:5], 16): i for i in ids if lib.is_byte(i)}
        normal = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.ids = {lib.id_to_piece(i): i for i in normal}
        scores = {lib.id_to_piece(i): -lib.get_score(i) for i in normal}
        if not all(float(s).is_integer() for s in scores.values()):
            raise ValueError("not a byte-pair model: its scores are no ranks")
        self.held = 0
        self.rank = lambda left, right: scores.get(left + right)
        self.words = re.compile(self._words()).findall
        self._table(scores)

    def _words(self) -> str:
        """A pattern of the smallest parts of a text that no piece crosses, of those tried."""
        inner = [p.lstrip(SPACE) for p in self.ids]
        if any(SPACE in p for p in inner):
            return "(?s).+"
        if any(re.search(f"{LETTER}{OTHER}|{OTHER}{LETTER}", p) for p in inner):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return f"{SPACE}*{LETTER}+|{SPACE}*(?:(?!{SPACE}){OTHER})+|{SPACE}+"

    def _table(self, scores: dict[str, float]) -> None:
        """Pieces that merging can make, by hash, each with its order of making and the halves it is made of."""
        texts = sorted(scores, key=lambda p: (len(p) > 1, scores[p]))
        number = {p: n for n, p in enumerate(texts)}
        self.longest = max(map(len, texts))
        n = len(texts)
        self.made, self.left, self.right = np.full(n, -1), np.arange(n), np.arange(n)
        whole = np.ones(n, bool)
        for p, at in number.items():
            if len(p) == 1:
                continue
            symbols: list[str | None] = list(p)
            merge_pairs(symbols, lambda a, b, p=p: None if a + b == p else scores.get(a + b))
            last = [s for s in symbols if s]
            whole[at] = len(last) == 2  # else other merges come first and the piece never appears
            if whole[at]:
                self.made[at], self.left[at], self.right[at] = at, number[last[0]], number[last[1]]
        self.size = np.array([len(p) for p in texts])
        self.power = np.array([pow(int(BASE), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        hashes = np.zeros(n, np.uint64)
        for at, p in enumerate(texts):
            h = 0
            for c in p:
                h = (h * int(BASE) + ord(c) + 1) % (1 << 64)
            hashes[at] = h
        order = np.argsort(hashes)
        self.hash, self.hashes, self.at, self.whole = hashes, hashes[order], order, whole
        self.id_of = np.array([self.ids[p] for p in texts], np.int32)
        self.maybe = np.zeros(1 << 20, bool)  # leading bits that occur among the hashes, to pass over most others
        self.maybe[hashes >> np.uint64(44)] = True
        self.pairs, self.answers = np.full(1 << 21, -1), np.zeros(1 << 21, bool)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that belong to a piece, and the numbers of these pieces."""
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        wanted = hashes[some]
        place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        same = self.hashes[place] == wanted
        return some[same], self.at[place[same]]

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a and b side by side; frequent pairs are remembered."""
        pair = (a + 1) * len(self.hash) + b
        slot = pair * 0x9E3779B1 >> 11 & len(self.pairs) - 1
        apart = self.answers[slot]
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            _, first, same = np.unique(pair[new], return_index=True, return_inverse=True)
            apart[new] = self._undo(a[new[first]], b[new[first]])[same]
            self.pairs[slot[new]] = pair[new]
            self.answers[slot[new]] = apart[new]
        return apart

    def _undo(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The answer for pairs not seen before.

        The merges are undone, latest first.  While two symbols touch at the
        boundary, they would have merged if their joint piece came before the
        merge that changed one of them; at equal rank the leftmost is first.
        """
        apart = np.ones(len(a), bool)
        known = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[known], b[known]
        until = np.full(len(a), np.iinfo(np.int64).max)
        while len(known):
            joint = np.full(len(a), -1)
            rows, found = self._find(self.hash[a] * self.power[self.size[b]] + self.hash[b])
            joint[rows] = found
            merges = (joint >= 0) & (self.size[a] + self.size[b] <= self.longest) & (2 * joint < until)
            apart[known[merges]] = False
            made_a, made_b = self.made[a], self.made[b]
            go = ~merges & ((made_a >= 0) | (made_b >= 0))
            known, a, b, made_a, made_b = known[go], a[go], b[go], made_a[go], made_b[go]
            undo_a = made_a > made_b
            until = np.where(undo_a, 2 * made_a, 2 * made_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def _encode_equal(self, words: list[str], length: int) -> None:
        """Encode words of one length and remember them."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length).T.astype(np.uint64)
        prefix = np.zeros((length + 1, len(words)), np.uint64)
        for i in range(length):
            prefix[i + 1] = prefix[i] * BASE + code[i] + np.uint64(1)
        n = len(words)
        cells, found, sizes = [], [], []  # where a piece may end (position, word), which, and its length
        for size in range(1, min(length, self.longest) + 1):
            places, numbers = self._find((prefix[size:] - prefix[:-size] * self.power[size]).ravel())
            whole = self.whole[numbers]
            cells.append(places[whole] + size * n)
            found.append(numbers[whole])
            sizes.append(np.full(len(cells[-1]), size))
        cell, number, size = map(np.concatenate, (cells, found, sizes))
        order = np.argsort(cell, kind="stable")
        cell, number, size = cell[order], number[order], size[order]
        bounds = np.searchsorted(cell, np.arange(1, length + 2) * n).tolist()
        piece, back = np.full((length + 1) * n, -1), np.ones((length + 1) * n, np.int64)
        for begin, end in zip(bounds, bounds[1:]):
            here = slice(begin, end)
            fits = self.stay_apart(piece[cell[here] - size[here] * n], number[here])
            best = cell[here][fits]
            piece[best], back[best] = number[here][fits], size[here][fits]
        piece, back = piece.reshape(-1, n), back.reshape(-1, n)
        at = np.full(len(words), length)
        steps = []
        rows = np.arange(len(words))
        while len(rows):
            steps.append((rows, at[rows].copy()))
            at[rows] -= back[at[rows], rows]
            rows = rows[at[rows] > 0]
        row = np.concatenate([r for r, _ in steps[::-1]])
        end = np.concatenate([e for _, e in steps[::-1]])
        order = np.argsort(row, kind="stable")
        row, end = row[order], end[order]
        found = piece[end, row]
        data = np.where(found >= 0, self.id_of[found], -1).astype(np.int32).tobytes()
        ends = np.cumsum(np.bincount(row, minlength=len(words))) * 4
        begin = 0
        for word, stop in zip(words, ends.tolist()):
            self[word] = data[begin:stop]
            begin = stop
        for r in np.unique(row[found < 0]).tolist():  # characters without a piece become their bytes
            here = row == r
            self[words[r]] = np.array([x for e, f in zip(end[here].tolist(), found[here].tolist()) for x in (
                [self.id_of[f]] if f >= 0 else [self.byte_ids[b] for b in words[r][e - 1].encode()])], np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode all words that are not remembered yet."""
        by_length: dict[int, list[str]] = {}
        for w in words:
            if w.startswith(SPACE * 2):  # pieces of spaces have equal ranks, which only merging itself can settle
                symbols: list[str | None] = list(w)
                merge_pairs(symbols, self.rank)
                self[w] = np.array([x for s in symbols if s for x in (
                    [self.ids[s]] if s in self.ids else [self.byte_ids[b] for b in s.encode()])], np.int32).tobytes()
            else:
                by_length.setdefault(len(w), []).append(w)
        for length, group in by_length.items():
            step = max(1, TOGETHER * 8 // (length + 8))
            for i in range(0, len(group), step):
                self._encode_equal(group[i:i + step], length)

    def encode(self, texts: pa.Array) -> list[np.ndarray | None]:
        """Ids of each text; null stays null."""
        out, some, size = [], [], 0
        for text in texts:
            some.append(text.as_py())
            size += len(some[-1] or "")
            if size >= LEARNED_CHARS:
                out += self._encode_some(some)
                some, size = [], 0
        return out + self._encode_some(some)

    def _encode_some(self, texts: list[str | None]) -> list[np.ndarray | None]:
        split = [None if t is None else self.words(self.normalize(t)) for t in texts]
        words = set().union(*filter(None, split))
        new = words - self.keys()
        size = sum(map(len, new)) + 50 * len(new)
        if self.held and self.held + size > REMEMBERED_CHARS:
            self.clear()
            new, self.held = words, 0
            size = sum(map(len, new)) + 50 * len(new)
        self.held += size
        self.learn(new)
        return [None if s is None else np.frombuffer(b"".join(map(self.__getitem__, s)), np.int32) for s in split]


@functools.lru_cache(1)
def load_pieces(model: bytes) -> Pieces:
    """The tables of a model, kept for the next task of the same worker."""
    return Pieces(model)


@functools.lru_cache(1)
def load_bytes(model: bytes) -> list[bytes]:
    """The bytes that each id stands for, which is all that decoding needs."""
    lib = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [bytes([int(lib.id_to_piece(i)[3:5], 16)]) if lib.is_byte(i) else
            b"" if lib.is_control(i) else lib.id_to_piece(i).replace(SPACE, " ").encode() for i in range(lib.vocab_size())]


def _id_array(ids: list[np.ndarray | None]) -> pa.ListArray:
    ends = np.cumsum([0, *(0 if i is None else len(i) for i in ids)]).astype(np.int32)
    flat = np.concatenate([i for i in ids if i is not None] or [np.zeros(0, np.int32)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=pa.array([i is None for i in ids], pa.bool_()))


def _text_of(ids: np.ndarray, bytes_of: list[bytes]) -> str:
    return b"".join(map(bytes_of.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def encode(spark: SparkSession, text: Column, model: bytes) -> Column:
    """Piece ids of whole texts, as the model's library gives them, without begin or end.

    ``model`` is the content of a byte-pair ``.model`` file; other kinds are
    refused.  Null texts give null, empty texts an empty array.  Texts may be
    of any length that fits in a task, and repeated rows give equal ids.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(shared.value)
        for texts in batches:
            yield _id_array(pieces.encode(texts))

    return encoded(text)


def encode_and_verify(spark: SparkSession, text: Column, model: bytes) -> Column:
    """A struct of ``piece_ids`` as ``encode`` gives them, and ``same``: whether decoding them gives the text.

    Both happen in one step, so that a task keeps one worker.  The model writes
    spaces as U+2581, so that character may come back as a space.  Null texts
    give null ids that count as the same.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("piece_ids array<int>, same boolean")
    def verified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, bytes_of = load_pieces(shared.value), load_bytes(shared.value)
        for texts in batches:
            ids = pieces.encode(texts)
            same = [i is None or _text_of(i, bytes_of) == t.as_py().replace(SPACE, " ") for i, t in zip(ids, texts)]
            yield pa.StructArray.from_arrays([_id_array(ids), pa.array(same, pa.bool_())], ["piece_ids", "same"])

    return verified(text)


def decode(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The texts of arrays of piece ids; null gives null."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = load_bytes(shared.value)
        for arrays in batches:
            yield pa.array([_text_of(x.values.to_numpy(zero_copy_only=False), bytes_of) if x.is_valid else None
                            for x in arrays], pa.string())

    return decoded(ids)
