"""Encoding texts with a SentencePiece vocabulary by matching all pieces in a suffix array."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vectag.llm.common import map_arrow, slices

SPACE = "▁"  # stands for a space in pieces
MODEL_FILE = "piece_bpe_32k.model"

# Characters are numbered in so many bits, so that four of them make one 64-bit sort key.
CHARACTER_BITS = 15
SEPARATOR, OTHER = 0, 1

# Whether two pieces can be neighbours is remembered for about this many pairs.
PAIR_SLOTS = 1 << 20

# Encoded words are remembered until a process knows so many characters of them.
REMEMBERED = 3_000_000


@lru_cache(maxsize=1)
def _of_process(pieces: tuple[str, ...], scores: tuple[float, ...], byte_ids: tuple[int, ...]) -> Pieces:
    """One object per vocabulary and worker process, so that tasks build on what earlier ones have learned."""
    return Pieces(pieces, scores, byte_ids)


class Pieces:
    """A byte-pair vocabulary with byte fallback: encodes and decodes lists of texts."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]):
        """``byte_ids`` names the pieces for single bytes; ids without text have an empty piece."""
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        self._prepare()

    def __reduce__(self):
        return _of_process, (tuple(self.pieces), tuple(self.scores), tuple(self.byte_ids))

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file of type BPE with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        return cls(["" if special[i] else model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def _prepare(self) -> None:
        self.order = {piece: -score for piece, score in zip(self.pieces, self.scores) if piece}
        characters = sorted(set("".join(self.pieces)))
        if len(characters) + 2 >= 1 << CHARACTER_BITS:
            raise ValueError("the vocabulary has too many different characters")
        self.codes = np.full(0x110000, OTHER, np.int64)
        self.codes[[ord(c) for c in characters]] = np.arange(len(characters)) + 2
        self.known = np.array([i for i, piece in enumerate(self.pieces) if piece], np.int32)
        self.lengths = np.array([len(piece) for piece in self.pieces] + [1], np.int32)  # the last is OTHER's
        self.depth = -(-int(self.lengths.max()) // 4)  # keys that cover the longest piece
        low = np.zeros((len(self.known), self.depth * 4), np.int64)
        for row, i in enumerate(self.known):
            low[row, : self.lengths[i]] = self.codes[[ord(c) for c in self.pieces[i]]]
        high = np.where(np.arange(low.shape[1]) < self.lengths[self.known][:, None], low, (1 << CHARACTER_BITS) - 1)
        self.ranges = [self._packed(bound)[:, ::4].T for bound in (low, high)]
        self.pair_keys = np.full(PAIR_SLOTS, -1, np.int64)
        self.pair_apart = np.zeros(PAIR_SLOTS, bool)
        self._forget()
        as_text = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            as_text[i] = bytes([byte])
        self.as_text = as_text

    def _forget(self) -> None:
        """Start with no encoded word: the place of each, its pieces' ids and where these end."""
        self.place, self.characters = {}, 0
        self.word_ids, self.word_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _places(self, units: list[str]) -> np.ndarray:
        """Where the encoding of every unit is remembered; new ones are encoded together."""
        distinct = dict.fromkeys(units)
        new = [unit for unit in distinct if unit not in self.place]
        if self.characters + sum(map(len, new)) > REMEMBERED:
            self._forget()
            new = list(distinct)
        ids, n = self._encode_units(new)
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.characters += sum(map(len, new))
        self.word_ends = np.append(self.word_ends, self.word_ends[-1] + np.cumsum(n))
        self.word_ids = np.append(self.word_ids, ids)
        return np.fromiter(map(self.place.__getitem__, units), np.int64, len(units))

    @staticmethod
    def _packed(codes: np.ndarray) -> np.ndarray:
        """Sort keys of the four characters from each place on; zeros follow the last."""
        padded = np.concatenate([codes, np.zeros((*codes.shape[:-1], 3), np.int64)], axis=-1)
        n = codes.shape[-1]
        return sum(padded[..., k : k + n] << CHARACTER_BITS * (3 - k) for k in range(4))

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces, best pair first, gives the two back."""
        parts = [*self.pieces[left], *self.pieces[right]]
        while len(parts) > 2:
            ranks = [self.order.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] == np.inf:
                return False
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts == [self.pieces[left], self.pieces[right]] and parts[0] + parts[1] not in self.order

    def _neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_apart`` for arrays of pieces; anything may follow a start or an unknown character."""
        n = len(self.pieces)
        free = (left >= n) | (right >= n)
        key = left.astype(np.int64) * n + right
        slot = (key * 0x9E3779B1 >> 12) % PAIR_SLOTS
        missing = np.flatnonzero((self.pair_keys[slot] != key) & ~free)
        result = self.pair_apart[slot] | free
        if len(missing):
            keys, back = np.unique(key[missing], return_inverse=True)
            apart = np.array([self._apart(*divmod(k, n)) for k in keys.tolist()])
            result[missing] = apart[back]
            slots = (keys * 0x9E3779B1 >> 12) % PAIR_SLOTS
            slots, first = np.unique(slots, return_index=True)
            self.pair_keys[slots], self.pair_apart[slots] = keys[first], apart[first]
        return result

    def _matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of every piece, from a suffix array of the text.

        Suffixes are sorted as deep as the longest piece: by four characters, then by eight and so
        on, each time by the ranks of both halves. All pieces look for their first and last suffix
        at once, by binary search.
        """
        n = len(codes)
        packed = np.concatenate([self._packed(codes), np.zeros(4 * self.depth, np.int64)])
        keys = [packed[4 * d : 4 * d + n] for d in range(self.depth)]
        suffixes, sorted_to, key = np.argsort(keys[0]), 4, keys[0]
        while sorted_to < 4 * self.depth:
            rank = np.empty(n, np.int64)
            rank[suffixes] = np.cumsum(np.diff(key[suffixes], prepend=-1) != 0)
            key = rank << 32
            key[:-sorted_to] |= rank[sorted_to:]
            suffixes, sorted_to = np.argsort(key), 2 * sorted_to
        bounds = []
        for bound, after_equal in zip(self.ranges, (False, True)):
            low, high = np.zeros(bound.shape[1], np.int64), np.full(bound.shape[1], n)
            while (open_ := low < high).any():
                middle = (low + high) // 2
                at = suffixes[np.minimum(middle, n - 1)]
                less, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
                for key, wanted in zip(keys, bound):
                    less |= equal & (key[at] < wanted)
                    equal &= key[at] == wanted
                less |= equal & after_equal
                low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
            bounds.append(low)
        counts = bounds[1] - bounds[0]
        at = np.arange(counts.sum(), dtype=np.int32)
        at += np.repeat((bounds[0] - np.cumsum(counts) + counts).astype(np.int32), counts)
        return suffixes.astype(np.int32)[at], np.repeat(self.known, counts)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units in order, and how many each has.

        Every match is an edge from its first character to the next after its last. Of the edges
        that end at a place, the one that can follow the last piece before it belongs to the
        encoding; it is unique, so relaxing the edges by the place where they end finds it.
        """
        if not units:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        text = "\0".join(units) + "\0"
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        starts = np.cumsum(sizes + 1) - sizes - 1
        codes = self.codes[points]
        codes[starts + sizes] = SEPARATOR
        n = len(self.pieces)
        place, piece = self._matches(codes)
        others = np.flatnonzero(codes == OTHER).astype(np.int32)
        place = np.concatenate([place, others])
        piece = np.concatenate([piece, np.full(len(others), n, np.int32)])
        unit = np.repeat(np.arange(len(units), dtype=np.int32), sizes + 1)
        end = place + self.lengths[piece]
        depth = end - starts.astype(np.int32)[unit[place]]
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        place, piece, end = place[order], piece[order], end[order]
        last = np.full(len(codes) + 1, n + 1, np.int32)  # n + 1 marks a start
        cuts = np.cumsum(np.bincount(depth))
        for a, b in zip(cuts, cuts[1:]):
            fits = a + np.flatnonzero(self._neighbours(last[place[a:b]], piece[a:b]))
            last[end[fits]] = piece[fits]
        # Walk back from the ends of all units together.
        at, going, steps = starts + sizes, np.flatnonzero(sizes), []
        while len(going):
            found = last[at[going]]
            at[going] -= self.lengths[found]
            steps.append((at[going], found))
            going = going[at[going] > starts[going]]
        place, piece = (np.concatenate(c) for c in zip(*steps)) if steps else (starts[:0], starts[:0])
        order = np.argsort(place)
        return self._with_bytes(place[order], piece[order], points, unit, len(units))

    def _with_bytes(self, place, piece, points, unit, n_units) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        other = piece == len(self.pieces)
        code = points[place].astype(np.int64)
        n = np.where(other, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
        from_end = np.repeat(np.cumsum(n), n) - 1 - np.arange(n.sum())
        code, n_bytes = np.repeat(code, n), np.repeat(n, n)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[n_bytes]
        byte = np.where(from_end == n_bytes - 1, lead | code >> 6 * from_end, 0x80 | code >> 6 * from_end & 0x3F)
        ids = np.where(np.repeat(other, n), np.array(self.byte_ids)[byte & 0xFF], np.repeat(piece, n))
        return ids.astype(np.int32), np.bincount(np.repeat(unit[place], n), minlength=n_units)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after the other, and the number of pieces of each.

        A space is put before each text that isn't empty. No piece has a space after another
        character, so what stands between two such places is encoded once and then remembered.
        """
        split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        units = [split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        which = self._places([u for row in units for u in row])
        first = self.word_ends[which]
        sizes = self.word_ends[which + 1] - first
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, units)])]
        return self.word_ids[np.repeat(first, sizes) + within], np.diff(before)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of piece ids as ``encode`` returns them, without the space put before each."""
        parts, ends = list(map(self.as_text.__getitem__, ids.tolist())), np.cumsum(sizes)
        texts = (b"".join(parts[end - n : end]) for end, n in zip(ends.tolist(), sizes.tolist()))
        return [text.decode("utf-8", "replace").removeprefix(" ") for text in texts]


def _encode(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        ids, sizes = pieces.encode([text or "" for text in batch.column("text").to_pylist()])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), lists, pa.array(sizes, pa.int64()), pa.array(pieces.decode(ids, sizes))],
            ["doc_id", "piece_ids", "n_pieces", "decoded"])


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode whole texts to piece ids and decode these again.

    ``model_file`` defaults to the vocabulary in the folder that TOKENIZER_DIR names; only the
    driver reads it. Returns one row per input row: doc_id, piece_ids, n_pieces and decoded, the text
    that the ids stand for. Null and empty texts have no pieces. Other columns are ignored, and an
    empty input gives an empty result.
    """
    pieces = Pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), partial(_encode, pieces=pieces),
                     f"doc_id {id_type}, piece_ids array<int>, n_pieces long, decoded string")
