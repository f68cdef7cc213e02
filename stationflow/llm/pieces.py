"""Encoding texts as sentence pieces, and decoding them, with a bounded look-back.

A best path over the pieces that end at each character is kept for the last few
characters only, as many as the longest piece has.  Once the paths of all of them
run through one boundary, the pieces before it are final and are given out.  So a
text of any length, with or without blanks, needs little memory.

The vocabulary merges pairs of pieces by rank.  A path is what such merging gives
exactly if each two neighbours on it stay apart when merged alone; paths are scored
by that test, which leaves one path to each character.
"""

from __future__ import annotations

import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
#: Most words, and pairs of pieces, that a worker remembers.
MAX_WORDS, MAX_PAIRS = 400_000, 500_000
#: Characters between two attempts to settle what came before.
STEP = 4096
#: Longest word that is remembered, and the texts encoded at once.
LONG, TEXTS_AT_ONCE = 64, 256
#: Blanks and what follows them, up to the next blank or line break: no piece reaches beyond.
UNIT = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")
#: Stands for what comes before a text, and for a character that no piece holds.
NONE = -1


class PieceCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = {i: model.id_to_piece(i) for i in ids
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                         or model.is_unused(i))}
        self._text = {NONE: "", **plain}
        self._rank = {p: -model.get_score(i) for i, p in plain.items()}
        self._byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if any(BLANK in p.lstrip(BLANK) or "\n" in p[1:] for p in self._rank) \
                or len(self._byte) != 256:
            raise ValueError("the vocabulary has pieces across blanks or lines, or lacks bytes")
        self._size = {NONE: 1, **{i: len(p) for i, p in plain.items()}}
        self._longest = max(self._size.values())
        self._pieces = ahocorasick.Automaton()
        for i, piece in plain.items():
            self._pieces.add_word(piece, (i, len(piece)))
        self._pieces.make_automaton()
        self._bytes = {i: p.replace(BLANK, " ").encode() for i, p in plain.items()} \
            | {i: bytes([b]) for b, i in self._byte.items()}
        self._apart: dict[int, bool] = {}
        self._units: dict[str, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        rank_of, pieces = self._rank.get, list(text)
        ranks = [rank_of(a + b, np.inf) for a, b in zip(pieces, pieces[1:])]
        while ranks and (best := min(ranks)) < np.inf:
            at = ranks.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(pieces[at - 1] + pieces[at], np.inf)
            if at < len(ranks):
                ranks[at] = rank_of(pieces[at] + pieces[at + 1], np.inf)
        return pieces

    def _stay_apart(self, pair: int, before: int, piece: int) -> bool:
        if len(self._apart) >= MAX_PAIRS:
            self._apart.clear()
        a, b = self._text[before], self._text[piece]
        known = self._apart[pair] = self._merge(a + b) == ([a, b] if a else [b])
        return known

    def split(self, unit: str) -> list[int]:
        """The ids of a text without inner blanks; an unknown character gives its bytes' ids."""
        done: list[int] = []
        settled = 0
        last = [NONE]  # the piece before each boundary from the settled one on
        known_apart = self._apart
        for at in range(0, len(unit), STEP):
            if at:
                to = self._shared_boundary(last)
                done += self._path(unit[settled:settled + to], last)
                del last[:to]
                settled += to
            to, shift = min(at + STEP, len(unit)), 1 - settled
            last += [NONE] * (to - at)
            for end, (piece, size) in self._pieces.iter(unit, max(settled, at - self._longest), to):
                end += shift
                if last[end] < 0 and size <= end:
                    before = last[end - size]
                    pair = (before << 32) + piece
                    apart = known_apart.get(pair)
                    if apart or apart is None and self._stay_apart(pair, before, piece):
                        last[end] = piece
        return done + self._path(unit[settled:], last)

    def _path(self, text: str, last: list[int]) -> list[int]:
        path: list[int] = []
        end = len(text)
        while end:
            piece = last[end]
            if piece == NONE:
                path += [self._byte[b] for b in reversed(text[end - 1].encode())]
            else:
                path.append(piece)
            end -= self._size[piece]
        return path[::-1]

    def _shared_boundary(self, last: list[int]) -> int:
        """The last boundary on the paths to all those that a further piece can start from."""
        tips = set(range(len(last) - self._longest, len(last)))
        while len(tips) > 1:
            furthest = max(tips)
            tips.remove(furthest)
            tips.add(furthest - self._size[last[furthest]])
        return tips.pop()

    def _learn(self, units: set[str]) -> None:
        """Encode new words in one go, with a zero character between them."""
        alone = {u for u in units if "\0" in u}
        for unit in alone:
            self._units[unit] = array("i", self.split(unit)).tobytes()
        rest = list(units - alone)
        ids = np.array(self.split("\0".join(rest)), dtype=np.int32)
        ends = np.append(np.flatnonzero(ids == self._byte[0]), len(ids)).tolist()
        data, at = ids.tobytes(), 0
        for unit, end in zip(rest, ends):
            self._units[unit] = data[4 * at:4 * end]
            at = end + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers; none for a null or empty text."""
        split = [UNIT.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        new = set().union(*split).difference(self._units)
        if len(self._units) + len(new) > MAX_WORDS:
            self._units.clear()
            new = set().union(*split)
        self._learn(new)
        ids = [b"".join(map(self._units.__getitem__, units)) for units in split]
        for unit in new:
            if len(unit) > LONG:
                del self._units[unit]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the blank that encoding puts first."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


_CODECS: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """The codec of a vocabulary file, kept between the tasks of one worker process."""
    if path not in _CODECS:
        _CODECS[path] = PieceCodec(path)
    return _CODECS[path]


def encode_pieces(text: Column, model_path: str) -> Column:
    """Piece ids of each text (array<int>); a null text gives an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids: list[bytes] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            ids += codec(model_path).encode(texts.slice(at, TEXTS_AT_ONCE).to_pylist())
        offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), dtype=np.int32))

    # Spark repeats a deterministic function for every further use of its result.
    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text of each array of piece ids; a null array gives an empty text.

    Blanks survive as they were; the character U+2581, which stands for a blank in
    the vocabulary, comes back as one.
    """

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        flat, out = arrays.flatten().to_numpy(), []
        at = 0
        for size in np.nan_to_num(arrays.value_lengths().to_numpy(zero_copy_only=False)).astype(int):
            out.append(codec(model_path).decode(flat[at:at + size].tolist()))
            at += size
        return pa.array(out, pa.string())

    return decode(ids)
