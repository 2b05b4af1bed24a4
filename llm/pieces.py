"""SentencePiece encoding of whole texts in rounds of merges over flat arrays.

The characters of many texts lie in one array. It is cut into words wherever
two neighbouring characters stand together in no piece of the vocabulary, as
no merge can cross such a place, and every different word is encoded once. A
round finds the best pair of neighbouring symbols in every word, the leftmost
of equally good ones, merges all of these at once and closes the gaps. It ends
when no two neighbours form a piece.

A word longer than the longest piece is dealt into blocks of that length, and
merges the best pair of a block when both neighbouring blocks have only worse
ones. What happens farther away can't reach such a pair before its turn, as
that would take a longer piece than there is. So the result is the one of
merging pair by pair, and very long words take few rounds.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import table
from llm.words import slices, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
#: Characters cut into words at once, and how many such slices share the pieces of their words.
SLICE_CHARS, SLICES_TOGETHER = 1 << 21, 32
#: Bytes of different words merged at once.
WORD_BYTES = 1 << 18

_NONE = np.int64(np.iinfo(np.int64).max)
_MERGED = -1
_PLACE_BITS = 32
_NEIGHBOURS = 1 << 22


class PieceModel:
    """Vocabulary and merges of a BPE model with byte fallback.

    Symbols are numbered: pieces by their ids, then the characters that only
    stand inside longer pieces, then one number for all other characters.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        of = self.processor
        size = of.get_piece_size()
        special = [of.is_control(i) or of.is_unknown(i) or of.is_byte(i) for i in range(size)]
        if not any(map(of.is_byte, range(size))) or any(map(of.is_unused, range(size))):
            raise ValueError("the model must have byte fallback and no unused pieces")
        pieces = {of.id_to_piece(i): i for i in range(size) if not special[i]}
        self.size = size
        self.longest = max(map(len, pieces))
        self.bytes = np.array([of.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        chars = {c for piece in pieces for c in piece}
        symbols = pieces | {c: size + i for i, c in enumerate(sorted(chars - pieces.keys()))}
        self.symbols = size + len(chars - pieces.keys()) + 1
        self.first = np.full(0x110000, self.symbols - 1, np.int32)
        for c in chars:
            self.first[ord(c)] = symbols[c]
        _, rank = np.unique([-of.get_score(i) for i in range(size)], return_inverse=True)
        pairs = sorted(
            (symbols[piece[:k]] * self.symbols + symbols[piece[k:]], rank[i], i)
            for piece, i in pieces.items()
            for k in range(1, len(piece))
            if piece[:k] in symbols and piece[k:] in symbols
        )
        self.pairs, self.ranks, self.made = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        # What each piece adds to a decoded text, then what it adds as the first piece.
        self.silent = np.array([of.is_control(i) for i in range(size)])
        texts = [self._text(i) for i in range(size)]
        self.texts = pa.array([*texts, *(t[of.id_to_piece(i).startswith("▁") :] for i, t in enumerate(texts))], pa.large_binary())
        self.together = np.zeros(_NEIGHBOURS, bool)
        for piece in pieces:
            points = np.array([ord(c) for c in piece], np.uint32)
            self.together[self._place(points[:-1], points[1:])] = True

    def _text(self, i: int) -> bytes:
        """What a piece stands for in a decoded text."""
        if self.processor.is_control(i):
            return b""
        if self.processor.is_unknown(i):
            return " \u2047 ".encode()
        piece = self.processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("\u2581", " ").encode()

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * np.uint32(40_503) + b) & np.uint32(_NEIGHBOURS - 1)

    def may_join(self, points: np.ndarray) -> np.ndarray:
        """Whether each character may stand in one piece with the next; seldom true when it can't."""
        return self.together[self._place(points[:-1], points[1:])]

    def merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece made of each pair of symbols; the rank is _NONE where they make none."""
        key = left.astype(np.int64) * self.symbols + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], _NONE), self.made[at]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def merged_symbols(points: np.ndarray, starts: np.ndarray, model: PieceModel) -> np.ndarray:
    """The symbol that begins at each character once all merges are done, _MERGED where none does.

    starts holds where each word starts, in order, from 0.
    """
    out = model.first[points]
    symbol, place = out.copy(), np.arange(len(points))
    word = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(points)))
    rank = np.full(len(points), _NONE)
    made = np.zeros(len(points), np.int64)
    check = np.arange(len(points) - 1)
    while len(symbol):
        # Only pairs next to the last merges are new.
        check = check[word[check] == word[check + 1]]
        rank[check], made[check] = model.merges(symbol[check], symbol[check + 1])
        # The best pair of every block, of equal ones the first.
        index = np.arange(len(symbol))
        change = np.flatnonzero(np.diff(word, prepend=-1))
        within = index - np.repeat(change, np.diff(change, append=len(symbol)))
        blocks = np.flatnonzero(within % model.longest == 0)
        key = np.where(rank == _NONE, _NONE, (rank << _PLACE_BITS) + index)
        best = np.minimum.reduceat(key, blocks)
        same = word[blocks[1:]] == word[blocks[:-1]]
        ready = best != _NONE
        ready[1:] &= ~same | (best[1:] < best[:-1])
        ready[:-1] &= ~same | (best[:-1] < best[1:])
        left = best[ready] & ((1 << _PLACE_BITS) - 1)
        out[place[left]] = symbol[left] = made[left]
        out[place[left + 1]] = _MERGED
        # Words without a pair are done; the rest closes its gaps.
        open_word = np.zeros(len(starts), bool)
        open_word[word[left]] = True
        keep = open_word[word]
        keep[left + 1] = False
        moved = np.cumsum(keep) - 1
        left = moved[left]
        symbol, place, word, rank, made = symbol[keep], place[keep], word[keep], rank[keep], made[keep]
        rank[left] = _NONE
        before = left[left > 0] - 1
        rank[before[word[before] == word[before + 1]]] = _NONE
        check = np.concatenate([before, left[left < len(symbol) - 1]])
    return out


def word_pieces(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after another, and the len+1 bounds of each word's; characters without a piece become bytes."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *map(len, words)])
    symbols = merged_symbols(points, starts[:-1], model)
    at = np.flatnonzero(symbols != _MERGED)
    ids = symbols[at]
    bounds = np.searchsorted(at, starts)
    bare = np.flatnonzero(ids >= model.size)
    if len(bare):
        encoded = [chr(p).encode() for p in points[at[bare]]]
        sizes = np.ones(len(ids), np.int64)
        sizes[bare] = [len(e) for e in encoded]
        first = np.cumsum(sizes) - sizes
        bounds = np.append(first, sizes.sum())[bounds]
        ids = np.repeat(ids, sizes)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes[bare]) - sizes[bare], sizes[bare])
        ids[np.repeat(first[bare], sizes[bare]) + inside] = model.bytes[data]
    return ids.astype(np.int32), bounds


def _words(texts: list[str], model: PieceModel) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of normalised texts, none of them empty, one after another, and the len+1 bounds of each text's."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    cut = np.ones(len(points) + 1, bool)
    cut[1:-1] = ~model.may_join(points)
    cut[bounds] = True
    places = np.flatnonzero(cut)
    # Words as an Arrow column, to find the different ones.
    width = 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)
    offsets = np.append(0, np.cumsum(width))[places].astype(np.int32)
    column = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(offsets), pa.py_buffer(joined.encode()))
    return column.dictionary_encode(), np.searchsorted(places, bounds)


def _different_pieces(words: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after another, and the len+1 bounds of each word's, found for some words at a time."""
    ids, sizes = [], [np.zeros(1, np.int64)]
    for a, b in slices(text_bytes(words)[1], WORD_BYTES):
        some, bounds = word_pieces(words.slice(a, b - a).to_pylist(), model)
        ids.append(some)
        sizes.append(np.diff(bounds))
    return np.concatenate(ids), np.cumsum(np.concatenate(sizes))


def _encoded_words(columns: list[pa.DictionaryArray], model: PieceModel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each column of words, their piece ids one after another, and the len+1 bounds of each word's.

    A word that stands in several columns is encoded once.
    """
    together = pa.chunked_array(columns).unify_dictionaries().chunks
    ids, ends = _different_pieces(together[0].dictionary, model)
    for column in together:
        word = column.indices.to_numpy()
        sizes = np.diff(ends)[word]
        last = np.cumsum(sizes)
        yield ids[np.repeat(ends[word] - (last - sizes), sizes) + np.arange(last[-1])], np.append(0, last)


def _parts(text: str, model: PieceModel, size: int) -> Iterator[str]:
    """A normalised text in parts of about size characters that no merge can cross."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text):
            points = np.frombuffer(text[end - 1 : end + size].encode("utf-32-le"), np.uint32)
            free = np.flatnonzero(~model.may_join(points))
            if len(free):
                end += int(free[0])
                break
            end += size
        yield text[start:end]
        start = end
    if start < len(text):
        yield text[start:]


def encoded_texts(texts: list[str | None], model: PieceModel, size: int = SLICE_CHARS) -> pa.ListArray:
    """Piece ids of each text, between the ids for its begin and end."""
    counts = np.zeros(len(texts), np.int64)
    flat: list[np.ndarray] = []
    waiting: list[tuple[int, str]] = []
    cut: list[tuple[pa.DictionaryArray, np.ndarray, list[int]]] = []

    def find_words() -> None:
        cut.append((*_words([part for _, part in waiting], model), [i for i, _ in waiting]))
        waiting.clear()

    def encode() -> None:
        for (ids, ends), (_, bounds, rows) in zip(_encoded_words([c[0] for c in cut], model), cut, strict=True):
            flat.append(ids)
            np.add.at(counts, rows, np.diff(ends[bounds]))
        cut.clear()

    held = 0
    for i, text in enumerate(texts):
        for part in _parts(model.processor.normalize(text) if text else "", model, size):
            waiting.append((i, part))
            held += len(part)
            if held >= size:
                find_words()
                held = 0
            if len(cut) == SLICES_TOGETHER:
                encode()
    if waiting:
        find_words()
    if cut:
        encode()
    offsets = np.append(0, np.cumsum(counts + 2))
    out = np.empty(offsets[-1], np.int32)
    inner = np.ones(len(out), bool)
    inner[offsets[:-1]] = inner[offsets[1:] - 1] = False
    out[offsets[:-1]], out[offsets[1:] - 1] = model.processor.bos_id(), model.processor.eos_id()
    out[inner] = np.concatenate(flat) if flat else []
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(out))


def shared_model(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The model file's contents (about 1 MB), read here and sent to the executors.

    path defaults to the 32,000-piece file in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `ids`, the piece ids of each row's whole text with begin and end.

    A null text counts as empty and has just these two. Ids may be null or
    repeated; every row gives one row, and an empty table gives none. Other
    columns are ignored. The model must be a BPE model with byte fallback and
    without pieces that its user defined.
    """

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        return encoded_texts(text.to_pylist(), piece_model(model.value))

    return docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col).cast("string")).alias("ids"))


def decoded_texts(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    """The text of each row of piece ids: the texts of all pieces end to end, without the space put in front of the first."""
    bounds = ids.offsets.to_numpy()
    values = ids.values.to_numpy()[bounds[0] : bounds[-1]].copy()
    bounds = bounds - bounds[0]
    shown = np.flatnonzero(~model.silent[values])
    first = np.append(shown, len(values))[np.searchsorted(shown, bounds[:-1])]
    values[first[first < bounds[1:]]] += model.size
    # Their bytes lie end to end in the column taken, so a row's text is one slice of it.
    taken = model.texts.take(pa.array(values))
    ends = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]
    data = taken.buffers()[2] or pa.py_buffer(b"")
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[bounds].tobytes()), data])


def decoded_pieces(ids: Column, model: Broadcast) -> Column:
    """The text of piece ids; of none for a null. Bytes that are no character become U+FFFD, each one its own."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        known = piece_model(model.value)
        try:
            return decoded_texts(ids, known).cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # some ids stop inside a character
            return pa.array([known.processor.decode(row or []) for row in ids.to_pylist()], pa.string())

    return decode(ids)


def _ids_digest(ids: Column) -> Column:
    """SHA-256 of the ids as little-endian 32-bit integers."""

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<u4")
        bounds = ids.offsets.to_pylist()
        return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)])

    return digest(ids)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece counts of all documents, with digests of their ids and of the texts these decode to."""
    model = shared_model(spark)
    return encode_pieces(table(spark, folder, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(decoded_pieces(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"),
    )
