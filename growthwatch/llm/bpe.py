"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text there is exactly one token that can end
its encoding: the one that forms a valid pair with the last token of the
prefix before it. Storing that last token per prefix gives the encoding of the
whole piece by walking back, and makes appends and edits exact without a new
start.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from growthwatch.llm.hashing import blocks

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Entries that a worker's memo of words or pairs may reach before it is cut back.
MEMO_ENTRIES = 250_000
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 2_000_000
# Beginnings of pieces that are compared to share work.
PREFIX_BYTES = 32
# A rank after all others, of pairs that do not merge.
NEVER = 1 << 40


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the text of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class PrefixEncoder:
    """Encodes pieces of bytes with a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.endings = {token[start:] for token in ranks for start in range(len(token))}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.grown: dict[bytes, tuple[list, list] | None] = {}

    def growth(self, token: bytes) -> tuple[list, list] | None:
        """How BPE builds a token: the parts at its left edge and at its right edge, each with its rank, from one byte up.

        None if BPE splits the token otherwise, so that it never appears.
        """
        if token not in self.grown:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                if rank == NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 1:
                self.grown[token] = ([(-1, token)], [(-1, token)])
            elif len(parts) == 2:
                whole = (self.ranks[token], token)
                self.grown[token] = (self.growth(parts[0])[0] + [whole], self.growth(parts[1])[1] + [whole])
            else:
                self.grown[token] = None
        return self.grown[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand right after ``before``: no merge across their border comes before those that build them."""
        if len(self.pairs) >= MEMO_ENTRIES:
            self.pairs.clear()
        right, left = self.growth(self.tokens[token]), self.growth(self.tokens[before])
        valid = self.pairs[before, token] = right is not None and not self.crossed(left[1], right[0])
        return valid

    def crossed(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            across = self.ranks.get(left[i][1] + right[j][1], NEVER)
            next_left = left[i + 1][0] if i + 1 < len(left) else NEVER
            next_right = right[j + 1][0] if j + 1 < len(right) else NEVER
            # Of equal merges, the leftmost comes first.
            if across < next_left and across <= next_right and across < NEVER:
                return True
            if next_left == next_right == NEVER:
                return False
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Append to ``last``, which holds the last token of each prefix so far, those of the longer prefixes.

        An append passes the old list with the longer piece. After an edit,
        pass the entries of the prefixes before the edit.
        """
        ranks, endings, pairs = self.ranks, self.endings, self.pairs
        for end in range(len(last) + 1, len(piece) + 1):
            start = end - 1
            while start and piece[start - 1 : end] in endings:
                start -= 1
            for at in range(start, end):
                token = ranks.get(piece[at:end])
                if token is None:
                    continue
                valid = pairs.get((last[at - 1], token)) if at else self.growth(piece[:end])
                if valid is None and at:
                    valid = self.follows(last[at - 1], token)
                if valid:
                    last.append(token)
                    break
        return last

    def read(self, last: list[int]) -> list[int]:
        """The encoding that a list of last tokens stands for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]


def shared_prefixes(pieces: list[bytes]) -> list[int]:
    """How many bytes each piece has in common with the one before it, as far as PREFIX_BYTES."""
    if not pieces:
        return []
    starts = np.array(pieces, f"S{PREFIX_BYTES}").view(np.uint8).reshape(len(pieces), -1)
    sizes = np.minimum([len(piece) for piece in pieces], PREFIX_BYTES)
    differs = np.ones((len(pieces), PREFIX_BYTES + 1), bool)
    differs[1:, :-1] = starts[1:] != starts[:-1]
    return np.minimum(differs.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1))).tolist()


class TextEncoder:
    """Encodes whole texts to packed int32 ids, and keeps the ids of words for the texts that follow."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoder = PrefixEncoder(ranks)
        self.split = regex.compile(PATTERN).findall
        self.blank_run = regex.compile(r"\s ").search
        self.words: dict[str, bytes] = {}

    def pieces(self, texts: Iterable[str]) -> dict[str, bytes]:
        """The ids of each text, through the sorted matches of the split pattern.

        A match takes over the last tokens of the prefix that it shares with
        the one before it.
        """
        split = {text: [piece.encode() for piece in self.split(text)] for text in texts}
        ids, last = {}, []
        pieces = sorted({piece for found in split.values() for piece in found})
        for piece, shared in zip(pieces, shared_prefixes(pieces), strict=True):
            del last[shared:]
            ids[piece] = array("i", self.encoder.read(self.encoder.extend(piece, last))).tobytes()
        return {text: b"".join([ids[piece] for piece in found]) for text, found in split.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        # The pattern never matches across a blank that follows other text, so
        # a text splits there exactly. Only blanks after other white space need
        # a look at what stands around them.
        whole = {text for text in texts if self.blank_run(text)}
        split = [[text] if text in whole else text.split(" ") for text in texts]
        firsts = self.pieces({found[0] for found in split})
        used = set().union(*[found[1:] for found in split])
        if len(self.words) > MEMO_ENTRIES:
            self.words = {word: self.words[word] for word in used & self.words.keys()}
        new = used - self.words.keys()
        self.words.update((word[1:], ids) for word, ids in self.pieces([" " + word for word in new]).items())
        known = self.words
        return [firsts[found[0]] + b"".join([known[word] for word in found[1:]]) for found in split]


def encode(rows: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the BPE ids of each whole text.

    ``ranks`` is the content of a rank file, a vocabulary of fixed size. A null
    text has no ids, like an empty one. An existing column of that name is
    replaced.
    """
    lines = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew for each task, so that idle workers hold none.
        encoder = TextEncoder(read_ranks(lines.value))
        for batch in batches:
            for part in by_size(batch, text, GROUP_CHARS):
                packed = encoder.encode([value or "" for value in part.column(text).to_pylist()])
                yield with_column(part, ids, int_lists(packed))

    kept = rows.drop(ids)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decode(rows: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded`` (binary) with the bytes that the ids stand for; null ids give no bytes.

    An id outside the vocabulary or a null among the ids is an error.
    """
    lines = rows.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(lines.value).items()}
        for batch in batches:
            lists = batch.column(ids)
            texts = [b"".join([tokens[i] for i in lists[row].values.to_numpy()]) if lists[row].is_valid else b"" for row in range(len(lists))]
            yield with_column(batch, decoded, pa.array(texts, pa.binary()))

    kept = rows.drop(decoded)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(decoded, BinaryType())]))


def by_size(batch: pa.RecordBatch, text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach ``limit`` bytes together."""
    for block in blocks(batch.column(text), limit):
        yield batch.slice(block.first, block.count)


def int_lists(packed: list[bytes]) -> pa.Array:
    """A list array from int32 values packed into bytes."""
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(part) // 4 for part in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])
