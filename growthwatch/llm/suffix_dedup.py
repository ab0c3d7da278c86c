"""Removal of repeated passages with a suffix sort whose comparisons use hashes.

A passage of LENGTH bytes that occurs twice has the same *anchor* in both
places: the first of its GRAM-byte strings with the smallest hash. So only the
surroundings of anchors with an equal string need to be compared, a few for
every hundred bytes of text. Surroundings that are equal as a whole need no
sorting; where they differ, the suffixes inside them are sorted, and the common
extension of two suffixes is found by binary search on prefix hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from growthwatch.llm.groups import whole_groups
from growthwatch.llm.hashing import BLOCK_BYTES, U64, Block, PrefixHash, blocks, mix
from growthwatch.session import shared_dir

LENGTH = 100
GRAM = 32
LOW_BITS = U64(0xFFFFFFFF)
# Texts that are handled at once; equal surroundings in them are merged before they are shuffled.
MERGED_BYTES = 1 << 21

ANCHORS = "gram long, context long, doc long, part short, low int, high int, at short"
FIELDS = ["gram", "context", "doc", "part", "low", "high", "at"]


def smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about MERGED_BYTES of text."""
    for batch in batches:
        for block in blocks(batch.column("text"), MERGED_BYTES):
            yield batch.slice(block.first, block.count)


def anchors(block: Block) -> tuple[np.ndarray, ...]:
    """For each anchor of a block: its place, the first and last passage that has it, and hashes of its string and of those passages."""
    n = len(block.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),) * 2
    prefix = PrefixHash(block.data)
    grams = prefix.every(GRAM)
    # Hash and place in one number: the minimum is the first smallest one.
    low, reach = (grams & ~LOW_BITS) | np.arange(len(grams), dtype=U64), 1
    while reach * 2 <= LENGTH - GRAM + 1:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    rest = LENGTH - GRAM + 1 - reach
    anchor = (np.minimum(low[: len(low) - rest], low[rest:]) & LOW_BITS).astype(np.int64)
    # Passages that would reach into the next text do not count.
    crossing = (block.offsets[1:-1, None] - np.arange(1, LENGTH)).ravel()
    anchor[crossing[(crossing >= 0) & (crossing < len(anchor))]] = -1
    starts = np.flatnonzero(np.diff(anchor, prepend=-2))
    ends = np.append(starts[1:], len(anchor)) - 1
    starts, ends = starts[anchor[starts] >= 0], ends[anchor[starts] >= 0]
    at = anchor[starts]
    context = mix(prefix.span(starts, ends + LENGTH) + (at - starts).astype(U64))
    return at, starts, ends, grams[at], context


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors with their surroundings. Of equal ones in a batch only the first goes on; the others are removed text (null gram)."""
    for batch in smaller(batches):
        found = []
        # Hashes take many times the memory of their text, so they are made for less of it at once.
        for block in blocks(batch.column("text")):
            at, low, high, gram, context = anchors(block)
            text = np.searchsorted(block.offsets, low, "right") - 1
            start = block.offsets[text]
            found.append((text + block.first, low - start, high + LENGTH - start, at - low, gram, context))
        text, low, high, at, gram, context = (np.concatenate(column) for column in zip(*found, strict=True))
        docs, parts = batch.column("doc").to_numpy(), batch.column("part").to_numpy()
        order = np.lexsort((low, parts[text], docs[text], context, gram))
        text, low, high, at, gram, context = (column[order] for column in (text, low, high, at, gram, context))
        first = firsts(gram, context)
        same = (docs[text] == docs[text][first]) & (parts[text] == parts[text][first]) & (low == low[first])
        alone, again = first == np.arange(len(first)), ~same
        spans = merged(text[again], low[again], high[again])
        yield rows(gram[alone], context[alone], docs[text[alone]], parts[text[alone]], low[alone], high[alone], at[alone])
        yield rows(None, None, docs[spans[0]], parts[spans[0]], spans[1], spans[2], np.zeros(len(spans[0])))


def rows(gram, context, doc, part, low, high, at) -> pa.RecordBatch:
    nothing = pa.nulls(len(doc), pa.int64())
    hashes = [nothing if h is None else pa.array(h.view(np.int64)) for h in (gram, context)]
    numbers = [pa.array(values.astype(kind)) for values, kind in ((doc, np.int64), (part, np.int16), (low, np.int32), (high, np.int32), (at, np.int16))]
    return pa.RecordBatch.from_arrays([*hashes, *numbers], FIELDS)


def firsts(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the place of the first row with the key of each row."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def merged(text: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of the same text that touch or overlap."""
    if not len(text):
        return text, low, high
    order = np.lexsort((low, text))
    text, low, high = text[order], low[order], high[order]
    # Texts are moved apart, so that one running maximum serves all of them.
    shift = text.astype(np.int64) * (int(high.max()) + 2)
    reach = np.maximum.accumulate(high + shift)
    new = np.ones(len(text), bool)
    new[1:] = low[1:] + shift[1:] > reach[:-1]
    starts = np.flatnonzero(new)
    last = np.append(starts[1:], len(text)) - 1
    return text[starts], low[starts], reach[last] - shift[last]


def split_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn surroundings seen before into removed text, and pass on those that share an anchor but differ."""
    for table in whole_groups(batches, "gram"):
        known = table.filter(table.column("gram").is_valid()).combine_chunks()
        yield from table.filter(table.column("gram").is_null()).combine_chunks().to_batches()
        gram, context, doc, part, low, high, at = (known.column(name).to_numpy() for name in FIELDS)
        first, group = firsts(gram, context), firsts(gram)
        again = (doc != doc[first]) | (part != part[first]) | (low != low[first])
        if again.any():
            yield rows(None, None, doc[again], part[again], low[again], high[again], at[again])
        differs = np.zeros(len(gram), bool)
        differs[group[first != group]] = True
        differs = differs[group] & (first == np.arange(len(first)))
        if differs.any():
            yield rows(gram[differs], context[differs], doc[differs], part[differs], low[differs], high[differs], at[differs])


class Suffixes:
    """Suffixes of a byte array, compared on their first LENGTH bytes."""

    def __init__(self, data: np.ndarray, prefix: PrefixHash, starts: np.ndarray):
        self.data, self.prefix, self.starts = data, prefix, starts

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common beginning, by binary search on prefix hashes."""
        a, b = self.starts[a], self.starts[b]
        length, step = np.zeros(len(a), np.int64), 64
        while step:
            longer = np.minimum(length + step, LENGTH)
            same = self.prefix.raw(a + length, a + longer) == self.prefix.raw(b + length, b + longer)
            length = np.where(same, longer, length)
            step //= 2
        return length

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = self.common(a, b)
        differ = length < LENGTH
        at = np.minimum(length, LENGTH - 1)
        return differ & (self.data[self.starts[a] + at] < self.data[self.starts[b] + at])

    def sort(self, segment: np.ndarray) -> np.ndarray:
        """Stable mergesort of the suffixes of each segment (equal values in a row); all merges of a level run together."""
        order, n = np.arange(len(segment)), len(segment)
        opening = firsts(segment)
        closing = np.append(np.flatnonzero(np.diff(segment)) + 1, n)
        closing = closing[np.searchsorted(closing, order, "right")]
        width = 1
        while True:
            run = opening + (np.arange(n) - opening) // width * width
            left = (run - opening) // width % 2 == 0
            other = np.where(left, run + width, run - width)
            active = np.flatnonzero(~left | (other < closing))
            if not len(active):
                if width >= n or not (closing - opening > width).any():
                    return order
                width *= 2
                continue
            # Count the rows of the partner run that go first.
            low, high = other[active].copy(), np.minimum(other[active] + width, closing[active])
            begin, mine, is_left = low.copy(), order[active], left[active]
            while (open_ := low < high).any():
                middle = np.where(open_, (low + high) // 2, low)
                theirs = order[np.minimum(middle, n - 1)]
                first, second = np.where(is_left, theirs, mine), np.where(is_left, mine, theirs)
                less = self.before(first, second)
                goes_first = np.where(is_left, less, ~less)
                low = np.where(open_ & goes_first, middle + 1, low)
                high = np.where(open_ & ~goes_first, middle, high)
            target = np.minimum(run, other)[active] + (active - run[active]) + (low - begin)
            order = order.copy()
            order[target] = mine
            width *= 2


def recurring(hashes: np.ndarray) -> np.ndarray:
    """The places of values that occur more than once."""
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    return np.flatnonzero(again)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Surroundings sorted by gram, in tables of about BLOCK_BYTES that never cut a gram's."""
    for table in whole_groups(batches, "gram"):
        ends = np.append(np.flatnonzero(np.diff(table.column("gram").to_numpy())) + 1, table.num_rows)
        filled = np.cumsum(pc.binary_length(table.column("bytes")).to_numpy().astype(np.int64))[ends - 1]
        stops = ends[np.append(np.flatnonzero(np.diff(filled // BLOCK_BYTES)), len(ends) - 1)].tolist()
        for start, stop in pairwise([0, *stops]):
            yield table.slice(start, stop - start)


def sort_differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of surroundings that share an anchor; a passage equal to an earlier one is removed text."""
    for table in portions(batches):
        gram, doc, part, low, at = (table.column(name).to_numpy() for name in ("gram", "doc", "part", "low", "at"))
        pieces = table.column("bytes").to_pylist()
        sizes = np.array([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(pieces)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = (np.cumsum(sizes) - sizes)[owner] + within
        # A passage whose hash does not recur here equals no other.
        prefix = PrefixHash(data)
        kept = recurring(prefix.every(LENGTH)[starts])
        owner, within, starts = owner[kept], within[kept], starts[kept]
        # Equal passages have their anchor at the same distance.
        away = at[owner] - within
        order = np.lexsort((within, owner, away, firsts(gram)[owner]))
        owner, within, starts, away = owner[order], within[order], starts[order], away[order]
        segment = firsts(gram[owner], away)
        suffixes = Suffixes(data, prefix, starts)
        order = suffixes.sort(segment)
        same = np.zeros(len(order), bool)
        same[1:] = (segment[1:] == segment[:-1]) & (suffixes.common(order[1:], order[:-1]) == LENGTH)
        # Hashes can collide, so the bytes decide.
        again = np.flatnonzero(same)
        for chunk in np.array_split(again, len(again) // 10_000 + 1):
            mine, theirs = (starts[order[chunk - k]][:, None] + np.arange(LENGTH) for k in (0, 1))
            same[chunk] = (data[mine] == data[theirs]).all(axis=1)
        removed = order[same]
        text, first, last = merged(owner[removed], within[removed], within[removed] + LENGTH)
        yield rows(None, None, doc[text], part[text], low[text] + first, low[text] + last, np.zeros(len(text)))


def spans_of(column: pa.Array, row: int) -> np.ndarray:
    spans = column[row].values
    return np.stack([spans.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(spans.type.num_fields)]) if spans is not None and len(spans) else np.zeros((3, 0), np.int64)


def cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in smaller(batches):
        texts, places = batch.column("text").cast(pa.binary()), batch.column("places")
        found = []
        for row in range(batch.num_rows):
            text = texts[row].as_py() or b""
            doc, part = batch.column("doc")[row].as_py(), batch.column("part")[row].as_py()
            found += [(gram, doc, part, low, at, text[low:high]) for gram, low, high, at in spans_of(places, row).T.tolist()]
        columns = list(zip(*found, strict=True)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, BYTES, strict=True)], schema=BYTES)


BYTES = pa.schema([("gram", pa.int64()), ("doc", pa.int64()), ("part", pa.int16()), ("low", pa.int32()), ("at", pa.int16()), ("bytes", pa.binary())])


def without_repeats(documents: DataFrame, as_text: bool = False) -> DataFrame:
    """Remove each byte covered by a string of LENGTH bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one; strings never cross documents, and overlapping ones count. Texts
    are judged as given, not by what is left of others.

    Keeps all columns and adds or replaces n_removed (bytes), n_spans (removed runs) and
    ``kept`` (the remaining bytes; with ``as_text`` a string, without
    characters of which only a part remains). A null text counts as empty; a null
    doc_id comes after all others. Rows with equal doc_id and text are one
    document and keep the same bytes; different texts with one doc_id are
    ordered by their hash.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # The other columns travel in one, so that no name can clash.
    others = [name for name in documents.columns if name not in ("text", "n_removed", "n_spans", "kept")]
    keyed = documents.select("text", F.struct(*others).alias("others"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.xxhash64(text).bitwiseAND(0x7FFF).cast("short").alias("part"))
    found = keyed.select("doc", "part", "text").mapInArrow(find_anchors, ANCHORS)
    # Removed text has no gram; it is spread over all tasks on its way through.
    dealt = found.repartition(F.coalesce("gram", F.xxhash64("doc", "low"))).sortWithinPartitions("gram", "context", "doc", "part", "low")
    judged = dealt.mapInArrow(split_repeats, ANCHORS).checkpoint()
    places = judged.where("gram is not null").groupBy("doc", "part").agg(F.collect_list(F.struct("gram", "low", "high", "at")).alias("places"))
    # All columns are kept here too, so that both joins read one shuffle of the texts.
    near = keyed.join(places, ["doc", "part"]).mapInArrow(cut_surroundings, "gram long, doc long, part short, low int, at short, bytes binary")
    near = near.dropDuplicates(["gram", "doc", "part", "low"])
    sorted_ = near.repartition("gram").sortWithinPartitions("gram", "doc", "part", "low").mapInArrow(sort_differing, ANCHORS)
    removed = judged.where("gram is null").union(sorted_).groupBy("doc", "part").agg(F.collect_list(F.struct("low", "high")).alias("_spans"))
    joined = keyed.join(removed, ["doc", "part"], "left").select("text", "others", "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches):
            kept, sizes, runs = [], [], []
            for row, value in enumerate(batch.column("text").cast(pa.binary())):
                data = value.as_py() or b""
                low, high = spans_of(batch.column("_spans"), row)[:2]
                _, low, high = merged(np.zeros(len(low), np.int64), low, high)
                edges = [0, *np.stack([low, high], 1).ravel().tolist(), len(data)]
                kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
                sizes.append(len(data) - len(kept[-1]))
                runs.append(len(low))
            rest = pa.array([data.decode(errors="ignore") for data in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            columns = [batch.column("text"), batch.column("others"), pa.array(sizes, pa.int64()), pa.array(runs, pa.int64()), rest]
            yield pa.RecordBatch.from_arrays(columns, ["text", "others", "n_removed", "n_spans", "kept"])

    added = [StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", StringType() if as_text else BinaryType())]
    result = joined.mapInArrow(cut, StructType([*joined.schema.fields[:2], *added]))
    kept = [F.col("text") if name == "text" else F.col("others")[name].alias(name) for name in documents.columns if name in ("text", *others)]
    return result.select(*kept, "n_removed", "n_spans", "kept")
