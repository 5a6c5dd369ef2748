"""Packing tokenised documents into training sequences of a fixed length.

What decides a packing is how many pieces there are of each length, at most
one number per length up to the sequence length. So only that table goes to
the driver, which plans there: a sequence's gap is closed with one, two or
three lengths that add up to it exactly, as long as such pieces are available,
and what is left is placed by best fit. The plan says which places the pieces
of each length take in turn, and Spark deals them out.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.session import data_path, materialize

# Pieces of one length are numbered in this many separate groups, as one
# length may hold most of them.
GROUPS = 64
# Distinct words whose ids a task remembers.
REMEMBERED = 600_000


# Strings that the tokenizer has a single id for, beside its merges.
ADDED_TOKENS = {"<|endoftext|>": 50256}
# How this byte-level vocabulary splits text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _WordIds(dict):
    """Ids of words as little-endian 32-bit numbers; the first REMEMBERED words are kept."""

    def __init__(self, ranks: bytes):
        import tiktoken
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=merges, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        # Letters, a mark at the end and a line end between two words are pre-tokens of their own.
        before, line_end, after = word.rpartition("\n")
        if line_end and before and after and not before[-1].isspace() and not after[0].isspace():
            ids = self[before] + self[line_end] + self[after]
        elif word[-1:] in (".", ",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.encoding.encode_ordinary(word)
            ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


def _token_bytes(ranks: bytes):
    """A function from a text to its ids as little-endian 32-bit numbers.

    Pre-tokens of byte-level BPE never extend over the last space before a
    word, so ids are looked up word by word and only new words are encoded.
    """
    known = _WordIds(ranks)
    before_word = re.compile(" (?=[^ ])")
    added = re.compile("(" + "|".join(map(re.escape, ADDED_TOKENS)) + ")")

    def encode(text: str) -> bytes:
        if any(token in text for token in ADDED_TOKENS):
            return b"".join(struct.pack("<I", ADDED_TOKENS[part]) if part in ADDED_TOKENS else encode(part)
                            for part in added.split(text) if part)
        first, *rest = before_word.split(text) if "  " in text or text.endswith(" ") else text.split(" ")
        return b"".join(map(known.__getitem__, [first, *[" " + word for word in rest]]))
    return encode


def _cut(ids: bytes, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Pieces of at most ``length`` ids: number, start and ids; only the first may be shorter."""
    n = len(ids) // 4
    start, piece = 0, 0
    while start < n:
        upto = start + ((n - start) % length or length)
        yield piece, start, ids[4 * start:4 * upto]
        start, piece = upto, piece + 1


def token_pieces(docs: DataFrame, length: int, tokenizer_file: str, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """The pieces that each document's ids are cut into: ``doc_id, piece, start, length, ids_crc32``.

    A document is its text's ids and then ``end_id``; a null text is empty.
    ``with_ids`` adds the ids, as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _token_bytes(model.value)
        for batch in batches:
            for at in range(0, len(batch), 64):
                few = batch.slice(at, 64)
                rows = [(doc, *p) for doc, text in zip(few.column(0).to_pylist(), few.column(1), strict=True)
                        for p in _cut(encode(text.as_py() or "") + end, length)]
                doc, piece, start, ids = zip(*rows, strict=True)
                columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array([len(x) // 4 for x in ids], pa.int64()),
                           pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def _filling(counts: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """One, two or three available lengths of at most ``most`` that add up to ``gap``, long ones first."""
    def pair(total: int, most: int) -> tuple[int, int] | None:
        high = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        low = total - high
        fits = (counts[high] > 0) & (counts[low] > 0) & ((high != low) | (counts[high] > 1))
        return (int(high[fits.argmax()]), int(low[fits.argmax()])) if fits.any() else None

    if gap <= most and counts[gap]:
        return (gap,)
    if found := pair(gap, most):
        return found
    for a in np.flatnonzero(counts[:min(most, gap - 2) + 1])[::-1].tolist():
        if 3 * a < gap:
            break
        counts[a] -= 1
        found = pair(gap - a, a)
        counts[a] += 1
        if found:
            return (a, *found)
    return None


def plan_packing(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences to make, as ``(how many, lengths in one)``, given the pieces of each length.

    ``counts[n]`` is the number of pieces of length n, up to the sequence length.
    """
    counts, size = counts.copy(), len(counts) - 1
    plan, open_, left = [], {}, []
    for n in range(size, 0, -1):
        while counts[n]:
            counts[n] -= 1
            rest = _filling(counts, size - n, n) if n < size else ()
            counts[n] += 1
            if rest is None:
                left.append((n, int(counts[n])))
                counts[n] = 0
                break
            used = (n, *rest)
            times = min(int(counts[x]) // used.count(x) for x in set(used))
            for x in used:
                counts[x] -= times
            plan.append((times, used))
    # Best fit, longest first: the smallest gap that takes a piece, else a new sequence.
    for n, more in left:
        while more:
            gap = min((g for g in open_ if g >= n), default=None)
            if gap is None:
                fit = size // n
                new = [(more // fit, (n,) * fit), (int(more % fit > 0), (n,) * (more % fit))]
                more = 0
            else:
                times, used = open_[gap].pop()
                placed = min(times, more)
                new = [(placed, (*used, n)), (times - placed, used)]
                more -= placed
                if not open_[gap]:
                    del open_[gap]
            for times, used in new:
                if times:
                    open_.setdefault(size - sum(used), []).append((times, used))
    return plan + [x for gap in sorted(open_) for x in open_[gap]]


def _places(plan: list[tuple[int, tuple[int, ...]]], size: int):
    """For the k-th piece of each length its sequence and offset, as a function on Arrow batches."""
    slots, sequence, taken = [], 0, np.zeros(size + 1, np.int64)
    for times, used in plan:
        offset = 0
        for n in used:
            slots.append((n, int(taken[n]), sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    length, first, sequence, offset = np.array(sorted(slots), np.int64).reshape(-1, 4).T
    starts = np.concatenate([[0], np.cumsum(taken)])
    keys = starts[length] + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = starts[batch.column("length").to_numpy()] + batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[slot] + key - keys[slot]), pa.array(offset[slot])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return place


def pack_documents(docs: DataFrame, length: int = 2048, tokenizer_file: str | None = None,
                   end_id: int = 0) -> DataFrame:
    """Place every document's token pieces in as few sequences of ``length`` ids as it can.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated
    rows are packed as often as they occur, and a null text is an empty one.
    Returns the columns of :func:`token_pieces` with ``sequence_id`` and the
    piece's ``offset`` in that sequence. ``tokenizer_file`` lists the vocabulary of
    a byte-level BPE tokenizer as ranks; it defaults to ``byte_bpe_50k.tiktoken``
    in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int")
    pieces = materialize(token_pieces(docs, length, path, end_id).withColumn("group", group), "token-pieces")
    sizes = pieces.groupBy("length", "group").count().collect()  # at most length x GROUPS rows
    counts, before = np.zeros(length + 1, np.int64), []
    for n, g, count in sorted(sizes):
        before.append((n, g, int(counts[n])))
        counts[n] += count
    before = docs.sparkSession.createDataFrame(before, "length long, group int, before long")
    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("n", F.row_number().over(order)).join(F.broadcast(before), ["length", "group"])
                    .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("n") - 1).alias("rank")))
    return ranked.mapInArrow(_places(plan_packing(counts), length), "doc_id long, piece int, start long, length long, "
                             "ids_crc32 long, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, places: DataFrame, length: int = 2048, tokenizer_file: str | None = None,
                     end_id: int = 0) -> DataFrame:
    """The ids of each packed sequence: ``sequence_id, ids`` (little-endian unsigned 32-bit numbers).

    ``places`` is the result of :func:`pack_documents` for the same arguments.
    Ids must be unique in ``docs``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, length, path, end_id, with_ids=True).select("doc_id", "piece", "ids")
    joined = pieces.join(places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return joined.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.aggregate("p", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(data_path(data_dir, "documents")))
