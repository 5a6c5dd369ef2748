"""Which tokens of one tokenizer stand for which of another, counted over a corpus.

Both tokenizers cut the same bytes. Where tokens of both end together, the
text falls into groups, and all tokens of a group are linked with each other.
The first pass over the texts lists the linked id pairs with the number of
documents that hold them. A minimal perfect hash of the distinct pairs then
gives each its place in a dense vector of counts, and such vectors are summed
as a tree. The second pass aligns the texts again and looks the counts up,
comparing the pair stored at each place.

Neither tokenizer has tokens that reach over a single space before other
characters than white space, so texts are cut there and each distinct part is
aligned once.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.packing import PRE_TOKENS
from cardwatch.llm.perfect_hash import PerfectHash
from cardwatch.llm.words import text_blocks
from cardwatch.session import data_path, materialize

# Distinct pairs whose counts are broadcast, at about 17 bytes each. More of
# them are joined by a shuffle instead, with the same result.
BROADCAST_PAIRS = 8_000_000
# Counts in one piece of a dense vector, and vectors added up at once.
VECTOR_PIECE = 1 << 16
FAN_IN = 8
# Bytes of distinct parts that a task remembers.
REMEMBERED_BYTES = 8 << 20
# Distinct pairs of counts that a task holds before it hands them on.
HELD_PAIRS = 1_000_000

# A space that always begins a new part, also in texts with runs of white space.
_PART = re.compile(r"(?<=\S) (?=[^\W_])")


def byte_level_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a SentencePiece model with byte fallback (B), with the bytes of all tokens.

    A's merges are applied by tiktoken, which takes a token's id as its rank.
    """

    def __init__(self, byte_bpe: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken
        letters, model = byte_level_letters(), json.loads(byte_bpe)
        ranks = {bytes([letters[c] for c in token]): i for token, i in model["model"]["vocab"].items()
                 if i not in {t["id"] for t in model["added_tokens"]}}
        self.a = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (a_bytes, b_bytes))
        self.b_letters, self.b_first = np.frombuffer(b"".join(b_bytes), np.uint8), np.cumsum(self.b_sizes) - self.b_sizes

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts by A and by B, and how many belong to each part.

        None belong to a part that B does not give back byte for byte; A always does.
        """
        raw = [part.encode() for part in parts]
        sizes = np.array([len(r) for r in raw])
        # A's tokens end where parts do, so all parts are encoded as one text.
        a = np.array(self.a.encode_ordinary("".join(parts)), np.int64)
        n_a = np.diff(np.searchsorted(np.cumsum(self.a_sizes[a]), np.cumsum(sizes)) + 1, prepend=0)
        lists = self.b.encode([part[1:] for part in parts], num_threads=1)
        n_b = np.array([len(ids) for ids in lists])
        b = np.fromiter(itertools.chain.from_iterable(lists), np.int64, n_b.sum())

        def of(which: np.ndarray, n: np.ndarray) -> np.ndarray:
            return np.repeat(which, n)
        owner = of(np.arange(len(parts)), n_b)
        whole = np.bincount(owner, weights=self.b_sizes[b], minlength=len(parts)) == sizes
        same = b[whole[owner]]
        width = self.b_sizes[same]
        spelled = self.b_letters[np.repeat(self.b_first[same] - np.cumsum(width) + width, width) + np.arange(width.sum())]
        byte_of = of(np.arange(len(parts)), sizes)
        byte_of = byte_of[whole[byte_of]]
        text = np.frombuffer(b"".join(itertools.compress(raw, whole)), np.uint8)
        whole[byte_of[text != spelled]] = False
        return a[of(whole, n_a)], b[whole[owner]], n_a * whole, n_b * whole


class _Numbered(dict):
    """Numbers parts in the order in which they are first asked for; -1 for what a cut at every space must not give.

    That is an empty part or one that begins with other white space. Parts that
    were cut with care have the space in front.
    """

    def __missing__(self, key: str) -> int:
        if not key or key[0] != " " and key[0].isspace():
            return -1
        self[key] = number = len(self)
        return number


@dataclass
class PairCounts:
    """How many documents hold each pair, in the order of the perfect hash, and each A id's highest count."""

    places: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    highest: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The counts of some pairs, 0 for unknown ones."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64)
        at = self.places.numbers(pairs)
        return np.where((at >= 0) & (self.pairs[at] == pairs), self.counts[at], 0)


class Aligner:
    """Aligns whole blocks of texts and remembers the distinct parts of texts.

    For each part it keeps the numbers of A tokens, B tokens, groups and links,
    the links that are best for their A id and the sum of all links' counts, the
    groups as text if asked for, and the linked pairs with how often each is
    linked. A pair is the number ``A id * size of B's vocabulary + B id``.
    """

    def __init__(self, tokenizers: Tokenizers, counts: PairCounts | None = None, with_texts: bool = True):
        self.tokenizers, self.counts, self.with_texts = tokenizers, counts, with_texts
        n_a, self.n_b = len(tokenizers.a_sizes), len(tokenizers.b_sizes)
        self.all_pairs = n_a * self.n_b
        # An id as text, with what follows it inside and at the end of its side of a group.
        self.a_texts = np.array([[f"{i}," for i in range(n_a)], [f"{i}|" for i in range(n_a)]], object)
        self.b_texts = np.array([[f"{i}," for i in range(self.n_b)], [f"{i};" for i in range(self.n_b)]], object)
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered()
        self.bytes = 0
        self.numbers = np.zeros((0, 6), np.int64)
        self.texts: list[str] = []
        self.pairs = self.times = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    def _learn(self, parts: list[str]) -> None:
        a, b, n_a, n_b = self.tokenizers.encode(parts)
        a_ends, b_ends = np.cumsum(self.tokenizers.a_sizes[a]), np.cumsum(self.tokenizers.b_sizes[b])
        size = a_ends[-1] + 1 if len(a) else 1
        both, in_b = np.zeros(size, bool), np.zeros(size, bool)
        both[a_ends], in_b[b_ends] = True, True
        both &= in_b
        group = np.cumsum(both) - both
        a_group, b_group, n_groups = group[a_ends], group[b_ends], int(both.sum())
        upto_a = np.cumsum(n_a)
        part = np.searchsorted(upto_a, np.searchsorted(a_group, np.arange(n_groups)), side="right")

        if self.with_texts:
            a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
            order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
            texts = np.concatenate([self.a_texts[a_last.astype(int), a], self.b_texts[b_last.astype(int), b]])[order].tolist()
            cuts = [0, *(upto_a + np.cumsum(n_b)).tolist()]
            self.texts += ["".join(texts[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]

        # Distinct ids of each group, as one token may be repeated very often in a long one.
        (a_key, a_times), (b_key, b_times) = (np.unique(group << 32 | ids, return_counts=True)
                                              for group, ids in ((a_group, a), (b_group, b)))
        width = np.bincount(b_key >> 32, minlength=n_groups)
        left = np.repeat(np.arange(len(a_key)), width[a_key >> 32])
        right = _ranges((np.cumsum(width) - width)[a_key >> 32], width[a_key >> 32])
        id_a = a_key[left] & 0xFFFFFFFF
        pairs, times = id_a * self.n_b + (b_key[right] & 0xFFFFFFFF), a_times[left] * b_times[right]
        first = np.searchsorted(part[a_key[left] >> 32], np.arange(len(parts) + 1))
        counts = self.counts.of(pairs) if self.counts else np.zeros(len(pairs), np.int64)
        best = (counts == self.counts.highest[id_a]) if self.counts else np.zeros(len(pairs), bool)
        self.numbers = np.concatenate([self.numbers, np.column_stack(
            [n_a, n_b, np.bincount(part, minlength=len(parts)),
             _sums(np.stack([times, times * best, times * counts], axis=1), first)])])
        self.first = np.concatenate([self.first, first[1:] + len(self.pairs)])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])

    def _numbers_of(self, text: str | None) -> list[int]:
        # B gives a text's own "▁" back as a space, so such a text has no tokens.
        if not text or "▁" in text:
            return []
        numbers = list(map(self.known.__getitem__, text.split(" ")))
        return numbers if -1 not in numbers else [self.known[" " + part] for part in _PART.split(text)]

    def parts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Row and part number of all parts of all texts, in their order.

        Empty texts and those that a tokenizer does not give back have none.
        """
        if self.bytes > REMEMBERED_BYTES:
            self._forget()
        before = len(self.known)
        found = [self._numbers_of(text) for text in texts]
        new = [part if part[0] == " " else " " + part for part in itertools.islice(self.known, before, None)]
        if new:
            self.bytes += sum(map(len, new))
            self._learn(new)
        row = np.repeat(np.arange(len(found)), [len(numbers) for numbers in found])
        part = np.fromiter(itertools.chain.from_iterable(found), np.int64, len(row))
        broken = np.zeros(len(found), bool)
        broken[row[self.numbers[part, 0] == 0]] = True
        return row[~broken[row]], part[~broken[row]]

    def links(self, row: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of some parts, as ``row * all_pairs + pair``, and how often each is linked."""
        width = self.first[part + 1] - self.first[part]
        at = _ranges(self.first[part], width)
        return np.repeat(row, width) * self.all_pairs + self.pairs[at], self.times[at]


def _ranges(first: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The numbers ``first, first + 1, ...`` of every range, one range after another."""
    return np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Column sums of the rows between neighbouring cuts, as exact whole numbers."""
    upto = np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, axis=0)])
    return upto[cuts[1:]] - upto[cuts[:-1]]


def _with_aligner(docs: DataFrame, byte_bpe_file: str, piece_file: str, rows, schema: str, counts=None,
                  with_texts: bool = True) -> DataFrame:
    """``docs`` through ``rows(aligner, batches)``, with the tokenizers' files sent along."""
    with open(byte_bpe_file, "rb") as a, open(piece_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read(), counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, counts = shared.value
        return rows(Aligner(Tokenizers(a, b), counts, with_texts), text_blocks(batches))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their counts added up."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)


def _pair_lists(aligner: Aligner, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Linked pairs with the number of documents that hold them, added up within a task."""
    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        row, part = aligner.parts(batch.column("text").to_pylist())
        row, part = np.divmod(np.unique(row * len(aligner.known) + part), max(len(aligner.known), 1))
        pairs = np.unique(aligner.links(row, part)[0]) % aligner.all_pairs
        held = _added(np.concatenate([held[0], pairs]), np.concatenate([held[1], np.ones(len(pairs), np.int64)]))
        if len(held[0]) > HELD_PAIRS:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["pair", "docs"])
            held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["pair", "docs"])


def _dense_counts(lists: DataFrame, places: PerfectHash, pairs: np.ndarray, rows: int) -> np.ndarray:
    """The counts of all ``pairs`` in their places, from dense vectors that are summed as a tree.

    There are only as many vectors as lists with that many entries would need,
    so that the vectors take no more room than the lists.
    """
    n, shared = len(pairs), lists.sparkSession.sparkContext.broadcast(places)
    schema = "piece int, node int, counts binary"

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            np.add.at(total, shared.value.numbers(batch.column("pair").to_numpy()), batch.column("docs").to_numpy())
        for piece, start in enumerate(range(0, n, VECTOR_PIECE)):
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array(
                [total[start:start + VECTOR_PIECE].tobytes()], pa.binary())], ["piece", "counts"])

    def summed(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in vectors["counts"])
        return pa.table({"piece": vectors["piece"][:1], "node": vectors["node"][:1], "counts": [total.tobytes()]},
                        schema=pa.schema([("piece", pa.int32()), ("node", pa.int32()), ("counts", pa.binary())]))

    leaves = -(-rows // n)
    level = lists.coalesce(leaves).mapInArrow(vector, "piece int, counts binary").select(
        "piece", F.spark_partition_id().alias("node"), "counts")
    while True:
        level = level.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int")).groupBy("piece", "node").applyInArrow(
            summed, schema)
        leaves = -(-leaves // FAN_IN)
        if leaves <= 1:
            break
    parts = sorted(level.select("piece", "counts").collect())  # one vector of len(pairs) counts
    return np.concatenate([np.frombuffer(part.counts, np.int64) for part in parts])


def pair_lists(docs: DataFrame, byte_bpe_file: str, piece_file: str) -> DataFrame:
    """Linked pairs of all texts with document counts that are still to be added up: ``pair, docs``."""
    return materialize(_with_aligner(docs, byte_bpe_file, piece_file, _pair_lists, "pair long, docs long",
                                     with_texts=False), "pair-lists")


def hashed_counts(lists: DataFrame, pairs: np.ndarray, n_a: int, n_b: int) -> PairCounts:
    """Counts of the distinct ``pairs`` of :func:`pair_lists`, ready to be broadcast."""
    places, ordered = PerfectHash(pairs), np.zeros_like(pairs)
    ordered[places.numbers(pairs)] = pairs
    counts = _dense_counts(lists, places, pairs, lists.count()) if len(pairs) else np.zeros(0, np.int64)
    highest = np.zeros(n_a, np.int64)
    np.maximum.at(highest, ordered // n_b, counts)
    return PairCounts(places, ordered, counts, highest)


NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_ROW = "doc_id long, " + "".join(f"{name} long, " for name in NUMBERS) + "groups_sha256 string"
_LINKS = ", links array<struct<pair: long, times: long>>"


def _document_rows(with_links: bool):
    def rows(aligner: Aligner, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, part = aligner.parts(batch.column("text").to_pylist())
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
            texts = [aligner.texts[k] for k in part.tolist()]
            groups = ["".join(texts[i:j])[:-1] for i, j in zip(cuts, cuts[1:], strict=False)]
            columns = [batch.column("doc_id"), *(pa.array(c) for c in _sums(aligner.numbers[part], cuts).T),
                       pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups])]
            names = ["doc_id", *NUMBERS, "groups_sha256"]
            if with_links:
                pairs, times = _added(*aligner.links(row, part))
                ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * aligner.all_pairs).astype(np.int32)
                both = pa.StructArray.from_arrays([pa.array(pairs % aligner.all_pairs), pa.array(times)], ["pair", "times"])
                columns, names = [*columns, pa.ListArray.from_arrays(ends, both)], [*names, "links"]
            yield pa.RecordBatch.from_arrays(columns, names)
    return rows


def aligned_documents(docs: DataFrame, byte_bpe_file: str, piece_file: str,
                      broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the two tokenizations of every text fit together, judged by the whole corpus.

    Returns for each row of ``docs`` its ``doc_id`` and the numbers of tokens
    ``n_a, n_b``, of groups and of links; ``n_best``, the links whose count of
    documents is the highest of their A id; ``count_sum``, the counts of all links
    together; and ``groups_sha256`` of the groups' ids. Null and empty texts, and
    those that a tokenizer does not give back byte for byte, have zeros and ''.
    """
    with open(byte_bpe_file, "rb") as a, open(piece_file, "rb") as b:
        tokenizers = Tokenizers(a.read(), b.read())
    n_a, n_b = len(tokenizers.a_sizes), len(tokenizers.b_sizes)
    lists = pair_lists(docs, byte_bpe_file, piece_file)
    distinct = materialize(lists.select("pair").distinct(), "distinct-pairs")
    if distinct.count() <= broadcast_pairs:
        pairs = distinct.toArrow()["pair"].to_numpy()
        return _with_aligner(docs, byte_bpe_file, piece_file, _document_rows(False), _ROW,
                             hashed_counts(lists, pairs, n_a, n_b))
    counts = materialize(lists.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-counts")
    a_id = F.floor(F.col("pair") / n_b)
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("docs").alias("highest"))  # one row per A id
    counts = counts.withColumn("a", a_id).join(F.broadcast(highest), "a")
    rows = materialize(_with_aligner(docs, byte_bpe_file, piece_file, _document_rows(True), _ROW + _LINKS)
                       .withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    sums = rows.select("row", F.explode("links").alias("link")).select("row", "link.*").join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("docs") == F.col("highest"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return rows.drop("n_best", "count_sum", "links").join(sums, "row", "left").select(
        "doc_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in NUMBERS), "groups_sha256")


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all ``documents`` by the two tokenizers in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_documents(spark.read.parquet(data_path(data_dir, "documents")),
                             os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
