"""SentencePiece encoding and decoding by matching the vocabulary against whole batches.

The different words of a batch are joined into one text and indexed by a
suffix array. Binary search finds each piece's range of occurrences, so the
cost of matching depends on the vocabulary and not on its occurrences' order.
The occurrences, sorted by position, are edges between positions of a word. A
relaxation pass then keeps, for every position, the edge that byte-pair
merging would end there with: the one that stays separate from the piece
before it if only those two are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.words import text_blocks
from cardwatch.session import data_path

SPACE = "▁"
# Bytes of a suffix that the index orders by; longer pieces are compared in full.
INDEXED = 16
# Words whose ids a task remembers.
REMEMBERED = 500_000
# Bytes of text in a batch: matching the vocabulary costs the same for large and small ones.
BATCH_BYTES = 4 << 20


class PieceCodec:
    """Encoder and decoder for a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        kinds = [(processor.is_control(i) or processor.is_unknown(i), processor.is_byte(i))
                 for i in range(processor.vocab_size())]
        self.pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
        self.scores = {p: processor.get_score(i) for i, p in enumerate(self.pieces) if not any(kinds[i])}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not any(kinds[i])}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if kinds[i][1]}
        self.byte_ids = np.array([self.bytes[byte] for byte in range(256)])
        text_of = [b"" if control else bytes([int(p[3:5], 16)]) if byte else p.replace(SPACE, " ").encode()
                   for p, (control, byte) in zip(self.pieces, kinds, strict=True)]
        self.letters = np.frombuffer(b"".join(text_of), np.uint8)
        self.n_letters = np.array([len(t) for t in text_of])
        self.first_letter = np.cumsum(self.n_letters) - self.n_letters
        self.known = sorted(self.ids, key=lambda p: p.encode())
        self.known_bytes = [p.encode() for p in self.known]
        heads = np.array([p[:INDEXED] for p in self.known_bytes], f"S{INDEXED}")
        self.heads, self.tails = heads, np.array([p[:INDEXED].ljust(INDEXED, b"\xff") for p in self.known_bytes],
                                                 f"S{INDEXED}")
        self.lengths = np.array([len(p) for p in self.known_bytes])
        self.known_ids = np.array([self.ids[p] for p in self.known])
        self.separate: dict[int, bool] = {}
        self.words: dict[str, np.ndarray] = {}

    def _stay_separate(self, left: int, right: int) -> bool:
        """Whether merging the characters of two neighbouring pieces gives just these two."""
        parts = list(self.pieces[left] + self.pieces[right])
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts == [self.pieces[left], self.pieces[right]]

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of every piece in a text."""
        padded = np.append(data, np.zeros(INDEXED, np.uint8))
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, INDEXED)[:len(data)]
                                        ).view(f"S{INDEXED}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.heads), np.searchsorted(suffixes, self.tails, side="right")
        piece = np.repeat(np.arange(len(low)), high - low)
        start = order[np.arange(len(piece)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)]
        keep = np.ones(len(piece), bool)
        raw = data.tobytes()
        for k in np.flatnonzero(self.lengths[piece] > INDEXED):
            keep[k] = raw.startswith(self.known_bytes[piece[k]], start[k])
        return start[keep], self.lengths[piece[keep]], self.known_ids[piece[keep]]

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)
        sizes = np.array([len(w) for w in raw]) + 1
        first = np.cumsum(sizes) - sizes
        start, length, piece = self._edges(data)
        # A character outside the vocabulary is a step of its own, spelled in bytes later.
        begins = (data & 0xC0) != 0x80
        heads, letter = np.flatnonzero(begins), np.cumsum(begins) - 1
        width = np.diff(np.append(heads, len(data)))
        single = np.zeros(len(data) + 1, bool)
        single[start[length == width[letter[start]]]] = True
        odd = ~single[heads] & ~np.isin(heads, first + sizes - 1)
        start, length = np.append(start, heads[odd]), np.append(length, width[odd])
        piece = np.append(piece, np.full(odd.sum(), -1))
        within = start - np.repeat(first, sizes)[start] + length
        order = np.argsort(within * len(data) + start)
        start, length, piece, within = start[order], length[order], piece[order], within[order]
        last, came = np.full(len(data) + 1, -2), np.zeros(len(data) + 1, np.int64)
        last[first] = -3
        cuts = np.flatnonzero(np.diff(within)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(within)], strict=True):
            left, right = last[start[a:b]], piece[a:b]
            fits = left != -2
            pair = fits & (left >= 0) & (right >= 0)
            keys, at = np.unique(left[pair] << 32 | right[pair], return_inverse=True)
            for key in keys.tolist():
                if key not in self.separate:
                    self.separate[key] = self._stay_separate(key >> 32, key & 0xFFFFFFFF)
            fits[pair] = np.array([self.separate[k] for k in keys.tolist()], bool)[at]
            end = (start[a:b] + length[a:b])[fits]
            last[end], came[end] = right[fits], start[a:b][fits]
        used, at = np.zeros(len(data) + 1, bool), first + sizes - 1
        while len(at):
            used[at] = True
            at = came[at]
            at = at[last[at] != -3]
        ends = np.flatnonzero(used)
        begin, piece = came[ends], last[ends]
        n = np.where(piece >= 0, 1, ends - begin)
        upto = np.append(0, np.cumsum(n))
        ids = np.repeat(piece, n)
        spelled = np.flatnonzero(ids < 0)
        ids[spelled] = self.byte_ids[data[np.repeat(begin - upto[:-1], n)[spelled] + spelled]]
        ids, cuts = ids.astype(np.int32), upto[np.searchsorted(ends, np.append(first, len(data)))].tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. A non-empty text gets the usual space in front."""
        split = []
        for text in texts:
            # Pieces hold spaces only in front, so a word with the spaces before it is encoded by itself.
            if text and SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
                split.append([SPACE + word for word in text.split(" ")])
                continue
            parts = (SPACE + text.replace(" ", SPACE)).split(SPACE) if text else []
            words, spaces = [], ""
            for part in parts[1:]:
                spaces += SPACE
                if part:
                    words.append(spaces + part)
                    spaces = ""
            split.append([*words, spaces] if spaces else words)
        if len(self.separate) > 2 * REMEMBERED:
            self.separate.clear()
        new = list(dict.fromkeys(w for words in split for w in words if w not in self.words))
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = list(dict.fromkeys(w for words in split for w in words))
        if new:
            self.words.update(zip(new, self._encode_words(new), strict=True))
        none = np.zeros(0, np.int32)
        return [np.concatenate([self.words[w] for w in words]) if words else none for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding put in front.

        A text's own "▁" comes back as a space, as the model has no other piece for it.
        """
        n = self.n_letters[ids]
        shift = self.first_letter[ids] - (np.cumsum(n) - n)
        letters = self.letters[np.repeat(shift, n) + np.arange(n.sum())]
        return letters.tobytes().decode("utf-8", "replace").removeprefix(" ")


def _codec(model: Broadcast) -> PieceCodec:
    """One codec for all tasks of a Python worker: it hangs on the model they share, with the words it remembers."""
    if not hasattr(model, "codec"):
        model.codec = PieceCodec(model.value)
    return model.codec


def _codec_rows(docs: DataFrame, model_file: str, rows, schema: str) -> DataFrame:
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.mapInArrow(lambda batches: rows(_codec(model), batches), schema)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row; a null text is an empty one, which has no ids."""
    def rows(codec: PieceCodec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, block_bytes=BATCH_BYTES):
            ids = codec.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])
    return _codec_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), model_file, rows,
                       "doc_id long, ids array<int>")


def encoding_summary(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_ids, ids_crc32, n_chars`` and whether the text came back whole."""
    import zlib

    def rows(codec: PieceCodec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, block_bytes=BATCH_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = codec.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([codec.decode(x) == t for x, t in zip(ids, texts, strict=True)])],
                ["doc_id", "n_ids", "ids_crc32", "n_chars", "round_trip"])
    return _codec_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), model_file, rows,
                       "doc_id long, n_ids long, ids_crc32 long, n_chars long, round_trip boolean")


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all ``documents`` with the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    import os
    return encoding_summary(spark.read.parquet(data_path(data_dir, "documents")),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
