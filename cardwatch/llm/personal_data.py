"""Personal data in texts: fixed rules, and a semi-Markov model for what they miss.

The rules find e-mail addresses, IP addresses, card numbers and international
phone numbers that are written in the usual way. A semi-Markov conditional
random field then looks at every stretch of words with digits or an at sign.
It scores whole candidate spans by their shape (digits, separators, check sum,
the word before), so that it also recognises unusual spellings, and dynamic
programming over spans of bounded length chooses boundaries and kinds jointly.
It is trained on the rules' own findings in a sample of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.words import text_blocks
from cardwatch.session import data_path

KINDS = ("email", "ip", "card", "phone")
# Words in one span at most.
MAX_WORDS = 6
# Texts with digits or at signs that the model is trained on, at most.
SAMPLE_ROWS = 5_000
# Log odds by which a span must beat leaving its words alone.
MARGIN = 2.0

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_TRIM = ".,;:!?\"'<>[]{}"

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by start and then kind. Positions are in code points."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words with a digit or an at sign, as spans without punctuation around the words."""
    run: list[tuple[int, int]] = []
    last = -2
    for m in _MARKED.finditer(text):
        if run and m.start() != last + 1:
            yield run
            run = []
        last = m.end()
        word = m[0]
        left = len(word) - len(word.lstrip(_TRIM))
        run.append((m.start() + left, m.start() + max(left, len(word.rstrip(_TRIM)))))
    if run:
        yield run


_N_FEATURES = 24


def span_features(text: str, start: int, end: int, n_words: int) -> np.ndarray:
    """The shape of one candidate span as zeros and ones."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    n, letters, dots = len(digits), bool(re.search(r"[^\W\d_]", span)), span.count(".")
    before = text[max(0, start - 24):start].split()
    cue = before[-1].strip(_TRIM + "():").lower() if before else ""
    f = np.zeros(_N_FEATURES)
    f[0] = 1
    f[1 + (n > 0) + (n > 3) + (n > 6) + (n > 9) + (n > 13) + (n > 15) + (n > 19)] = 1
    f[9:19] = ("@" in span, letters, span[:1] in "+(", dots == 3 and n > 3, dots > 0, "@" in span and dots > 0,
               14 <= n <= 19 and passes_luhn(digits), not letters and dots == 3 and all(
                   p.isdigit() and len(p) < 4 and int(p) < 256 for p in span.split(".")),
               bool(re.search(r"[ ()-]", span)), n_words > 1)
    f[19 + min(n_words, 4) - 1] = 1
    f[23] = cue in ("tel", "phone", "call", "mobile", "fax", "mail", "email", "card", "ip")
    return f


class SpanModel:
    """Weights of each kind for the features of a whole span; a word left alone scores zero."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((len(KINDS), _N_FEATURES)) if weights is None else weights

    @staticmethod
    def candidates(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, np.ndarray]]:
        """Every span of at most ``MAX_WORDS`` words: first word, word after it, features."""
        return [(i, j, span_features(text, words[i][0], words[j - 1][1], j - i))
                for j in range(1, len(words) + 1) for i in range(max(0, j - MAX_WORDS), j)]

    def decode(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best division of a stretch into spans and single words."""
        best, back = [0.0] + [-np.inf] * len(words), [None] * (len(words) + 1)
        for i, j, f in self.candidates(text, words):
            if j - i == 1 and best[i] > best[j]:
                best[j], back[j] = best[i], (i, None)
            scores = self.weights @ f
            k = int(scores.argmax())
            if best[i] + scores[k] - MARGIN > best[j]:
                best[j], back[j] = best[i] + scores[k] - MARGIN, (i, KINDS[k])
        spans, j = [], len(words)
        while j:
            i, kind = back[j]
            if kind:
                spans.append((words[i][0], words[j - 1][1], kind))
            j = i
        return spans[::-1]

    def train(self, examples: list[tuple[list, int, dict[tuple[int, int], int]]], rounds: int = 60) -> None:
        """Raise the likelihood of the known spans of ``(candidates, number of words, {(i, j): kind})`` rows.

        Forward and backward sums over all divisions give the expected features.
        """
        moved = np.full_like(self.weights, 1e-6)
        for _ in range(rounds):
            slope = -0.01 * self.weights
            for spans, n, truth in examples:
                scores = np.array([f for _, _, f in spans]) @ self.weights.T
                whole = np.logaddexp.reduce(scores, axis=1)
                ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = behind[n] = 0
                for (i, j, _), s in zip(spans, whole, strict=True):
                    s = np.logaddexp(s, 0) if j - i == 1 else s
                    ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
                for (i, j, _), s in sorted(zip(spans, whole, strict=True), key=lambda x: -x[0][1]):
                    s = np.logaddexp(s, 0) if j - i == 1 else s
                    behind[i] = np.logaddexp(behind[i], behind[j] + s)
                for (i, j, f), s in zip(spans, scores, strict=True):
                    expected = np.exp(np.minimum(ahead[i] + s + behind[j] - ahead[n], 0))
                    if (i, j) in truth:
                        expected[truth[i, j]] -= 1
                    slope -= expected[:, None] * f
            moved += slope * slope
            self.weights += 0.5 * slope / np.sqrt(moved)


def _examples(text: str) -> Iterator[tuple[list[tuple[int, int]], dict[tuple[int, int], int]]]:
    """Stretches of a text with the rules' spans in terms of their words, where they fall on whole words."""
    known = rule_spans(text)
    for words in _stretches(text):
        if len(words) > 3 * MAX_WORDS:
            continue
        starts, ends = {a: i for i, (a, _) in enumerate(words)}, {b: i + 1 for i, (_, b) in enumerate(words)}
        inside = [s for s in known if s[0] < words[-1][1] and s[1] > words[0][0]]
        if all(a in starts and b in ends and ends[b] - starts[a] <= MAX_WORDS for a, b, _ in inside):
            yield words, {(starts[a], ends[b]): KINDS.index(kind) for a, b, kind in inside}


def learn_spans(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, examples: int = 400) -> SpanModel:
    """Train the span model on the rules' findings in at most ``sample_rows`` texts.

    The texts are those with the least hash of ``doc_id`` among all that hold a
    digit or an at sign; at most ``examples`` different stretches are used.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {text[max(0, words[0][0] - 24):words[-1][1] + 1]: None for text in batch.column(0).to_pylist()
                     for words, _ in _examples(text)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["stretch"])
    marked = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    chosen = (marked.select("doc_id", F.xxhash64(F.lit("spans"), "doc_id").alias("h")).orderBy("h", "doc_id")
                    .limit(sample_rows).select("doc_id"))
    texts = (marked.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
                   .mapInArrow(stretches, "stretch string").distinct()
                   .orderBy(F.xxhash64("stretch"), "stretch").limit(examples).collect())
    model = SpanModel()
    model.train([(model.candidates(text, words), len(words), truth)
                 for (text,) in texts for words, truth in _examples(text)])
    return model


def find_spans(text: str, model: SpanModel) -> list[tuple[int, int, str, bool]]:
    """All spans of a text as start, end, kind and whether a rule found it; the model's never overlap a rule's."""
    if not _MARKED.search(text):
        return []
    known = rule_spans(text)
    taken, k, more = sorted(known), 0, []
    for words in _stretches(text):
        for start, end, kind in model.decode(text, words):
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if not any(a < end and b > start for a, b, _ in taken[k:k + MAX_WORDS + len(KINDS)]):
                more.append((start, end, kind, False))
    return sorted([(*s, True) for s in known] + more, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id`` and ``spans`` (``start, end, kind, by_rule``) of every row; a null text is an empty one."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            spans = [[dict(zip(("start", "end", "kind", "by_rule"), s, strict=True)) for s in find_spans(t or "", model)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id long, spans array<struct<start:long,end:long,kind:string,by_rule:boolean>>")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                             ("by_rule", pa.bool_())]))


def redact(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names them all."""
    out, upto = [], 0
    for start, end, kind, _ in spans:
        if start >= upto:
            out += [text[upto:start], f"[{kind.upper()}]"]
        upto = max(upto, end)
    return "".join([*out, text[upto:]])


def with_redacted_text(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; nulls and all other columns stay."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            texts = [t and redact(t, find_spans(t, model)) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))
    return docs.mapInArrow(rows, docs.schema)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document.

    ``n_*`` and ``base_sha256`` cover what the rules find, ``spans`` everything.
    """
    docs = spark.read.parquet(data_path(data_dir, "documents")).select("doc_id", "text")
    found = personal_data(docs, learn_spans(docs))
    rules = F.filter("spans", lambda s: s["by_rule"])
    counts = [F.expr(f"cast(size(filter(spans, s -> s.by_rule and s.kind = '{kind}')) as long) as n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(rules), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
