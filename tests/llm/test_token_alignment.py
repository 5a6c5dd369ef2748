"""Token alignment against a plain Python version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from cardwatch.llm import token_alignment
from cardwatch.llm.perfect_hash import PerfectHash

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "  \n\t x", "The cat sat.", "The cat sat.", "the cat  sat on  2024-01-02", "a <|endoftext|> b </s>",
         "has ▁ in it", "naïve 漢字 😀 é\x00 end ", "a" * 3000, "Token tokens tokenization, tokenized", " x y\n \nz _ 7 "]


def brute_force(texts):
    """Encodes whole texts and tries every pair of tokens of each group."""
    a = tokenizers.Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = token_alignment.byte_level_letters()
    names = ([bytes(letters[c] for c in a.id_to_token(i)) for i in range(a.get_vocab_size() - 1)],
             [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(b.id_to_piece, range(b.vocab_size())))])
    docs = []
    for text in texts:
        groups = []
        if text:
            sides = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
            raw = [b"".join(own[i] for i in ids) for ids, own in zip(sides, names, strict=True)]
            if raw == [(" " + text).encode()] * 2:
                ends = [np.cumsum([len(own[i]) for i in ids]).tolist() for ids, own in zip(sides, names, strict=True)]
                begin = [0, 0]
                for end in sorted(set(ends[0]) & set(ends[1])):
                    upto = [e.index(end) + 1 for e in ends]
                    groups.append([ids[i:j] for ids, i, j in zip(sides, begin, upto, strict=True)])
                    begin = upto
        docs.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in docs]
    counts = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for i, (groups, own) in enumerate(zip(docs, links, strict=True)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
               sum(n for (a, b), n in own.items() if counts[a, b] == highest[a]),
               sum(n * counts[p] for p, n in own.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("broadcast_pairs", [token_alignment.BROADCAST_PAIRS, 10])
def test_matches_trying_every_pair(spark, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(token_alignment, "VECTOR_PIECE", 100)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "REMEMBERED_BYTES", 2000)
    rng = random.Random(3)
    words = ["over", "underlying", "Straße", "x1", "…", "don't", "re-use", "\n", "", "12345", "кот", "<s>"]
    odd = ["a", " ", "\n", "\t", "'s", "é", "漢", "😀", "▁", "1", "_", "\x1c", "\x85", "\u2003", "\u200b", "\r", "<|endoftext|>"]
    texts = TEXTS + ["".join(rng.choices(odd, k=rng.randint(1, 30))) for _ in range(300)] + [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = token_alignment.aligned_documents(docs, *FILES, broadcast_pairs=broadcast_pairs)
    assert sorted(tuple(r) for r in got.collect()) == list(brute_force(texts))


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.aligned_documents(docs, *FILES).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 200_000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 60, n))
    assert sorted(PerfectHash(keys).numbers(keys).tolist()) == list(range(len(keys)))
