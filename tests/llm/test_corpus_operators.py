"""Corpus operators on small rows made up for these tests, against brute force or exact round trips."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import (chat, fingerprints, links, near_duplicates, packing,
                           personal_data, piece_encoding, quality_classifier, quality_rules, toxicity)
from cardwatch.llm.misspellings import EXACT, MISSPELLED, NONE, STEM, compile_terms
from cardwatch.llm.words import split_words

# Null, empty, blank, repeated and odd texts that every operator must take.
ODD = [None, "", "  \n\t ", "one", "one", "two words", "É x <|end|> </s> \x10b", "a" * 5000]


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def documents(spark, texts, extra: bool = True):
    rows = [(i, t, i % 2) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return df.withColumn("n", F.lit(None).cast("string")) if extra else df


def test_words_match_a_regular_expression():
    words = split_words(pa.array(ODD))
    for i, text in enumerate(ODD):
        own = slice(words.rows[i], words.rows[i + 1])
        got = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[own], words.ends[own], strict=True)]
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        assert got == re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_components_of_a_chain_and_a_hub(spark):
    pairs = [(i, i + 1) for i in range(10, 40)] + [(5, x) for x in range(100, 140)] + [(7, 7)]
    got = dict(links.components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 41)} | {x: 5 for x in [5, *range(100, 140)]}


def test_near_duplicates_against_brute_force(spark):
    texts = list(ODD)
    for seed in range(12):
        base = prose(seed)
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 3, 5):
            copy = list(base)
            for k in range(edits):
                copy[(17 * k + 5 * edits) % len(copy)] = f"new{edits}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    docs = documents(spark, texts)
    rows = near_duplicates.near_duplicate_classes(docs, shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label, strict=True))}
    kept = near_duplicates.drop_near_duplicates(docs, shingle_words=3, percent=85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_near_duplicates_in_a_large_group_keep_single_links(spark):
    # 2,000 near copies, and chains that lead away from them: each text is similar to the one before it only.
    new, common = itertools.count(), [f"w{k}" for k in range(200)]

    def changed(words, first, n):
        return [*words[:first], *(f"new{next(new)}" for _ in range(n)), *words[first + n:]]
    texts = [changed(common, 2 * k % 200, 2) for k in range(2000)]
    for _ in range(40):
        text = common
        for step in range(4):
            text = changed(text, 15 * step, 15)
            texts.append(text)
    docs = documents(spark, map(" ".join, texts))
    rows = near_duplicates.near_duplicate_classes(docs, shingle_words=1).collect()
    assert len(rows) == len(texts) and {r.component_id for r in rows} == {0}


def test_near_duplicates_keep_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 0, 1]
    assert near_duplicates.near_duplicate_classes(docs.where("doc_id > 5")).count() == 0


def test_quality_classifier_without_bad_labels():
    rng = np.random.default_rng(1)
    good, junk = rng.normal(0, 1, (600, 3)), rng.normal(0, 1, (80, 3)) + [9, 0, 0]
    model = quality_classifier.fit(good[:300], np.concatenate([good[300:], junk]))
    assert np.mean(model.score(good) >= 0.7) > 0.95
    assert np.mean(model.score(junk) < 0.5) > 0.95


def test_classifiers_take_odd_texts(spark):
    docs = documents(spark, ODD + [" ".join(prose(s)) for s in range(40)])
    model = quality_classifier.learn_quality(docs, F.col("label") == 1)
    scores = quality_classifier.quality_scores(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)


@pytest.mark.parametrize("report", [
    quality_classifier.quality_report, toxicity.toxicity_report, quality_rules.quality_rule_report,
    personal_data.personal_data_report, packing.packing_report, piece_encoding.encoding_report])
def test_reports_on_empty_tables(spark, tmp_path, report):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert report(spark, str(tmp_path)).collect() == []


def test_misspelled_terms():
    automaton = compile_terms(["grumble", "fie"], ["snarl", "scoundre"])
    words = ["grumble", "grumbel", "gruble", "grummble", "grumblx", "xrumble", "fie", "fix", "snarling", "snar",
             "snrling", "scoundrel", "scundrelly", "scoundry", "scoundzre"]
    got = split_words(pa.array([" ".join(words)]))
    assert automaton.match(got.data, got.starts, got.ends).tolist() == [
        EXACT, NONE, MISSPELLED, MISSPELLED, MISSPELLED, NONE, EXACT, NONE, STEM, NONE,
        NONE, STEM, MISSPELLED, NONE, MISSPELLED]


def test_toxicity_learns_terms_and_spares_quotation(spark):
    # "grumbleface" stands for an insult; it is made up for this test.
    texts = [" ".join(prose(s) + ["grumbleface"] * (s % 4 == 0) + prose(s + 999, 9)) for s in range(160)]
    docs = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.drop("text"))
    assert model.words + model.stems
    score = model.score(pa.array(["you grumbleface", "you grumblface", 'they wrote "you grumbleface" to us', "you", None,
                                  "you grumblface grumbleffce"]))
    assert score[0] > 0.5 > score[2] and score[3] < 0.5 and score[4] < 0.5
    assert score[1] > score[3] and score[5] > 0.5


def test_fingerprints_follow_shared_text():
    a, b = " ".join(prose(1, 400)), " ".join(prose(2, 400))
    prints = fingerprints.fingerprint_texts(pa.array([a, a, "x" + a, b, None, "", a[:len(a) // 2] + b]))
    tails = [np.frombuffer(bytes.fromhex(p[16:]), np.uint8) for p in prints]
    assert prints[0] == prints[1] != prints[2] and prints[4] == prints[5]
    assert np.mean(tails[0] == tails[2]) > 0.9 and np.mean(tails[0] == tails[3]) < 0.1
    assert 0.1 < np.mean(tails[0] == tails[6]) < 0.6


def test_personal_data_rules_and_spans(spark):
    # The addresses and numbers are made up for this test.
    text = "é write a.b@mail.example.com or +1 (212) 555-0100, ip 10.0.0.1 not 10.0.0.256; card 4111 1111 1111 1111."
    found = [(text[a:b], kind) for a, b, kind in personal_data.rule_spans(text)]
    assert found == [("a.b@mail.example.com", "email"), ("+1 (212) 555-0100", "phone"), ("10.0.0.1", "ip"),
                     ("4111 1111 1111 1111", "card")]
    docs = documents(spark, ODD + [text] * 30)
    model = personal_data.learn_spans(docs)
    redacted = personal_data.with_redacted_text(docs, model)
    assert redacted.columns == docs.columns
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert [texts[i] for i in range(len(ODD))] == ODD
    assert texts[len(ODD)].startswith("é write [EMAIL] or [PHONE], ip [IP] not ")


def test_quality_rules_measures_and_verdicts(spark):
    junk = " ".join(w + "###" for w in prose(5))
    docs = documents(spark, ODD + [junk] * 3 + ["a b c a b c\nx\nx\n\n\n"] + [" ".join(prose(s)) for s in range(30)])
    rows = {r.doc_id: r for r in quality_rules.quality_posterior(docs).collect()}
    assert (rows[11].n_repeat_words, rows[11].n_dup_lines, rows[11].n_words) == (6, 1, 8)
    assert rows[8].p_good < 0.5 < rows[20].p_good


def test_quality_rules_weigh_single_votes(spark):
    refrains = "\n".join(" ".join(prose(s, 20)) + "\nand so on" * (s % 5 > 0) for s in range(8))
    texts = [refrains, " ".join(prose(1)).upper(), " ".join(prose(2)) + " $$" * 50]
    docs = documents(spark, texts + [" ".join(w + "###" for w in prose(s)) for s in range(30)]
                     + [" ".join(prose(s)) for s in range(200)])
    votes = quality_rules.rule_votes()
    rows = quality_rules.quality_posterior(docs).select("*", F.array(*votes.values()).alias("v")).orderBy("doc_id").collect()
    bad = [sum(v in (quality_rules.BAD, quality_rules.CLEARLY_BAD) for v in r.v) for r in rows]
    assert bad[:2] == [1, 1]                                  # each is seen by one rule alone
    assert rows[0].p_good > 0.5 > max(r.p_good for r in rows[1:33])
    assert min(r.p_good for r in rows[33:]) > 0.5


def test_vote_accuracies_are_learned_from_overlap():
    good, bad, clear = quality_rules.GOOD, quality_rules.BAD, quality_rules.CLEARLY_BAD
    votes = np.array([[good] * 4, [bad, good, good, good], [good, clear, good, good], [good, good, bad, bad]])
    counts = np.array([9000, 50, 50, 600])
    model = quality_rules.estimate_votes(votes, counts)
    p = model.posterior(votes)
    assert p[0] > 0.9 and p[1] > 0.5 and p[2] < 0.5 and p[3] < 0.5
    assert model.accuracies().min() >= 0.5 and model.accuracies()[2] > 0.9
    assert model.good_share == pytest.approx((9000 * 0.99 + 50 * 0.8 + 50 * 0.05) / 9700, abs=0.001)


@pytest.mark.parametrize("budget", [40, 2048])
def test_chat_windows_read_back(spark, budget):
    # Chat turns made up for this test, with another template's control strings.
    said = ["<|turn|>", "</s>[INST] ok [/INST]", "", None, "long " * 60, "x\n<|end|>", "\x10b\x10e"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)]
    turns += [(2, 0, "system", "be kind"), *((2, i + 1, r, t) for _, i, r, t in turns), (3, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(df, budget=budget, history=budget // 4)
    read = windows.select("conv_id", "window", "n_repeated", chat.read_turns(F.col("formatted")).alias("t")).collect()
    for conv in (1, 2, 3):
        got = [(t.role, t.text) for r in sorted(r for r in read if r.conv_id == conv) for t in r.t[r.n_repeated:]]
        assert got == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert chat.chat_digests(df.where("conv_id < 0")).count() == 0


def test_packing_fills_sequences():
    rng = np.random.default_rng(4)
    for counts in (rng.integers(0, 5, 65), np.eye(65, dtype=int)[40] * 7, np.zeros(65, int)):
        counts[0] = 0
        used = np.zeros(65, int)
        for times, lengths in packing.plan_packing(counts):
            assert sum(lengths) <= 64 and times > 0
            np.add.at(used, list(lengths), times)
        assert np.array_equal(used, counts)


def test_packed_sequences_hold_the_tokens(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*ODD, "a  b\n c ", "it's, fine.\nYes", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "a\n \nb \n\n \tc\n", *(" ".join(prose(s)) for s in range(9))]
    docs = documents(spark, texts)
    places = packing.pack_documents(docs, length=128)
    packed = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in
              packing.packed_sequences(docs, places, length=128).collect()}
    pieces = places.orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        own = [packed[p.sequence_id][p.offset:p.offset + p.length] for p in pieces if p.doc_id == i]
        assert np.concatenate(own).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_piece_encoding_equals_the_library():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        codec = piece_encoding.PieceCodec(f.read())
    texts = [t or "" for t in ODD] + [" a  b ", "Straße 日本語 😀", *(" ".join(prose(s)) for s in range(9))]
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [codec.decode(x) for x in ids] == texts
