"""The corpus pipeline on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    # "grumbleface" stands for an insult, the address is invented.
    address = "write to jane.roe@mail.example.com about "
    texts = [address * (s % 4 == 0) + " ".join(prose(s, 150)) for s in range(150)]
    texts += ["grumbleface " * 3 + " ".join(prose(1000 + s, 150)) for s in range(50)]
    copy, private = len(texts), len(texts) + 1
    texts += [texts[0], address + " ".join(prose(5000, 150))]
    rows = [(i, t, "en", None, len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(150 <= i < 200)) for i in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, columns = spark.createDataFrame(rows, SCHEMA), SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(kept["quality classifier"])
    assert len(clean) > 190
    assert {i for i in kept["toxicity"]} == {i for i in clean if not 150 <= i < 200}
    assert len({0, copy} & set(kept["near-duplicates"])) == 1
    assert "jane.roe" in kept["near-duplicates"][private] and "jane.roe" not in kept["personal data"][private]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept["personal data"])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
