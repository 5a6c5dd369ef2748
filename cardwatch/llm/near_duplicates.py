"""Near-duplicate documents by a chosen-path set similarity join.

Every document is a set of word shingles. Texts with equal sets are one class
from the start. The distinct sets then descend several independent trees: in
each node a document is sent on by one of its minwise tokens, which the node
picks, so that documents stay together about as often as their sets overlap.
A node of few documents is compared exhaustively on minwise signatures; a
larger one branches again. Likely pairs are confirmed on full shingle sets,
and a second pass looks only for links between documents that are not
connected yet, so a group of thousands of near copies costs links in proportion
to its size and not to its square. Long paths part similar documents too often
to be relied on, so that pass takes the nodes after two branchings, however
large they are, and compares the documents outside a node's main component with
all of its documents (after Christiani, Pagh and Sivertsen, "Scalable and Robust
Set Similarity Join", 2018).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.links import components
from cardwatch.llm.words import constants, shingle_hashes, split_words, text_blocks, whole_groups
from cardwatch.session import materialize

SIGNATURE = 96
# Documents that one task compares with each other.
NODE_ROWS = 1000
# Branchings after which a node that is still large is compared in blocks.
MAX_DEPTH = 10
_SKETCH = "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary"


def _sketcher(size: int):
    factors = constants(SIGNATURE, seed=7) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            hashes, rows = shingle_hashes(split_words(batch.column("text")), size)
            out = []
            for a, b in zip(rows, rows[1:], strict=False):
                own = np.unique(hashes[a:b])
                digest = np.frombuffer(hashlib.blake2b(own.tobytes(), digest_size=16).digest(), np.int64)
                least = [((own * f).min() >> np.uint64(40)) & np.uint64(0xFFFF) for f in factors] if len(own) else []
                out.append((len(own), *digest.tolist(), np.array(least, np.uint16).tobytes()))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.binary())],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "signature"])
    return sketch


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            hashes, rows = shingle_hashes(split_words(batch.column("text")), size)
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(rows, rows[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("rep").cast(pa.int64()), pa.array(own, pa.binary())],
                                             ["rep", "shingles"])
    return sets


def _descend(level: DataFrame, steps: int) -> DataFrame:
    """``level`` with the paths ``p1, p2 ...`` of the next branchings below ``p0``.

    The path so far picks which of the document's minwise tokens leads on, so
    a document finds its way down alone.
    """
    for k in range(steps):
        token = F.expr(f"substring(signature, 2 * cast(pmod(p{k}, {SIGNATURE}) as int) + 1, 2)")
        level = level.withColumn(f"p{k + 1}", F.xxhash64(f"p{k}", token))
    return level


def _sized(level: DataFrame) -> DataFrame:
    """``level`` with the number of documents in each node, without those that are alone."""
    level = materialize(level, "tree-level")
    sizes = level.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return level.join(materialize(sizes, "node-sizes"), "path")


def _nodes(signatures: DataFrame, trees: int) -> tuple[DataFrame, DataFrame]:
    """Members of all nodes after two branchings, and of those to compare first: ``tree, node, size, rep``.

    For the latter, branching stops where a node has at most ``NODE_ROWS`` documents. Two
    branchings part all but groups of similar documents; only documents of the
    nodes that are still large then look at all further levels, and stay in
    the first that is small enough, or in the last.
    """
    level = signatures.select("rep", "signature", F.explode(F.sequence(F.lit(1), F.lit(trees))).alias("tree"))
    level = _descend(level.withColumn("p0", F.xxhash64("tree")), 2)
    members = _sized(level.select("rep", "tree", F.col("p2").alias("path")))
    early = members.select("tree", F.col("path").alias("node"), "size", "rep")
    below = _descend(members.where(F.col("size") > NODE_ROWS).withColumnRenamed("path", "p0").join(signatures, "rep"),
                     MAX_DEPTH - 2)
    below = below.select("rep", "tree", F.posexplode(F.array(*(f"p{k}" for k in range(1, MAX_DEPTH - 1))))
                                         .alias("depth", "path"))
    ends = _sized(below).where((F.col("size") <= NODE_ROWS) | (F.col("depth") == MAX_DEPTH - 3))
    first = ends.groupBy("rep", "tree").agg(F.min(F.struct("depth", "path", "size")).alias("end"))
    return early, early.where(F.col("size") <= NODE_ROWS).unionByName(
        first.select("tree", F.col("end.path").alias("node"), "end.size", "rep"))


def _with_homes(signatures: DataFrame, nodes: DataFrame, trees: int) -> DataFrame:
    """Signatures of the documents in any node, with the node's number in every tree (0: alone there)."""
    own = nodes.groupBy("rep").agg(F.map_from_entries(F.collect_list(F.struct("tree", "node"))).alias("of"))
    homes = F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda tree: F.coalesce(F.element_at("of", tree), F.lit(0)))
    return materialize(signatures.join(own.select("rep", homes.alias("homes")), "rep"), "node-signatures")


def _partners(threshold: float):
    """For each document of a cell, the earlier ones that are likely partners in another component.

    Likely means that the signatures agree about as often as the threshold
    asks, less four standard deviations of that estimate. A pair that meets in
    several trees counts in the first of them.
    """
    least = math.floor(SIGNATURE * (threshold - 4 * math.sqrt(threshold * (1 - threshold) / SIGNATURE)))

    def partners(cell: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        label, block = cell["label"].to_numpy(), cell["block"].to_numpy()
        tokens = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint16).reshape(len(label), SIGNATURE)
        homes = cell["homes"].combine_chunks().flatten().to_numpy().reshape(len(label), -1)
        tree, across = cell["tree"][0].as_py() - 1, cell["i"][0] != cell["j"][0]
        for k in range(1, len(label)):
            agree = (tokens[:k] == tokens[k]).sum(axis=1)
            close = (agree >= least) & (label[:k] != label[k])
            if across:
                close &= block[:k] != block[k]
            found = np.flatnonzero(close)
            if tree and len(found):
                met = (homes[found, :tree] == homes[k, :tree]) & (homes[k, :tree] != 0)
                found = found[~met.any(axis=1)]
            if len(found):
                yield k, found, agree[found]
    return partners


_CELL = ["node", "i", "j"]


def _cells(nodes: DataFrame, signatures: DataFrame) -> DataFrame:
    """Deal labelled node members to the cells in which they are compared.

    A node above ``NODE_ROWS`` documents is dealt into blocks, and every two
    blocks meet in a cell of their own, so no task holds more than two blocks.
    The ``n_main`` members marked ``main`` share a label, so their blocks meet
    only those of the others.
    """
    main = F.col("main") & (F.col("size") > NODE_ROWS)
    n_main = F.when(F.col("size") > NODE_ROWS, F.col("n_main")).otherwise(0)
    members = (nodes.withColumn("others", F.ceil((F.col("size") - n_main) / NODE_ROWS).cast("int"))
                    .withColumn("mains", F.ceil(n_main / NODE_ROWS).cast("int"))
                    .withColumn("block", F.when(main, F.col("others") + F.expr("pmod(xxhash64(rep, node), mains)"))
                                          .otherwise(F.expr("pmod(xxhash64(rep, node), others)")).cast("int"))
                    .withColumn("meets", F.when(main, F.col("others")).otherwise(F.col("others") + F.col("mains"))))
    cells = (members.withColumn("other", F.explode(F.expr("sequence(0, meets - 1)")))
                    .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    return cells.join(signatures, "rep").select("tree", *_CELL, "block", "rep", "label", "signature", "homes")


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_CELL).sortWithinPartitions(*_CELL, F.xxhash64("node", "rep"), "rep")


def _first_pairs(nodes: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Likely pairs ``a > b``: each document with its most similar partner and its first one in every cell."""
    partners = _partners(threshold)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_groups(batches, _CELL):
            out = []
            for cell in cells:
                rep = cell["rep"].to_numpy()
                for k, found, agree in partners(cell):
                    out += [(max(rep[k], rep[x]), min(rep[k], rep[x])) for x in {found[0], found[agree.argmax()]}]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])
    alone = nodes.withColumns({"label": F.col("rep"), "main": F.lit(False), "n_main": F.lit(0)})
    cells = _cells(alone, signatures)
    return _by_cell(cells).mapInArrow(pairs, "a long, b long").distinct()


def _remaining_links(nodes: DataFrame, signatures: DataFrame, labels: DataFrame, texts: DataFrame, size: int,
                     percent: int, trees: int) -> DataFrame:
    """All confirmed links between different components that meet in a node.

    Nodes whose documents are connected already have nothing more to tell. Of
    the others, only documents with a likely partner send their shingle sets,
    once to each cell, and only true links come out of it.
    """
    partners = _partners(percent / 100)

    def involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_groups(batches, _CELL):
            for cell in cells:
                keep = np.zeros(len(cell), bool)
                for k, found, _ in partners(cell):
                    keep[k] = keep[found] = True
                if keep.any():
                    yield from cell.filter(pa.array(keep)).combine_chunks().to_batches()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_groups(batches, _CELL):
            out = []
            for cell in cells:
                rep = cell["rep"].to_numpy()
                sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()]
                for k, found, _ in partners(cell):
                    out += [(rep[k], rep[x]) for x in found[_similar(sets[k], [sets[x] for x in found], percent)]]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    members = nodes.join(labels.select(F.col("id").alias("rep"), "component_id"), "rep", "left")
    members = materialize(members.withColumn("label", F.coalesce("component_id", "rep")).drop("component_id"),
                          "labelled-nodes")
    largest = F.max(F.struct(F.col("count").alias("n_main"), F.col("label").alias("main_label")))
    mixed = materialize(members.groupBy("node", "label").count().groupBy("node")
                               .agg(F.count(F.lit(1)).alias("labels"), largest.alias("largest"))
                               .where("labels > 1").select("node", "largest.*"), "mixed-nodes")
    members = materialize(members.join(mixed, "node").withColumn("main", F.col("label") == F.col("main_label")),
                          "mixed-members")
    cells = _cells(members, _with_homes(signatures, members, trees))
    cells = materialize(_by_cell(cells).mapInArrow(involved, cells.schema), "likely-members")
    sets = texts.join(cells.select("rep").distinct(), "rep", "left_semi").mapInArrow(
        _shingle_sets(size), "rep long, shingles binary")
    return materialize(_by_cell(cells.join(materialize(sets, "shingle-sets"), "rep"))
                       .mapInArrow(links, "a long, b long").distinct(), "links")


def _similar(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sorted sets have ``100 * intersection >= percent * union`` with this one."""
    sizes = np.array([len(x) for x in others])
    joined = np.concatenate(others)
    shared = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
    both = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= percent * (len(own) + sizes - both)


def _confirm(percent: int):
    """Keep pairs whose full sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(s, np.uint64) for s in batch.column(c).to_pylist()] for c in ("set_a", "set_b")]
            keep = [bool(_similar(x, [y], percent)[0]) for x, y in zip(*sets, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    pairs = materialize(pairs, "likely-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct()
    sets = materialize(texts.join(wanted, "rep", "left_semi")
                            .mapInArrow(_shingle_sets(size), "rep long, shingles binary"), "shingle-sets")
    both = (pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a")), "a")
                 .join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b")), "b"))
    return materialize(both.select("a", "b", "set_a", "set_b").mapInArrow(_confirm(percent), "a long, b long"),
                       "links")


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                           trees: int = 10) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Two documents are linked where ``100 * intersection >= percent * union``
    holds for their sets of ``shingle_words``-word shingles (A-Z lower-cased).
    A shorter text counts as one shingle. A null or wordless text has an
    empty set and is linked with nothing.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    a row per document: ``doc_id, n_shingles, component_id`` (the least id it
    reaches over links, its own included) and ``kept`` (true for the document
    that stands for its class). Rows that repeat an id with other text join
    that id's class. A row with a null id is never linked and is kept.

    The trees miss a link at the threshold itself with a probability of about
    ``(1 - (percent / 100) ** 2) ** trees``, 0.00004 for 80 % and ten trees.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(docs.mapInArrow(_sketcher(shingle_words), _SKETCH), "sketches")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    key = ["n_shingles", "digest_a", "digest_b"]
    reps = materialize(known.groupBy(*key).agg(F.min("doc_id").alias("rep")), "distinct-sets")
    signatures = materialize(
        reps.join(known.withColumnRenamed("doc_id", "rep"), [*key, "rep"]).select("rep", "signature")
            .dropDuplicates(["rep"]), "signatures")
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(signatures.select("rep"), "rep", "left_semi")

    early, nodes = _nodes(signatures, trees)
    nodes = materialize(nodes, "nodes")
    pairs = _first_pairs(nodes, _with_homes(signatures, nodes, trees), percent / 100)
    links = _confirmed(pairs, texts, shingle_words, percent)
    links = links.unionByName(_remaining_links(early, signatures, components(links), texts, shingle_words, percent,
                                               trees))

    same = known.join(reps, key).select("doc_id", "rep").where("doc_id != rep").distinct()
    if not known.groupBy("doc_id").count().where("count > 1").isEmpty():
        links = links.unionByName(same.select(F.col("doc_id").alias("a"), F.col("rep").alias("b")))
    classes = components(links)
    classed = (known.join(reps, key)
                    .join(classes.select(F.col("id").alias("rep"), "component_id"), "rep", "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "rep").alias("component_id")))
    alone = (sketches.where("doc_id is null or n_shingles = 0")
                     .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return classed.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate class; columns are unchanged.

    Takes the options of :func:`near_duplicate_classes`. Of rows that repeat
    an id, one is kept; rows without an id all stay.
    """
    dropped = near_duplicate_classes(docs, **options).where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = left.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = materialize(repeated, "repeated-ids")
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table: three-word shingles, 85 % overlap."""
    from cardwatch.session import data_path
    return near_duplicate_classes(spark.read.parquet(data_path(data_dir, "documents")),
                                  shingle_words=3, percent=85)
