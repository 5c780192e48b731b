"""Exact self-join of documents by the Jaccard similarity of their shingle sets.

The search for candidates uses prefix filtering. Put the shingles of two sets
in any one order common to all documents: if the sets are similar enough, the
first few shingles of each have one in common. That holds under every order, so
a candidate pair must meet it under several at once. All orders put shingles
that many documents share last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.bloom import build_filter, filter_bits, without_rows
from playlog.llm.shingles import mixed, shingle_sets
from playlog.llm.texts import Shared, column_type, named_texts, slices
from playlog.sources.scratch import discard, stored

CELLS = 1 << 23  # counters for how common shingles are
SEGMENT = 1 << 17
SKETCH, WIDE_SKETCH = 8, 128  # 64-bit words
BATCH_CHARS = 250_000
LEADS = 3  # sets of a prefix shingle that its others are compared with before all pairs are
REMEMBERED = 16  # earlier prefix shingles that an entry knows


def cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


class Orders:
    """Global orders of shingles, from rare to common.

    Order 0 goes by the counts themselves; the others are shuffled, by another
    seed each, among shingles whose counts are of one magnitude.
    """

    def __init__(self, counts: np.ndarray, percent: int):
        self.counts, self.percent = counts, percent

    def prefix(self, shingles: np.ndarray, order: int) -> np.ndarray:
        """The first shingles of the set in the given order, as many as a similar set can't avoid."""
        keep = len(shingles) - -(-self.percent * len(shingles) // 100) + 1
        if keep >= len(shingles):
            return shingles
        count = self.counts[cells(shingles)].astype(np.uint64)
        if order:
            count = np.log2(count + np.uint64(1)).astype(np.uint64)
        rank = (count << np.uint64(48)) | (mixed(shingles, order + 3) >> np.uint64(16))
        return shingles[np.argpartition(rank, keep - 1)[:keep]]


def sets_of(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingle sets of a few texts at a time, each time with the index of the first."""
    held = [t or "" for t in texts.to_pylist()]
    for start, stop in slices(held, BATCH_CHARS):
        yield start, shingle_sets(held[start:stop], size)


def set_name(shingles: np.ndarray) -> int:
    """The same 64-bit number for equal sets."""
    return int(mixed(mixed(shingles, 2).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def sketch_of(shingles: np.ndarray, words: int) -> np.ndarray:
    """Bit i tells whether an odd number of shingles hash to i.

    Two sketches differ in at most as many bits as the sets differ in shingles.
    """
    hits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * words), minlength=64 * words)
    return np.packbits((hits & 1).astype(np.uint8)).view(np.int64)


def shingle_counts(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """How many distinct shingles of all documents fall into each of CELLS cells.

    Each task adds up its own documents first; a fixed number of bytes reaches
    the driver. Very high counts are cut off, which only affects which order the
    shingles are put in.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(CELLS, np.int32)
        for batch in batches:
            for _, sets in sets_of(batch.column(0), size):
                np.add.at(held, cells(np.concatenate(sets)), 1)
        yield from segments(dict(enumerate(held.reshape(-1, SEGMENT))), np.uint8)

    def segments(held: dict[int, np.ndarray], kind: type) -> Iterator[pa.RecordBatch]:
        for k, counts in held.items():
            if counts.any():
                data = counts.clip(max=np.iinfo(kind).max).astype(kind).tobytes()
                yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "counts": pa.array([data], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held[k] = held.get(k, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        yield from segments(held, np.uint16)

    schema = "segment int, counts binary"
    parts = docs.select(text_col).mapInArrow(count, schema).repartition("segment").mapInArrow(add, schema).toArrow()
    total = np.zeros((CELLS // SEGMENT, SEGMENT), np.uint16)
    for k, counts in zip(parts["segment"].to_pylist(), parts["counts"].to_pylist(), strict=True):
        total[k] = np.frombuffer(counts, np.uint16)
    return total.ravel()


def signatures(docs: DataFrame, id_col: str, text_col: str, orders, size: int) -> DataFrame:
    """(id, set, n, prefix, sketch) per document; documents with equal shingles have equal `set`."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in batches:
            for start, sets in sets_of(batch.column(1), size):
                rows = [(set_name(s) if len(s) else None, len(s), orders.value.prefix(s, 0).view(np.int64), sketch_of(s, SKETCH)) for s in sets]
                names, n, prefix, sketch = zip(*rows, strict=True)
                yield pa.RecordBatch.from_pydict(
                    {id_col: batch.column(0).slice(start, len(sets)), "set": pa.array(names, pa.int64()), "n": pa.array(n, pa.int64()), "prefix": pa.array(prefix, longs), "sketch": pa.array(sketch, longs)}
                )

    schema = f"`{id_col}` {column_type(docs, id_col)}, `set` long, n long, prefix array<long>, sketch array<long>"
    return docs.select(id_col, text_col).mapInArrow(sign, schema)


def telling_prefixes(entries: DataFrame) -> DataFrame:
    """(token, set, lead) of `entries` (set, token) that more than one set shares; `lead` is the least of them.

    Near copies share whole runs of rare shingles. Of the shingles that exactly
    the same sets share, one is kept: the others would only find the same pairs
    again. Which sets share a shingle is told by their number and two 64-bit hashes.
    """
    by_token = Window.partitionBy("token")
    shared = entries.withColumns({"lead": F.min("set").over(by_token), "last": F.max("set").over(by_token)})
    shared = stored(shared.where("lead < last").drop("last"), "shared-prefixes")
    sharing = [F.count(F.lit(1)).alias("sets"), *(F.bit_xor(F.xxhash64("set", F.lit(k))).alias(f"hash_{k}") for k in (0, 1))]
    telling = shared.groupBy("token").agg(*sharing).groupBy("sets", "hash_0", "hash_1").agg(F.min("token").alias("token"))
    kept = stored(shared.join(telling.select("token"), "token", "left_semi"), "telling-prefixes")
    discard(shared)
    return kept


def near_enough(percent: int):
    """A pair (a_n, a_sketch, b_n, b_sketch) that the sizes and sketches don't rule out."""
    differing = F.zip_with("a_sketch", "b_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    apart = F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)
    sizes = F.col("a_n") + F.col("b_n")
    return (apart * (100 + percent) <= sizes * (100 - percent)) & (
        F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
    )


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, id_col: str, text_col: str, orders, percent: int, size: int) -> DataFrame:
    """The pairs (a, b) of sets that are really similar, as a stored table.

    The sets' shingles are made again for the pairs' documents alone. Before whole
    sets are moved and compared, the pair must share a prefix under two more
    orders, for which half of each hash is enough, as it misses no shared one,
    and must not be ruled out by sketches wide enough for long texts.
    """
    names = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = stored(sets.select("set", "least_id").join(names, "set", "left_semi").select(F.xxhash64("least_id").alias("key")), "set-keys")
    few = Shared(docs.sparkSession, build_filter(wanted, filter_bits(wanted.count())))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # rows that repeat a document give its set once
        for batch in batches:
            chosen = batch.column(1).filter(pa.array(few.value.contains(batch.column(0).to_numpy(zero_copy_only=False))))
            for _, sets in sets_of(chosen, size):
                new = {name: s for s in sets if len(s) and (name := set_name(s)) not in seen}
                seen.update(new)
                prefixes = ([(orders.value.prefix(s, order) >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in new.values()] for order in (1, 2))
                second, third = (pa.array(p, pa.list_(pa.int32())) for p in prefixes)
                shingles = pa.array([s.view(np.int64) for s in new.values()], pa.list_(pa.int64()))
                n = pa.array([len(s) for s in new.values()], pa.int64())
                sketch = pa.array([sketch_of(s, WIDE_SKETCH) for s in new.values()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict({"set": pa.array([*new], pa.int64()), "n": n, "second": second, "third": third, "sketch": sketch, "shingles": shingles})

    # The filter is applied where the sets are made: a second Python function in the stage would double its workers.
    keyed = docs.select(F.xxhash64(F.col(id_col)), text_col)
    full = stored(keyed.mapInArrow(unfold, "`set` long, n long, second array<int>, third array<int>, sketch array<long>, shingles array<long>"), "shingle-sets")

    def with_sets(pairs: DataFrame, *columns: str) -> DataFrame:
        for k in ("a", "b"):
            pairs = pairs.join(full.select(F.col("set").alias(k), *(F.col(c).alias(f"{k}_{c}") for c in columns)), k)
        return pairs

    near = with_sets(pairs, "n", "second", "third", "sketch").where(near_enough(percent))
    near = near.where(F.arrays_overlap("a_second", "b_second") & F.arrays_overlap("a_third", "b_third"))
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - both
    similar = with_sets(stored(near.select("a", "b").distinct(), "near-sets"), "shingles").where(both * 100 >= union * percent)
    similar = stored(similar.select("a", "b").distinct(), "similar-sets")
    discard(full)
    return similar


def components(links: DataFrame) -> DataFrame:
    """(node, label) of every node of `links` (a, b); connected nodes have the smallest of them as label.

    Nodes take the smallest label around them and then that label's own label,
    which halves what is left of long chains. Each round is written to the
    shared folder, and the joins read stored tables on both sides, so that Spark
    can split the edges of a node that has very many.

    First, where a node b has links from several nodes a, the others are linked to
    the smallest of them in place of b, which leaves few links in a large group.
    """
    links = links.join(links.groupBy("b").agg(F.min("a").alias("least")), "b")
    links = links.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a != b").distinct()
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        taken = labels.join(near, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("next"), "label")
        taken = stored(taken, "labels")
        if taken.where("next != label").isEmpty():
            return taken.select("node", "label")
        over = taken.select(F.col("node").alias("next"), F.col("next").alias("far"))
        labels = stored(taken.join(over, "next").select("node", F.least("next", "far").alias("label")), "labels")


def open_prefixes(shared: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(token, set, label, n, sketch) for the prefix shingles that sets of several components share."""
    known = shared.drop("lead").join(groups, F.col("set") == F.col("node"), "left").select("token", "set", F.coalesce("label", "set").alias("label"))
    mixed_tokens = known.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return known.join(mixed_tokens.select("token"), "token", "left_semi").join(sets.select("set", "n", "sketch"), "set")


def pairs_with_leads(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each set of `entries` with a few sets that hashes choose for each of its shingles."""
    entries = stored(entries, "open-prefixes")
    facts = ("set", "label", "n", "sketch")
    chosen = (F.min_by(F.struct(*facts), F.xxhash64("set", F.lit(i))) for i in range(LEADS))
    leads = entries.groupBy("token").agg(F.array_distinct(F.array(*chosen)).alias("leads")).select("token", F.explode("leads").alias("a"))
    pairs = entries.select("token", *(F.col(c).alias(f"b_{c}") for c in facts)).join(leads.select("token", *(F.col(f"a.{c}").alias(f"a_{c}") for c in facts)), "token")
    pairs = pairs.where((F.col("a_label") != F.col("b_label")) & near_enough(percent))
    return pairs.select(F.least("a_set", "b_set").alias("a"), F.greatest("a_set", "b_set").alias("b")).distinct()


def all_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets of different components that share a shingle of `entries`."""
    # A pair that shares many shingles is to be found at the first of them; where one just before is shared too, it was found already.
    earlier = Window.partitionBy("set").orderBy("token").rowsBetween(-REMEMBERED, -1)
    entries = stored(entries.withColumn("earlier", F.collect_list("token").over(earlier)), "open-prefixes")
    columns = ("set", "label", "n", "sketch", "earlier")
    left, right = (entries.select("token", *(F.col(c).alias(f"{k}_{c}") for c in columns)) for k in ("a", "b"))
    unseen = (F.col("a_set") < F.col("b_set")) & (F.col("a_label") != F.col("b_label")) & ~F.arrays_overlap("a_earlier", "b_earlier")
    apart = left.join(right, (left["token"] == right["token"]) & unseen & near_enough(percent))
    return apart.select(F.col("a_set").alias("a"), F.col("b_set").alias("b")).distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, size: int = 4) -> DataFrame:
    """(id, n_shingles, component_id), one row per input row, in any order.

    Two documents link when their sets of `size`-word shingles have a Jaccard
    similarity of at least `percent` / 100. `component_id` is the smallest id
    reachable by links. Null texts and texts without words have no shingles and
    link with nothing, not even each other. Repeated rows link like copies.

    Documents with equal sets are one node of the join. Sets that share a prefix
    shingle are first compared with the smallest of them only, and the links
    found are joined into components. What is still apart is compared with a few
    other sets of each shingle. Then all remaining pairs that share a prefix
    shingle are compared, leaving out those already connected, so a group of
    many near copies needs few comparisons and no link is lost.

    Large intermediate tables are deleted as soon as what is needed of them has
    been written anew.
    """
    orders = Shared(docs.sparkSession, Orders(shingle_counts(docs, text_col, size), percent))
    signed = stored(signatures(docs, id_col, text_col, orders, size), "signatures")
    sets = stored(
        signed.where("`set` is not null")
        .groupBy("set")
        .agg(F.min(id_col).alias("least_id"), F.count(F.lit(1)).alias("size"), *(F.first(c).alias(c) for c in ("n", "prefix", "sketch"))),
        "sets",
    )
    members = stored(signed.select(id_col, "set", F.col("n").alias("n_shingles")), "members")
    discard(signed)
    shared = telling_prefixes(sets.select("set", F.explode("prefix").alias("token")))
    with_prefixes, sets = sets, stored(sets.drop("prefix"), "sets")
    discard(with_prefixes)

    facts = {k: sets.select(F.col("set").alias(k), F.col("n").alias(f"{k}_n"), F.col("sketch").alias(f"{k}_sketch")) for k in ("a", "b")}
    first = shared.where("`set` != lead").select(F.col("lead").alias("a"), F.col("set").alias("b")).distinct()
    first = stored(first.join(facts["a"], "a").join(facts["b"], "b").where(near_enough(percent)).select("a", "b"), "candidates")
    check = (docs, sets, id_col, text_col, orders, percent, size)
    groups = components(verified(first, *check))

    for pairs_of in (pairs_with_leads, all_pairs):
        rest = stored(pairs_of(open_prefixes(shared, sets, groups), percent), "candidates")
        if not rest.isEmpty():
            links = groups.select(F.col("node").alias("a"), F.col("label").alias("b")).where("a != b")
            groups = components(verified(rest, *check).unionByName(links))

    grouped = sets.select("set", "least_id", "size").join(groups, F.col("set") == F.col("node"), "left")
    grouped = grouped.where("size > 1 or label is not null").select("set", "least_id", F.coalesce("label", "set").alias("label"))
    least = grouped.groupBy("label").agg(F.min("least_id").alias("component_id"))
    ids = stored(grouped.join(least, "label").select("set", "component_id"), "components")
    return members.join(ids, "set", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", F.col(id_col)).alias("component_id")
    )


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, size: int = 5) -> DataFrame:
    """`docs` with the smallest id of each group of similar documents, columns unchanged."""
    found = similar_documents(named_texts(docs, id_col, text_col), "row", "text", percent, size)
    dropped = found.where("component_id != row").select("row", F.lit(False).alias("kept")).distinct()
    return without_rows(docs, stored(dropped, "near-copies"), id_col, text_col)
