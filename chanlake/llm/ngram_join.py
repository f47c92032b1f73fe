"""Near-duplicate groups by an exact Jaccard join on word shingles.

Two texts link when their sets of word shingles have a Jaccard similarity of at
least ``percent``. The join is a T-occurrence search: a partner of a text must
occur in at least T of the inverted lists of the text's shingles.

* Texts with equal sets are one node from the start.
* A partner must occur in one of the shortest n - T + 1 lists, so only these are
  built across the cluster. Which lists are long is known from a count over all
  texts; that order affects the work, never the result.
* Members of a list are first searched from one member, the least edited one and
  then one drawn at random, which joins large groups of copies without trying
  their pairs. Then only members that are not yet connected are tried with each
  other.
* Each set has a sketch with at least as many bits as shingles, which tell whether
  an odd number of its shingles fall on them. Two sketches, folded to one length,
  differ in no more bits than the sets differ in shingles, so pairs with too many
  are left out without being searched.
* Each query's overlaps are counted by DivideSkip over the inverted lists of its
  candidates: the short lists are merged with a heap, the long ones probed by
  binary search.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm.components import components
from chanlake.llm.words import chunks, hash_words, mix, white_space_gaps
from chanlake.sources.workspace import materialize

LONG_LIST_SHARE = 2000
LEAST_LONG_LIST = 20
DRAWS = 2
BROADCAST_PAIRS = 250_000
BUFFERED_SHINGLES = 1 << 21
SEARCHED_AT_ONCE = 64
LEAST_SKETCH_BITS = 512
MOST_CARRIED_BITS = 1 << 15
ROWS_AT_ONCE = 500


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """Each text's sorted set of shingle hashes.

    Words are runs of anything but white space, A-Z in lower case. A text with
    fewer words than a shingle has its whole sequence as one; without words the
    set is empty.
    """
    factors = np.cumprod(np.full(words, 0xD1342543DE82EF95, np.uint64), dtype=np.uint64)
    sets = []
    for start, end in chunks(texts):
        hashes, rows, _ = hash_words(texts[start:end], white_space_gaps())
        edges = np.searchsorted(rows, np.arange(end - start + 1))
        for a, b in zip(edges, edges[1:], strict=False):
            n = max(b - a - words + 1, min(b - a, 1))
            total = np.full(n, b - a if b - a < words else words, np.uint64)
            for k in range(min(words, b - a)):
                total += hashes[a + k : a + k + n] * factors[k]
            sets.append(np.unique(mix(total).view(np.int64)))
    return sets


def least_overlap(x: int, y: int, percent: int) -> int:
    """T: the least number of common shingles of two linked sets of these sizes."""
    return -(-percent * (x + y) // (100 + percent))


def divide_skip(lists: list[list[int]], needed: dict[int, int]) -> list[int]:
    """The candidates that occur in at least ``needed[candidate]`` of the sorted lists."""
    lists = sorted((x for x in lists if x), key=len)
    least = min(needed.values(), default=1)
    long = max(0, min(least - 1, len(lists)))
    short, probed = lists[: len(lists) - long], lists[len(lists) - long :]
    found = []
    for candidate, run in groupby(heapq.merge(*short)):
        count = sum(1 for _ in run)
        for left, probe in zip(range(len(probed), 0, -1), probed, strict=True):
            if count >= needed[candidate] or count + left < needed[candidate]:
                break
            at = bisect_left(probe, candidate)
            count += at < len(probe) and probe[at] == candidate
        if count >= needed[candidate]:
            found.append(candidate)
    return found


def search(query: np.ndarray, candidates: list[np.ndarray], percent: int) -> list[int]:
    """Which of the candidate sets link with the query, counted over their inverted lists."""
    shingles = np.concatenate(candidates)
    owners = np.repeat(np.arange(len(candidates)), [len(c) for c in candidates])
    order = np.argsort(shingles, kind="stable")  # within a list, candidates stay in order
    shingles, owners = shingles[order], owners[order]
    edges = zip(np.searchsorted(shingles, query), np.searchsorted(shingles, query, "right"), strict=True)
    lists = [owners[start:end].tolist() for start, end in edges if start < end]
    return divide_skip(lists, {i: least_overlap(len(query), len(c), percent) for i, c in enumerate(candidates)})


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``, so that few texts and sets are in memory together."""
    for batch in batches:
        yield from (batch.slice(start, ROWS_AT_ONCE) for start in range(0, batch.num_rows, ROWS_AT_ONCE))


def _sets_of(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return shingle_sets(batch["text"].to_pylist(), words)


def _set_id(shingles: np.ndarray) -> int:
    """Names a set: equal sets have equal numbers."""
    return int(mix(mix(shingles.view(np.uint64)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per slot: the parity of the shingles that fall on it. Slots are a power of two, no fewer than shingles."""
    bits = max(LEAST_SKETCH_BITS, 1 << len(shingles).bit_length())
    slots = (shingles.view(np.uint64) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=bits) & 1).astype(np.uint8)).tobytes()


def fold(sketch: bytes, size: int) -> np.ndarray:
    """The set's sketch of ``size`` bytes, from a longer one."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.int64).reshape(-1, size // 8), axis=0)


def carried_sketch(sketch: bytes, shingles: int) -> np.ndarray:
    """The sketch of a large set with over half as many bits as shingles, at most ``MOST_CARRIED_BITS``.

    Two unrelated sets differ in half of these bits, which is more than linked
    ones can. Sets for which ``LEAST_SKETCH_BITS`` are enough have none.
    """
    bits = min(1 << (shingles // 2).bit_length(), MOST_CARRIED_BITS)
    return fold(sketch, bits // 8) if bits > LEAST_SKETCH_BITS else np.array([], np.int64)


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ once the longer one is folded to the length of the other."""
    size = min(len(a), len(b))
    return int(np.bitwise_count((fold(a, size) ^ fold(b, size)).view(np.uint64)).sum())


def _long_lists(documents: DataFrame, words: int) -> dict[int, int]:
    """Shingles of more than one text in ``LONG_LIST_SHARE``, and in about how many.

    Every task counts all its texts' shingles and passes on those it met twice.
    No more than ``LONG_LIST_SHARE`` times a text's mean number of shingles can
    be so frequent, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _small(batches):
            held += _sets_of(batch, words)
            size += sum(map(len, held[-batch.num_rows :]))
            if size > BUFFERED_SHINGLES:
                yield repeated(held)
                held, size = [], 0
        if held:
            yield repeated(held)

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingles[n > 1]), pa.array(n[n > 1].astype(np.int64))], ["shingle", "n"])

    limit = max(LEAST_LONG_LIST, documents.count() // LONG_LIST_SHARE)
    totals = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {r.shingle: r.n for r in totals.filter(F.col("n") > limit).collect()}


def near_duplicate_groups(
    spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80, id_: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` per row: the least id reachable by links.

    Null, empty and wordless texts have no shingles and are alone: their
    component is their own id. Rows with equal sets are in one component, so
    repeated rows are too; null ids count as the largest. No documents, no rows.
    """
    texts = documents.select(F.col(f"`{id_}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    frequent = _long_lists(texts, words)
    ranked = sorted(frequent, key=lambda s: (frequent[s], s))
    known = np.array(sorted(ranked), np.int64)
    rank = np.array([r for _, r in sorted(zip(ranked, range(1, len(ranked) + 1), strict=True))], np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            ids, sizes, sketches, prefixes = [], [], [], []
            for shingles in _sets_of(batch, words):
                late = np.zeros(len(shingles), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    late = np.where(known[at] == shingles, rank[at], 0)
                n = len(shingles)
                short = n + percent * -n // 100 + 1  # a partner shares percent % of n at least
                ids.append(_set_id(shingles))
                sizes.append(n)
                sketches.append(parity_sketch(shingles))
                prefixes.append(shingles[np.lexsort((shingles, late))[:short]])
            folded = [fold(s, LEAST_SKETCH_BITS // 8) for s in sketches]
            carried = [carried_sketch(s, n) for s, n in zip(sketches, sizes, strict=True)]
            lists = [pa.array(sketches, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in (folded, carried, prefixes))]
            columns = [batch["doc_id"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n_shingles", "sketch", "folded", "carried", "short"])

    id_type = documents.schema[id_].dataType.simpleString()
    columns = f"doc_id {id_type}, node long, n_shingles long, sketch binary, folded array<long>, carried array<long>, short array<long>"
    described = texts.mapInArrow(describe, columns)
    rows = materialize(spark, described, "shingles")
    sets = rows.filter("n_shingles > 0").groupBy("node")
    described = [F.first(c).alias(name) for c, name in (("n_shingles", "size"), *((c, c) for c in ("sketch", "folded", "carried")))]
    nodes = sets.agg(F.min("doc_id").alias("first"), *described)
    nodes = materialize(spark, nodes, "nodes")
    postings = sets.agg(F.first("n_shingles").alias("size"), F.first("short").alias("short"))
    postings = postings.select("node", "size", F.posexplode("short").alias("place", "shingle"))
    members = F.count("*").over(Window.partitionBy("shingle"))  # one sort of the postings; a long list may go to disk
    lists = materialize(spark, postings.withColumn("members", members).filter("members > 1"), "lists")

    none = spark.range(0)
    joined = none.select(F.col("id").alias("node"), F.col("id").alias("root"))
    tried = none.select(F.col("id").alias("tried_a"), F.col("id").alias("tried_b"))
    for draw in range(DRAWS + 1):
        left = lists if draw == 0 else lists.filter("members > 2")  # of two members, the only pair has been tried
        members = left.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
        pairs = _drawn_pairs(members, draw, percent) if draw < DRAWS else _open_pairs(members, nodes, percent)
        pairs = pairs.join(tried, (F.col("a") == F.col("tried_a")) & (F.col("b") == F.col("tried_b")), "left_anti")
        pairs = materialize(spark, _alike(pairs, nodes, percent), "pairs")
        tried = tried.unionByName(pairs.select("a.node", "b.node").toDF("tried_a", "tried_b"))
        links = materialize(spark, _search_pairs(texts, pairs, words, percent), "links")
        if not links.isEmpty():
            joined = components(spark, links.unionByName(joined.toDF("a", "b")))
    least = nodes.join(joined, "node", "left").groupBy(F.coalesce("root", "node").alias("root")).agg(F.min("first").alias("component_id"))
    named = nodes.join(joined, "node", "left").select("node", F.coalesce("root", "node").alias("root")).join(least, "root")
    return rows.join(named.select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


_MEMBER = ("node", "size", "place", "root")


def _drawn_pairs(members: DataFrame, draw: int, percent: int) -> DataFrame:
    """Each list's members with one of them, unless already connected.

    First it is a member with the fewest rare shingles, which most copies
    resemble more than they do each other; then any, drawn by a hash.
    """
    lot = F.struct(F.col("place") if draw == 0 else F.lit(0), F.xxhash64("node", "shingle", F.lit(draw)))
    drawn = members.groupBy("shingle").agg(F.min_by(F.struct(*_MEMBER), lot).alias("y"))
    return _distinct(members.select("shingle", F.struct(*_MEMBER).alias("x")).join(drawn, "shingle").filter(_reachable(percent)))


def _open_pairs(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs within lists whose members are not connected yet.

    Lists are split into bands of sizes, each ``percent`` of the one above, so that
    a member meets only those of its own band and the next lower one. Sketches go
    along, so that the join emits few pairs in vain: one of ``LEAST_SKETCH_BITS``,
    and for large sets a longer one, compared where the first allows a link.
    """
    open_ = members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    band = F.floor(F.log("size") / F.log(F.lit(100 / min(percent, 99)))).alias("band")
    open_members = members.join(open_.select("shingle"), "shingle").join(nodes.select("node", "folded", "carried"), "node")
    right = open_members.select("shingle", band, F.struct(*_MEMBER, "folded", "carried").alias("y"))
    left = right.select("shingle", F.explode(F.array("band", F.col("band") - 1)).alias("band"), F.col("y").alias("x"))
    larger = F.struct("x.size", "x.node") > F.struct("y.size", "y.node")
    most = (F.col("x.size") + F.col("y.size")) * (100 - percent)
    differing = sum(F.bit_count(F.col("x.folded")[i].bitwiseXOR(F.col("y.folded")[i])) for i in range(LEAST_SKETCH_BITS // 64))
    alike = (differing * (100 + percent) <= most) & (F.expr(_CARRIED_DIFFER) * (100 + percent) <= most)
    return _distinct(left.join(right, ["shingle", "band"]).filter(larger & _reachable(percent) & alike))


# In how many bits the longer sketches differ; the larger set's may be twice as long and is then folded.
# 0 where the smaller set has none or the lengths are further apart.
_CARRIED_DIFFER = """
    if(size(y.carried) = 0 or size(x.carried) > 2 * size(y.carried), 0,
       aggregate(sequence(0, size(y.carried) - 1), 0, (n, i) -> n + bit_count(
           x.carried[i] ^ y.carried[i] ^ if(size(x.carried) > size(y.carried), x.carried[i + size(y.carried)], 0L))))
"""


def _reachable(percent: int) -> Column:
    """Whether members x and y of a list are not connected yet and can still reach T.

    In the first list that two nodes share, what follows in the shorter rest is
    all that they can have in common.
    """
    x, y = F.col("x"), F.col("y")
    rest = F.least(x["size"] - x["place"], y["size"] - y["place"])
    return (x["root"] != y["root"]) & (rest * (100 + percent) >= (x["size"] + y["size"]) * percent)


def _distinct(pairs: DataFrame) -> DataFrame:
    """The distinct pairs of members x and y, as nodes a < b."""
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _alike(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches allow a link, each node with its first document.

    Linked sets of x and y shingles differ in at most x + y - 2 T of them.
    """

    @F.pandas_udf("long")
    def differing(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([differing_bits(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")

    for side in ("a", "b"):
        described = nodes.select(F.col("node").alias(side), F.struct("node", "first").alias(f"{side}_node"), *[F.col(c).alias(f"{side}_{c}") for c in ("size", "sketch")])
        pairs = pairs.join(described, side)
    most = (F.col("a_size") + F.col("b_size")) * (100 - percent)
    alike = pairs.filter(differing("a_sketch", "b_sketch") * (100 + percent) <= most)
    return alike.select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))


def _search_pairs(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among candidate pairs, by searching each query's candidates.

    A query with many candidates is searched in blocks that any task can take.
    """
    pairs = pairs.withColumn("query", F.col("a.node"))
    blocks = pairs.groupBy("query").agg(F.ceil(F.count("*") / SEARCHED_AT_ONCE).alias("blocks")).filter("blocks > 1")
    block = F.pmod(F.xxhash64("b.node"), F.coalesce("blocks", F.lit(1)))
    candidates = pairs.join(blocks, "query", "left").withColumn("block", block)
    wanted = candidates.select("query", "block", "b").unionByName(candidates.select("query", "block", F.col("a").alias("b")).distinct())
    wanted = wanted.select("query", "block", "b.node", F.col("b.first").alias("doc_id"))
    if pairs.count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)  # else the join shuffles all texts
    rows = texts.alias("texts").join(wanted.alias("wanted"), F.col("wanted.doc_id").eqNullSafe(F.col("texts.doc_id"))).select("query", "block", "node", "text")
    rows = rows.repartition("query", "block").sortWithinPartitions("query", "block", F.col("query") != F.col("node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, own, nodes, sets = None, None, [], []

        def found() -> pa.RecordBatch:
            linked = search(own, sets, percent) if sets else []
            return pa.RecordBatch.from_arrays([pa.array([query] * len(linked), pa.int64()), pa.array([nodes[i] for i in linked], pa.int64())], ["a", "b"])

        for batch in _small(batches):
            for q, node, shingles in zip(batch["query"].to_pylist(), batch["node"].to_pylist(), _sets_of(batch, words), strict=True):
                if _set_id(shingles) != node:  # another text under a repeated id
                    continue
                if q == node:
                    if sets:
                        yield found()
                    query, own, nodes, sets = q, shingles, [], []
                    continue
                nodes.append(node)
                sets.append(shingles)
                if len(sets) == SEARCHED_AT_ONCE:
                    yield found()
                    nodes, sets = [], []
        if sets:
            yield found()

    return rows.mapInArrow(run, "a long, b long")


def representatives(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies, and of each group the one with the least id.

    All columns stay as they are. Documents without words are alone and stay.
    Ids may be null or repeated: each row is decided by its own text. Null ids
    count as the largest, and of equal ids any one row stays.
    """
    id_column = F.col(f"`{id_}`")
    row = F.struct(id_column.isNull().alias("unnamed"), id_column.alias("id"), F.monotonically_increasing_id().alias("number"))
    document = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    stored = materialize(spark, documents.select(row.alias("row"), document.alias("document")), "numbered")  # numbers hold once written
    texts = stored.select("row", F.col("document").getField(text).alias("text"))
    groups = near_duplicate_groups(spark, texts, words, percent, "row")
    dropped = groups.filter(F.col("doc_id.number") != F.col("component_id.number")).select(F.col("doc_id.number").alias("dropped"))
    return stored.join(dropped, F.col("row.number") == F.col("dropped"), "left_anti").select("document.*")
