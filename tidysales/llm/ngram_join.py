"""Near duplicates: groups of documents whose sets of word n-grams are alike.

The join works on distinct n-gram sets, so exact copies meet once whatever their number.

1. Count the n-grams of all documents in a table of fixed width.  It gives one order for
   all n-grams, rare ones first.  Any order gives right results; this one keeps n-grams that
   many documents share out of the prefixes.
2. Two sets with a Jaccard similarity of at least t share an n-gram among the first
   n - ceil(t * n) + 1 of each, so only these prefixes are joined, and of them only n-grams
   that occur in two different sets of similar size.
3. Each set is first compared with a few central sets per round.  Sets found alike need no
   further comparison with each other, so a large group of copies costs links in proportion
   to its size, not to its square.
4. Every pair that shares a prefix n-gram and is still in two groups is then compared, if
   its lengths and the n-gram's positions allow the similarity.  A pair is verified once, on
   the whole sets, after a bound on their halves.

Every side of a join here grows with the corpus, so sorted merges are asked for at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidysales.llm.components import connected_components
from tidysales.llm.encoded import bucketed
from tidysales.llm.stored import stored
from tidysales.llm.words import NOT_SPACE, in_parts, mix, read_words

#: Counters of the n-gram table (one byte each per task, two in the sum), and rows it travels in.
COUNTERS = 1 << 22
BLOCKS = 64
#: Bytes of each hash by which two whole sets are compared.
SET_BYTES = 6
#: Most rounds of comparing sets with a central one before the rest is compared pair by pair.
CENTRAL_ROUNDS = 6
#: A round that adds at most one link in so many is the last one of these.
SETTLED_FROM = 100
#: Central sets that a set is compared with in a round.
CENTRAL_SETS = 4


def _count_shingles(n: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            for words in read_words(batch.column(0), NOT_SPACE):
                some, counts = np.unique(words.shingles(n) & np.uint64(COUNTERS - 1), return_counts=True)
                total[some] = np.minimum(total[some] + counts, 255)
        blocks = total.reshape(BLOCKS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    return count


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_buffer(), np.uint8)
            totals[block] = totals[block] + part if block in totals else part.astype(np.uint32)
    packed = [np.minimum(t, 65535).astype(np.uint16).tobytes() for t in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])


def shingle_frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each counter occur in all texts, up to 65,535; always COUNTERS numbers."""
    schema = "block int, counts binary"
    parts = texts.mapInArrow(_count_shingles(n), schema).repartition("block").mapInArrow(_add_blocks, schema).collect()
    table = np.zeros((BLOCKS, COUNTERS // BLOCKS), np.uint16)
    for part in parts:
        table[part["block"]] = np.frombuffer(part["counts"], np.uint16)
    return table.reshape(-1)


def _document_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of each text; a text of fewer words is one n-gram."""
    for words in read_words(batch.column(1), NOT_SPACE):
        all_shingles = words.shingles(n)
        first = words.first.tolist()
        for i, (a, b) in enumerate(zip(first, first[1:])):
            if b - a >= n:
                yield words.rows.start + i, np.unique(all_shingles[a : b - n + 1])
            elif b > a:
                yield words.rows.start + i, np.array([words.whole(i)], np.uint64)
            else:
                yield words.rows.start + i, np.empty(0, np.uint64)


def _identity(shingles: np.ndarray) -> int:
    """64-bit hash of a set."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _prefixes(frequencies, n: int, percent: int):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = frequencies.value, set()
        for batch in in_parts(batches):
            sizes, ids, found = [], [], []
            for _, shingles in _document_sets(batch, n):
                size = len(shingles)
                sizes.append(size)
                same = _identity(shingles) if size else None
                ids.append(same)
                if not size or same in seen:
                    found.append(None)
                    continue
                seen.add(same)
                order = np.argsort(counts[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")
                found.append(shingles[order[: size - -(-size * percent // 100) + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["id", "n_shingles", "same", "prefix"],
            )

    return prefixes


def _packed(shingles: np.ndarray) -> bytes:
    """The leading SET_BYTES of each hash: two n-grams of a pair of sets hardly ever agree in them by chance."""
    return shingles.byteswap().view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    out = np.zeros((data.size // SET_BYTES, 8), np.uint8)
    out[:, :SET_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, SET_BYTES)
    return out.reshape(-1).view(np.uint64).byteswap()


def _whole_sets(n: int):
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [s for _, s in _document_sets(batch, n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_identity(s) for s in sets], pa.int64()), pa.array([_packed(s) for s in sets], pa.binary())], ["same", "shingles"]
            )

    return whole_sets


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, after a bound on the common n-grams of two halves."""
    needed = -(-percent * (len(a) + len(b)) // (100 + percent))
    middle = a[len(a) // 2]
    low_a, low_b = len(a) // 2, int(np.searchsorted(b, middle))
    if min(low_a, low_b) + min(len(a) - low_a, len(b) - low_b) < needed:
        return False
    return len(np.intersect1d(a, b, assume_unique=True)) >= needed


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                _alike(_unpacked(x.as_buffer()), _unpacked(y.as_buffer()), percent)
                for x, y in zip(batch.column(2), batch.column(3))
            ]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return verify


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike; sets lie in buckets by `same`, so the pairs go to them."""
    left = sets.select(F.col("same").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("same").alias("b"), F.col("shingles").alias("y"))
    pairs = pairs.hint("merge")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_verify(percent), "a long, b long")


def _possible(percent: int):
    """Whether two alike sets can have their first common n-gram at these places: length and position bounds.

    All common n-grams of the two stand at or after the first one in either set.
    """
    needed = F.ceil(percent * (F.col("l.n") + F.col("r.n")) / (100 + percent) - 1e-6)
    behind = F.least(F.col("l.n") - F.col("l.place"), F.col("r.n") - F.col("r.place"))
    return (100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n")) & (behind >= needed)


def group_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, the size of its n-gram set and the smallest id of its group.

    Documents are linked when 100 * common n-grams >= percent * n-grams of either, and a group
    is all documents that links reach.  Only groups are computed: documents already known to be in
    one group are not compared with each other, so not every link is found.  Words are split at ASCII white space, A-Z count as a-z.
    A text of fewer than n words is one n-gram.  A null or blank text has none and stays
    alone.  Other columns are not read.  Repeated ids keep one row each.  Sets are told apart
    by 64-bit hashes: among a thousand million different documents, two would be mistaken
    for copies with a probability of about 3 %.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(texts.select("text"), n))
    sets = stored(texts.mapInArrow(_prefixes(frequencies, n, percent), "id long, n_shingles long, same long, prefix array<long>"), "ngram-prefixes")

    prefix = sets.where("prefix is not null").select("same", F.col("n_shingles").cast("int").alias("n"), F.posexplode("prefix").alias("place", "token"))
    # a set goes on with an n-gram only if the next smaller or larger set that has it is close enough in size
    by_size = Window.partitionBy("token").orderBy("n")
    placed = prefix.repartition("token").distinct().withColumns({"smaller": F.lag("n").over(by_size), "larger": F.lead("n").over(by_size)})
    near = (100 * F.col("smaller") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("larger"))
    shared = stored(placed.where(near).drop("smaller", "larger"), "ngram-shared")

    chosen = sets.join(shared.select("same").distinct().hint("merge"), "same", "left_semi").groupBy("same").agg(F.min("id").alias("id"))
    chosen = stored(chosen.select("id"), "ngram-candidates").hint("merge")  # grows with the documents
    whole = texts.join(chosen, "id", "left_semi").mapInArrow(_whole_sets(n), "same long, shingles binary")
    whole = bucketed(whole, "same", "ngram_sets", lambda dealt: dealt.dropDuplicates(["same"]))

    groups = _merge(shared, whole, percent).hint("merge")
    joined = sets.select("id", "n_shingles", "same").join(groups, F.col("same") == F.col("node"), "left")
    joined = joined.select("id", "n_shingles", F.coalesce("component", "same").alias("group"))
    smallest = joined.where("group is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    return joined.join(smallest.hint("merge"), "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def _open(members: DataFrame) -> DataFrame:
    """The members of n-grams that still stand in two groups."""
    tokens = members.groupBy("token").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("token")
    return members.join(tokens.hint("merge"), "token", "left_semi")


def _merge(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all sets that are linked with another one."""
    weight = shared.groupBy("same").agg((F.count("*") / F.first("n")).alias("weight"))
    members = shared.join(weight.hint("merge"), "same").withColumn("group", F.col("same"))
    groups, tried, links, settled = None, None, 0, False
    for step in range(CENTRAL_ROUNDS + 1):
        members = bucketed(members, "token", "ngram_open", _open)
        if groups is not None and members.isEmpty():
            break
        if step < CENTRAL_ROUNDS and not settled:
            pairs = _with_central(members, percent, step)
        else:
            pairs = members.alias("l").join(members.alias("r"), "token").where("l.same < r.same and l.group <> r.group").where(_possible(percent))
            pairs = pairs.select(F.col("l.same").alias("a"), F.col("r.same").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "ngram-pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = stored(_links(pairs, sets, percent), "ngram-links")
        new = found.count()
        if groups is None:
            groups = connected_components(found)
        elif new:  # each known group goes on as a star, so only new links take further steps
            groups = connected_components(found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
        if settled or step == CENTRAL_ROUNDS:
            break
        links += new
        settled = new * SETTLED_FROM <= links
        if not new:
            continue
        members = members.drop("group").join(groups.hint("merge"), F.col("same") == F.col("node"), "left")
        members = members.withColumn("group", F.coalesce("component", "same")).drop("node", "component")
    return groups


def _with_central(members: DataFrame, percent: int, step: int) -> DataFrame:
    """A few pairs for each set: with the central sets that most of its prefix n-grams name.

    An n-gram names the set with the largest share of common n-grams in the first round, and
    any other one, by a hash that changes with the round, later.
    """
    key = F.col("weight") if step == 0 else F.xxhash64("same", F.lit(step)).cast("double")
    central = members.groupBy("token").agg(F.max(F.struct(key.alias("key"), "same", "group", "n", "place")).alias("c")).select("token", "c.*")
    near = members.alias("l").join(central.alias("r"), "token").where("l.group <> r.group").where(_possible(percent))
    votes = near.groupBy(F.col("l.same").alias("a"), F.col("r.same").alias("b")).count()
    first = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    best = votes.withColumn("place", F.row_number().over(first)).where(F.col("place") <= CENTRAL_SETS)
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

