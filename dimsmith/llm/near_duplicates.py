"""Near duplicates by an LSH forest over MinHash signatures.

A signature is split into several labels. All documents are sorted once by each label; documents that agree
in many leading values of a label stand side by side. The neighbours of a document that share at least
``MIN_DEPTH`` leading values are its candidates. In a crowded region the neighbours agree to a greater depth,
in a sparse one to a smaller, so the depth adapts to the region while the number of candidates stays in
proportion to the documents. Candidates whose signatures agree too little for the wanted similarity are
dropped first; the others become links only when their full shingle sets are similar enough.

A region with more documents than the neighbours reach may hold further links. Its documents are therefore
compared with all others of the region, and what the links so far have not joined is joined there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.llm.components import connected_components
from dimsmith.llm.ordering import numbered
from dimsmith.llm.storage import written
from dimsmith.llm.words import mix, shingles, steps, text_buffers, words

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TREES = 16
DEPTH = 5
MIN_DEPTH = 2
#: How many documents behind a document in a sorted order are compared with it.
NEIGHBOURS = 16
#: The same for a crowded region, whose documents are compared completely later on.
CROWDED_NEIGHBOURS = 3
#: How far, in standard deviations, signatures may agree less than the wanted similarity. A link is refused
#: by chance about once in 10^8.
SLACK = 5.6
#: Rows of a sorted order that one group of the neighbour search holds.
CHUNK = 50_000
#: Documents of a crowded region that one group of its comparison takes from either side.
BLOCK = 2_000
#: Shingles that such a group takes from either side, so that long documents make smaller groups.
BLOCK_SHINGLES = 1_000_000
#: A shingle in at most so many sets of a group is counted pair by pair, others by a product of matrices.
RARE = 64
#: Most document ids that are sent to every task at once.
MAX_BROADCAST_IDS = 2_000_000
#: Partners that each component tries in the rounds of confirming; the last round tries all.
ROUNDS = (2, 12, None)
#: Parts in which the partners of a component are ranked first, so that no task ranks all of a large one.
RANK_PARTS = 64

_MULTIPLIERS = np.random.RandomState(11).randint(1, 2**62, TREES * DEPTH).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = pa.schema([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("labels", pa.binary()), ("sketch", pa.binary())])


def _sets(texts: pa.Array, size: int):
    """For each run of texts: shingle hashes, the offset of each text's, and the texts' numbers."""
    data, offsets = text_buffers(texts)
    for a, b in steps(offsets):
        hashes, first = shingles(words(data[offsets[a]:offsets[b]], offsets[a:b + 1], lower=True), size)
        yield hashes, first, range(a, b)


def _sign(texts: pa.Array, size: int) -> list[pa.Array]:
    counts, ids, labels, sketches = [], [], [], []
    for hashes, first, texts_here in _sets(texts, size):
        full = np.flatnonzero(np.diff(first))
        least = np.zeros((len(texts_here), TREES * DEPTH), dtype=">u4")
        if len(full):
            for k, a in enumerate(_MULTIPLIERS):
                least[full, k] = np.minimum.reduceat(hashes * a, first[full]) >> np.uint64(32)
        for i in range(len(texts_here)):
            own = np.unique(hashes[first[i]:first[i + 1]])
            counts.append(len(own))
            ids.append(np.array([own.sum(), mix(own).sum()], np.uint64).tobytes() if len(own) else None)
            labels.append(least[i].tobytes() if len(own) else None)
            sketches.append(least[i].astype(np.uint8).tobytes() if len(own) else None)  # the lowest byte of each value
    return [pa.array(counts, pa.int64()), *(pa.array(x, pa.binary()) for x in (ids, labels, sketches))]


def signatures(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, number of different shingles, an id that equal sets share, the forest's labels, and a short form of them."""
    def sign(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_sign(batch.column(text), size)],
                                             ["doc_id", *_SIGNATURE.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(sign, f"doc_id {kind}, n_shingles bigint, set_id binary, labels binary, sketch binary")


def candidates(signed: DataFrame) -> DataFrame:
    """Pairs a < b of neighbours in the sorted orders."""
    trees = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), F.substring("labels", 4 * DEPTH * t + 1, 4 * DEPTH).alias("label"))
                                for t in range(TREES)]))
    rows = signed.select("doc_id", trees.alias("x")).select("doc_id", "x.*")
    placed = numbered(rows, F.col("tree"), F.col("label"), F.col("doc_id"), purpose="forest")
    # A row is also in the chunk before its own if it is a neighbour of that chunk's last rows.
    chunk = F.explode(F.array_distinct(F.array(F.floor(F.col("place") / CHUNK), F.floor((F.col("place") - NEIGHBOURS) / CHUNK))))
    placed = placed.withColumn("chunk", chunk)
    window = Window.partitionBy("chunk").orderBy("place")
    start = F.concat(F.col("tree").cast("string").cast("binary"), F.substring("label", 1, 4 * MIN_DEPTH))
    placed = placed.select("doc_id", "chunk", "place", start.alias("start"))
    for k in range(1, NEIGHBOURS + 1):
        near = F.when(F.lead("start", k).over(window) == F.col("start"), F.lead("doc_id", k).over(window))
        placed = placed.withColumn(f"near{k}", near)
    # The first document of a region joins those that are near it, but have many others in between.
    region = Window.partitionBy("chunk", "start")
    placed = placed.withColumn("near0", F.min("doc_id").over(region)).withColumn("crowded", F.count("*").over(region) > NEIGHBOURS + 1)
    placed = placed.withColumns({f"near{k}": F.when(~F.col("crowded"), F.col(f"near{k}")) for k in range(CROWDED_NEIGHBOURS + 1, NEIGHBOURS + 1)})
    near = F.array_compact(F.array(*[f"near{k}" for k in range(NEIGHBOURS + 1)]))
    pairs = placed.select("doc_id", F.explode(near).alias("other")).where("doc_id != other")
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def _least_alike(percent: int) -> float:
    """How many values of two signatures agree at least if the sets are similar enough."""
    values, share = TREES * DEPTH, percent / 100
    return values * share - SLACK * (values * share * (1 - share)) ** 0.5


def plausible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar by their sizes and signatures, with ``alike``: how many values agree."""
    values, least = TREES * DEPTH, _least_alike(percent)

    def compare(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, values) for c in ("sa", "sb"))
            alike = (left == right).sum(axis=1)
            table = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.int64())], ["a", "b", "alike"])
            yield table.filter(pa.array(alike >= least))

    kind = pairs.schema["a"].dataType.simpleString()
    for end in "ab":
        pairs = pairs.join(signed.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"n{end}"), F.col("sketch").alias(f"s{end}")), end)
    sized = pairs.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    return sized.select("a", "b", "sa", "sb").mapInArrow(compare, f"a {kind}, b {kind}, alike bigint")


def _in_common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common, from the values that stand in more than one set."""
    n = len(sets)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # The sets of each value side by side, values of few sets first.
    row = np.repeat(np.arange(n), [len(x) for x in sets])[np.lexsort((column, count[column]))]
    count = np.sort(count)
    first = np.cumsum(count) - count
    both = np.zeros((n, n), np.float32)
    for c in range(2, RARE + 1):
        a, b = np.searchsorted(count, (c, c + 1))
        step = max(1, 2_000_000 // c ** 2)
        for k in range(a, b, step):
            here = row[first[k]:first[k] + c * min(step, b - k)].reshape(-1, c)
            np.add.at(both.reshape(-1), (here[:, :, None] * n + here[:, None]).reshape(-1), np.float32(1))
    for k in range(np.searchsorted(count, RARE + 1), len(count), 1024):
        often = count[k:k + 1024]
        block = np.zeros((n, len(often)), np.float32)
        block[row[first[k]:first[k] + often.sum()], np.repeat(np.arange(len(often)), often)] = 1
        both += block @ block.T
    return both


def linking_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join all which chains of similar sets join: fewer than there are sets.

    Pairs with the same ``side`` are left out, as these are joined already. All sets are compared with each other.
    """
    n, size = len(sets), np.array([len(x) for x in sets], np.float32)
    both = _in_common(sets)
    similar = np.empty((n, n), bool)
    for i in range(n):
        similar[i] = 100 * both[i] >= percent * (size[i] + size - both[i])
    left, pairs = np.ones(n, bool), []
    while left.any():
        reached = np.array([left.argmax()])
        left[reached] = False
        while len(reached):
            near = similar[reached] & left
            new = np.flatnonzero(near.any(axis=0))
            pairs += zip(reached[near[:, new].argmax(axis=0)].tolist(), new.tolist())
            left[new] = False
            reached = new
    return [(i, j) for i, j in pairs if side[i] != side[j]]


def _groups(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """``doc_id``, ``side`` and ``group``: documents of a region with different sides meet in at least one group.

    The main component and the rest of a region are each cut into blocks. A group holds a block of either, or two
    blocks of the rest, so it stays small however many documents there are. A small region is one group.
    """
    group = lambda i, j: F.struct(F.xxhash64("region", i, j).alias("group"), F.col("part").alias("side"))
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    each = lambda n, to: F.transform(F.sequence(F.lit(0), F.col(n) - 1), to)
    # Blocks of the rest count from -1 downwards where they meet one of the main component.
    groups = F.when(F.col("small"), F.array(group(F.lit(-1), F.lit(-1)))).when(
        F.col("part") == F.col("main"), each("n_rest", lambda j: group(own("n_main"), -1 - j))).otherwise(F.concat(
            each("n_main", lambda i: group(i, -1 - own("n_rest"))),
            each("n_rest", lambda j: group(F.least(j, own("n_rest")), F.greatest(j, own("n_rest"))))))
    return rows.join(crowded, "region").select("doc_id", F.explode(groups).alias("g")).select("doc_id", "g.*")


def crowded_links(docs: DataFrame, signed: DataFrame, component: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Links between different components, from all regions with more documents than the neighbours reach.

    A region's largest component is compared with the others, and these among each other, in groups of bounded
    size, so a region is never held by one task. A group compares full shingle sets on the spot and returns only
    links that join components: no more than it has documents, however many pairs are similar.
    """
    starts = F.explode(F.array(*[F.xxhash64(F.lit(t), F.substring("labels", 4 * DEPTH * t + 1, 4 * MIN_DEPTH)) for t in range(TREES)]))
    rows = signed.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.xxhash64(F.coalesce("component", "doc_id")).alias("part"), "n_shingles", starts.alias("region"))
    crowded = rows.groupBy("region", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("values")).groupBy("region").agg(
        F.sum("n").alias("n"), F.sum("values").alias("values"), F.count("*").alias("parts"), F.max(F.struct("n", "part", "values")).alias("main")).where(
        (F.col("n") > NEIGHBOURS + 1) & (F.col("parts") > 1))
    blocks = lambda n, values: F.greatest(F.ceil(n / BLOCK), F.ceil(values / BLOCK_SHINGLES), F.lit(1)).cast("int")
    n, values, main = F.col("n"), F.col("values"), F.col("main")
    crowded = written(crowded.select("region", main["part"].alias("main"), (blocks(n, values) == 1).alias("small"),
                                     blocks(main["n"], main["values"]).alias("n_main"),
                                     blocks(n - main["n"], values - main["values"]).alias("n_rest")), "crowded")
    rows = written(_groups(rows, crowded), "crowded-groups")
    sets = _shingle_sets(docs, rows.select("doc_id"), text, size)

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            number = table.column("group").to_numpy()
            last = int(np.searchsorted(number, number[-1])) if len(number) else 0
            yield from within(table.slice(0, last))
            rest = table.slice(last)  # the last group may go on in the next batch
        if rest is not None:
            yield from within(rest)

    def within(table):
        number, side = (table.column(c).to_numpy() for c in ("group", "side"))
        edges = np.concatenate(([0], np.flatnonzero(np.diff(number)) + 1, [len(number)]))
        for start, end in zip(edges[:-1], edges[1:]):
            if start < end and (side[start:end] != side[start]).any():
                here = table.slice(start, end - start)
                found = linking_pairs([np.frombuffer(x.as_buffer(), np.uint64) for x in here.column("set")], side[start:end], percent)
                if found:
                    ids = here.column("doc_id").combine_chunks()
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(k)) for k in zip(*found)], ["x", "y"])

    kind = signed.schema["doc_id"].dataType.simpleString()
    found = rows.join(sets, "doc_id").select("group", "side", "doc_id", "set").repartition("group").sortWithinPartitions("group").mapInArrow(
        compare, f"x {kind}, y {kind}")
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have at least ``percent`` percent of their union in common."""
    def keep(batches):
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("set_a", "set_b"))
            good = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = pairs.select("a", "b").join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(keep, f"a {kind}, b {kind}")


def _shingle_sets(docs: DataFrame, ids: DataFrame, text: str, size: int) -> DataFrame:
    """doc_id and shingle set of every document in ``ids``."""
    paired = written(ids.distinct(), "paired")
    if paired.count() <= MAX_BROADCAST_IDS:
        paired = F.broadcast(paired)  # else the texts are shuffled to their ids

    def shingle_sets(batches):
        for batch in batches:
            sets = [np.unique(hashes[first[i]:first[i + 1]]).tobytes() for hashes, first, here in _sets(batch.column(text), size)
                    for i in range(len(here))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "set"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return written(docs.select("doc_id", text).join(paired, "doc_id", "left_semi").mapInArrow(
        shingle_sets, f"doc_id {kind}, set binary"), "sets")


def _apart(pairs: DataFrame, component: DataFrame | None) -> DataFrame:
    """The pairs between different components, with these as ``ca`` and ``cb``; others have nothing to add."""
    left = pairs.select("*", F.col("a").alias("ca"), F.col("b").alias("cb"))
    if component is None:
        return left
    for end in ("a", "b"):
        near = component.select(F.col("node").alias(end), F.col("component").alias(f"_{end}"))
        left = left.join(near, end, "left").withColumn(f"c{end}", F.coalesce(f"_{end}", f"c{end}")).drop(f"_{end}")
    return left.where("ca != cb")


def _first_partners(pairs: DataFrame, end: str, most: int) -> DataFrame:
    """``pairs`` with ``first_<end>``: whether a pair is among the ``most`` that agree best of its component.

    Only pairs that are first in their part of a component are ranked in all of it.
    """
    order = [F.desc("alike"), "a", "b"]
    part = F.pmod(F.xxhash64("a", "b"), F.lit(RANK_PARTS))
    ranked = pairs.withColumn("_part", part).withColumn("_rank", F.row_number().over(Window.partitionBy(end, "_part").orderBy(*order)))
    ranked = ranked.withColumn("_part", F.when(F.col("_rank") > most, F.col("_part")))
    place = F.row_number().over(Window.partitionBy(end, "_part").orderBy(*order))
    return ranked.withColumn(f"first_{end}", F.col("_part").isNull() & (place <= most)).drop("_part", "_rank")


def near_duplicates(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document: the smallest doc_id it is linked to by a chain.

    Shingles are ``size`` words in a row, A-Z taken as a-z; a shorter text is one shingle. A null or empty
    text has none and is linked with nothing. Documents with equal sets are linked without a search, and
    only one of them takes part in it.
    """
    signed = written(signatures(docs, text, size), "signatures")
    unique = written(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "labels", "sketch")]), "unique-sets")
    pairs = written(plausible(candidates(unique), unique, percent), "candidates")
    sets = _shingle_sets(docs, pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct()), text, size)

    links, component = None, None
    for most in ROUNDS:
        left = _apart(pairs, component)
        if most:
            tried = written(_first_partners(_first_partners(left, "ca", most), "cb", most).where("first_ca OR first_cb").select("a", "b", "alike"), "tried")
        else:
            tried = written(left.select("a", "b", "alike"), "tried")
        found = written(_similar(tried, sets, percent), "similar")
        links = found if links is None else links.union(found)
        pairs = written(pairs.join(tried.select("a", "b"), ["a", "b"], "left_anti"), "untried")
        component = written(connected_components(links), "components")

    further = written(crowded_links(docs, unique, component, text, size, percent), "crowded-links")
    if not further.isEmpty():
        component = written(connected_components(links.union(further)), "components")
    groups = unique.select("set_id", F.col("doc_id").alias("node")).join(component, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component"))
    return signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
