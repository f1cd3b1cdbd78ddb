"""Language-model scoring with word classes (a Brown class bigram model).

P(word | previous word) = P(class | previous class) * P(word | class). Words are put into classes by exchange
clustering: each word moves to the class where it raises the likelihood of the corpus most. The most frequent ones
are exchanged one by one until few move. They settle what the classes are; then Spark counts the classes around all
other frequent words and moves these at once, in rounds over the whole training text. Only rare words, which show
too few neighbours to tell, belong to classes by their last letter; their counts stay distributed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.llm.storage import written
from dimsmith.llm.words import steps, text_buffers, words

#: About how many words have a class by their neighbours, and a count that every task has at hand.
FREQUENT = 65_536
#: Of these, the words that are exchanged one by one.
CLUSTERED = 1_000
#: Rounds in which all others are exchanged at once.
ROUNDS = 2
CLASSES = 40
OPEN_CLASSES = 12
SWEEPS = 4


def _lower_words(texts):
    data, offsets = text_buffers(texts)
    for a, b in steps(offsets):
        yield words(data[offsets[a]:offsets[b]], offsets[a:b + 1], lower=True), a, b


def frequent_words(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Hashes of the most frequent words, most frequent first: at most ``FREQUENT``.

    All words are counted, so the result does not depend on how the texts are dealt to tasks. The least count that
    a word needs is found from how many words have each count, rounded down to seven binary digits.
    """
    def count(batches):
        for batch in batches:
            found = [w.hash for w, _, _ in _lower_words(batch.column(text))]
            hashes, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["h", "n"])

    total = written(docs.select(text).mapInArrow(count, "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n")), "word-counts")
    level = F.expr("n - n % CAST(pow(2, greatest(length(bin(n)) - 7, 0)) AS BIGINT)")
    least, room = 1 << 62, FREQUENT
    for r in total.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        room -= r["n"]
        if room < 0:
            break
        least = r["level"]
    rows = total.where(F.col("n") >= least).collect()
    return np.array([r["h"] for r in sorted(rows, key=lambda r: (-r["n"], r["h"]))], dtype=np.int64).view(np.uint64)


class Vocabulary:
    """Maps words to symbols: clustered words, then one per open class, then the end of a text."""

    def __init__(self, hashes: np.ndarray, clustered: int = CLUSTERED):
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.n = len(hashes)
        self.clustered = min(clustered, self.n)
        self.end = self.clustered + OPEN_CLASSES

    def symbols(self, found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word its rank among the frequent ones (or -1), its symbol, and its open class."""
        rank = np.full(len(found.hash), -1)
        if self.n:
            at = np.minimum(np.searchsorted(self.sorted, found.hash), self.n - 1)
            rank = np.where(self.sorted[at] == found.hash, self.order[at], -1)
        kind = (found.data[found.end - 1] | 32).astype(np.int64) % OPEN_CLASSES
        return rank, np.where((rank >= 0) & (rank < self.clustered), rank, self.clustered + kind), kind

    def with_ends(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The symbols with an end behind each text's words."""
        return np.insert(symbols, first[1:], self.end)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each symbol, from how often symbol j follows symbol i. The last symbol has a class of its own."""
    n = len(pairs)
    place = np.minimum(np.argsort(np.argsort(-pairs.sum(axis=1), kind="stable"), kind="stable"), classes - 2)
    place[-1] = classes - 1
    member = np.eye(classes)[place]
    to, of = pairs @ member, pairs.T @ member  # what follows a symbol and what stands before it, by class
    joint = member.T @ to
    plogp = lambda x: x * np.log(np.maximum(x, 1e-300))
    for _ in range(sweeps):
        moved = 0
        for w in np.argsort(-pairs.sum(axis=1), kind="stable"):
            if w == n - 1 or not (to[w].any() or of[w].any()):
                continue
            a, own = place[w], pairs[w, w]
            after, before = to[w].copy(), of[w].copy()
            after[a] -= own
            before[a] -= own
            joint[a] -= after
            joint[:, a] -= before
            joint[a, a] -= own
            row, column = joint.sum(axis=1), joint.sum(axis=0)
            gain = (plogp(joint + after) - plogp(joint)).sum(axis=1) + (plogp(joint + before[:, None]) - plogp(joint)).sum(axis=0)
            corner = np.diag(joint)  # counted twice above, and still without the symbol following itself
            gain += (plogp(corner + after + before + own) - plogp(corner + after) - plogp(corner + before) + plogp(corner))
            gain -= plogp(row + after.sum() + own) - plogp(row) + plogp(column + before.sum() + own) - plogp(column)
            c = int(np.argmax(gain[:-1]))
            if gain[c] <= gain[a] + 1e-9:
                c = a
            joint[c] += after
            joint[:, c] += before
            joint[c, c] += own
            if c != a:
                moved += 1
                place[w] = c
                to[:, a] -= pairs[:, w]
                to[:, c] += pairs[:, w]
                of[:, a] -= pairs[w]
                of[:, c] += pairs[w]
        if moved <= n // 200:
            break
    return place


def _counted(docs: DataFrame, vocabulary: Vocabulary, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the frequent words, and of each two symbols in a row; texts begin behind an end."""
    size = vocabulary.end + 1

    def count(batches):
        for batch in batches:
            single, double = np.zeros(vocabulary.n + 1, np.int64), np.zeros(size * size, np.int64)
            for found, _, _ in _lower_words(batch.column(text)):
                rank, symbol, _ = vocabulary.symbols(found)
                single += np.bincount(rank + 1, minlength=vocabulary.n + 1)
                line = vocabulary.with_ends(symbol, found.first)
                double += np.bincount(np.append(vocabulary.end, line[:-1]) * size + line, minlength=size * size)
            ones, twos = np.flatnonzero(single), np.flatnonzero(double)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(-1 - ones, twos)), pa.array(np.append(single[ones], double[twos]))], ["key", "n"])

    single, double = np.zeros(vocabulary.n + 1, np.int64), np.zeros(size * size, np.int64)
    sums = docs.select(text).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    key, n = sums.column("key").to_numpy(), sums.column("n").to_numpy()
    single[-1 - key[key < 0]] = n[key < 0]
    double[key[key >= 0]] = n[key >= 0]
    return single, double.reshape(size, size)


class Classes:
    """The class of every word: by symbol, or by its rank among the frequent words once it has been moved."""

    def __init__(self, vocabulary: Vocabulary, by_symbol: np.ndarray):
        self.vocabulary, self.by_symbol = vocabulary, by_symbol
        self.by_rank = np.full(vocabulary.n + 1, -1)  # the last entry is for words without a rank
        self.by_rank[:vocabulary.clustered] = by_symbol[:vocabulary.clustered]

    def line(self, found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rank and open class of each word, and the classes of all tokens, with an end behind each text's words."""
        rank, symbol, kind = self.vocabulary.symbols(found)
        own = np.where(self.by_rank[rank] >= 0, self.by_rank[rank], self.by_symbol[symbol])
        return rank, kind, np.insert(own, found.first[1:], CLASSES - 1)


def _class_counts(docs: DataFrame, classes: Classes, text: str, neighbours: bool) -> DataFrame:
    """How often (``n``) a class follows a class: ``word`` is null and ``place`` is first * CLASSES + second.

    With ``neighbours`` also how often a class stands before a frequent word that is not exchanged singly (``word``
    is its rank, ``place`` the class), or behind it (``place`` is CLASSES more).
    """
    first_rank = classes.vocabulary.clustered

    def count(batches):
        for batch in batches:
            keys = [np.zeros(0, np.int64)]
            for found, _, _ in _lower_words(batch.column(text)):
                rank, _, line = classes.line(found)
                before = np.append(CLASSES - 1, line[:-1])
                keys.append(-1 - (before * CLASSES + line))
                if neighbours:
                    at = np.arange(len(rank)) + np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))  # place in the line
                    at, rank = at[rank >= first_rank], rank[rank >= first_rank]
                    keys += [rank * 2 * CLASSES + before[at], rank * 2 * CLASSES + CLASSES + line[at + 1]]
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    sums = docs.select(text).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    word = F.when(F.col("key") >= 0, F.floor(F.col("key") / (2 * CLASSES)))
    return sums.select(word.alias("word"), F.when(F.col("key") >= 0, F.col("key") % (2 * CLASSES)).otherwise(-1 - F.col("key")).alias("place"), "n")


def _joint(counts: DataFrame) -> np.ndarray:
    joint = np.zeros(CLASSES * CLASSES)
    for r in counts.where("word IS NULL").collect():
        joint[r["place"]] = r["n"]
    return joint.reshape(CLASSES, CLASSES)


def exchange_others(docs: DataFrame, classes: Classes, text: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Move all frequent words that were not exchanged singly, ``rounds`` times; returns how often class follows class."""
    spark = docs.sparkSession
    for _ in range(rounds if classes.vocabulary.n > classes.vocabulary.clustered else 0):
        counts = written(_class_counts(docs, classes, text, neighbours=True), "class-neighbours")
        joint = _joint(counts)
        behind = np.log((joint + 0.5) / (joint.sum(axis=0) + 0.5 * CLASSES))  # [class before, own class]
        ahead = np.log((joint + 0.5) / (joint.sum(axis=1, keepdims=True) + 0.5 * CLASSES)).T  # [class behind, own class]
        # Whole numbers add up to the same in any order, so every run moves the same words.
        gain = np.rint(np.vstack([behind, ahead])[:, :-1] * 10_000).astype(int).tolist()
        gains = spark.createDataFrame(list(enumerate(gain)), "place BIGINT, gain ARRAY<BIGINT>")
        totals = counts.where("word IS NOT NULL").join(F.broadcast(gains), "place").groupBy("word").agg(
            *[F.sum(F.col("n") * F.col("gain")[c]).alias(f"c{c}") for c in range(CLASSES - 1)])
        best = F.array_max(F.array(*[F.struct(F.col(f"c{c}").alias("gain"), F.lit(-c).alias("c")) for c in range(CLASSES - 1)]))
        for r in totals.select("word", (-best["c"]).alias("c")).collect():  # at most FREQUENT
            classes.by_rank[r["word"]] = r["c"]
    return _joint(_class_counts(docs, classes, text, neighbours=False))


def class_scores(docs: DataFrame, training: Column, text: str = "text", clustered: int = CLUSTERED) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    ``training`` tells the rows that the model learns from. Tokens are words, A-Z taken as a-z, and one end per
    document; a null or empty text is just its end. ``base_score`` is the log10 probability of the tokens by
    their counts alone, ``score`` by the class model; both give unseen words half a count.
    """
    docs = docs.select("doc_id", text, F.coalesce(training, F.lit(False)).alias("_training"))
    learned = docs.where("_training")
    vocabulary = Vocabulary(frequent_words(learned, text), clustered)
    single, pairs = _counted(learned, vocabulary, text)
    classes = Classes(vocabulary, exchange_classes(pairs.astype(np.float64)))
    joint = exchange_others(learned, classes, text)
    step = np.log10((joint + 0.5) / (joint.sum(axis=1, keepdims=True) + 0.5 * CLASSES))
    n_end = int(pairs[:, -1].sum())
    log_count = np.log10(single[1:] + 0.5)

    def score(batches):
        for batch in batches:
            columns = [[] for _ in range(5)]
            for found, a, b in _lower_words(batch.column(text)):
                rank, kind, line = classes.line(found)
                first = found.first + np.arange(b - a + 1)
                moves = np.append(0, np.cumsum(step[np.append(CLASSES - 1, line[:-1]), line]))
                known = np.append(0, np.cumsum(np.where(rank >= 0, log_count[np.maximum(rank, 0)] if vocabulary.n else 0.0, 0.0)))
                often = np.append(0, np.cumsum(rank >= 0))
                for i in range(b - a):
                    own = slice(found.first[i], found.first[i + 1])
                    columns[0].append(moves[first[i + 1]] - moves[first[i]])
                    columns[1].append(known[own.stop] - known[own.start])
                    columns[2].append(int(often[own.stop] - often[own.start]))
                    columns[3].append(np.bincount(line[first[i]:first[i + 1]], minlength=CLASSES).astype(np.int32))
                    rare = rank[own] < 0
                    word, at, n = np.unique(found.hash[own][rare], return_index=True, return_counts=True)
                    columns[4].append((word.view(np.int64), n.astype(np.int32), kind[own][rare][at].astype(np.int32)))
            sizes = np.cumsum([0] + [len(r[0]) for r in columns[4]]).astype(np.int32)
            rare = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([r[k] for r in columns[4]]) if columns[4] else [], t)
                 for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["word", "n", "kind"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_training"), pa.array(columns[0], pa.float64()),
                 pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.list_(pa.int32())),
                 pa.ListArray.from_arrays(pa.array(sizes), rare)],
                ["doc_id", "_training", "moves", "logs", "often", "classes", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = written(docs.mapInArrow(
        score, f"doc_id {kind}, _training boolean, moves double, logs double, often bigint, classes array<int>, "
               "rare array<struct<word:bigint,n:int,kind:int>>"), "class-lines")
    # A rare word's count meets its documents in one shuffle; rare words have no large groups.
    rare = lines.select("doc_id", "_training", F.explode("rare").alias("r")).select("doc_id", "_training", "r.*")
    same = Window.partitionBy("word")
    rare = rare.withColumn("c", F.sum(F.when(F.col("_training"), F.col("n")).otherwise(0)).over(same)).withColumn(
        "new", F.when((F.col("c") > 0) & (F.row_number().over(same.orderBy("doc_id")) == 1), 1).otherwise(0))
    rare = written(rare.groupBy("doc_id").agg(
        F.sum(F.col("n") * F.log10(F.col("c") + 0.5)).alias("rare_logs"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        *[F.sum(F.when(F.col("kind") == k, F.col("new")).otherwise(0)).alias(f"new{k}") for k in range(OPEN_CLASSES)]), "rare-words")
    new = [x or 0 for x in rare.agg(*[F.sum(f"new{k}") for k in range(OPEN_CLASSES)]).first()]

    tokens = int(pairs.sum())
    types = int((single[1:] > 0).sum()) + sum(new) + (n_end > 0)
    words_in = np.bincount(classes.by_rank[:-1], minlength=CLASSES).astype(float)
    np.add.at(words_in, classes.by_symbol[vocabulary.clustered:vocabulary.end], new)
    words_in[CLASSES - 1] += 1
    norm = np.log10(joint.sum(axis=0) + 0.5 * (words_in + 1))
    n_tokens = F.aggregate("classes", F.lit(0).cast("bigint"), lambda s, x: s + x)
    weights = F.array(*[F.lit(float(x)) for x in norm])
    emitted = F.aggregate(F.zip_with("classes", weights, lambda n, w: n * w), F.lit(0.0), lambda s, x: s + x)
    end_log = float(np.log10(n_end + 0.5))
    counts = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end_log
    return lines.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", n_tokens.alias("n_tokens"),
        (F.col("often") + F.coalesce("rare_known", F.lit(0)) + int(n_end > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (counts - n_tokens * float(np.log10(tokens + 0.5 * (types + 1)))).alias("base_score"),
        (counts - emitted + F.col("moves")).alias("score"))
