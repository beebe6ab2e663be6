"""Score texts with a hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it, times
that of the word within its class. Classes are the most frequent words, one
each, and for all others the endings of words. The class part is a softmax over
hashed features of the context: the previous word, the pair of the previous two
classes, and the pair before the last word (a skip). It is then corrected by how
often each class followed the same words in training: the word before the last
one, the last word, and both. The more often a context was met, the more its
counts weigh; a training text's own token doesn't count for itself. Unseen words
of a class share one pseudo-count, so the probabilities of all continuations sum
to one.

Training is distributed: every task takes gradient steps over its documents,
starting from the shared weights, and the tasks' weights are averaged, each row
by how often a task met it. Word counts cover every training text. Frequent
words are looked up in a table of fixed size that every task holds, all others
by a join, so that no task needs the whole vocabulary. The table of contexts
grows with the corpus and is dealt over tasks by hash: each run of texts sends
every distinct context it meets once, and gets the totals back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.words import Words, mix, slices
from cabflow.session import run_dir

CLASSES, OWN_CLASSES = 64, 24
BUCKETS = 1 << 14
FREQUENT_WORDS = 200_000
MINIBATCH = 8192
UNSEEN = 0.1
PART_BYTES = 1 << 24
PRIOR = 5.0  # how many occurrences of a context the estimate without it is worth
END = int(mix(np.array([1], np.uint64)).view(np.int64)[0])


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and ending (the last two bytes) of each token: the words of every
    text, then its end."""
    low = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data)
    ending = low[words.end - 1].astype(np.int64) + 256 * low[np.maximum(words.end - 2, words.start)].astype(np.int64)
    at = words.first[1:]
    return np.insert(words.hashes().view(np.int64), at, END), np.insert(ending, at, 0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, held = [], 0

    def merged() -> pd.DataFrame:
        return pd.concat(found).groupby("word", sort=False, as_index=False).agg(ending=("ending", "first"), n=("n", "sum"))

    for batch in batches:
        for words in slices(batch.column(0)):
            hashes, endings = with_ends(words)
            codes, distinct = pd.factorize(hashes)
            ending = np.zeros(len(distinct), np.int64)
            ending[codes] = endings
            found.append(pd.DataFrame({"word": distinct, "ending": ending, "n": np.bincount(codes)}))
            held += len(distinct)
            if held > 2_000_000:
                found = [merged()]
                held = len(found[0])
                if held > 1_000_000:  # pass on what is there; the shuffle adds it up
                    yield pa.RecordBatch.from_pandas(found[0], preserve_index=False)
                    found, held = [], 0
    if found:
        yield pa.RecordBatch.from_pandas(merged(), preserve_index=False)


@dataclass
class Lexicon:
    """What every task knows of the vocabulary; its size doesn't grow with it."""

    words: np.ndarray  # hashes of the frequent words, rising
    counts: np.ndarray
    own_class: np.ndarray  # of a frequent word, or -1
    ending_class: np.ndarray  # of each possible ending
    class_mass: np.ndarray  # counts and pseudo-counts of a class
    tokens: int
    distinct: int

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each token, and its count: -1 where only the join knows it."""
        codes, distinct = pd.factorize(hashes)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        hit = self.words[at] == distinct
        own, count = np.where(hit, self.own_class[at], -1)[codes], np.where(hit, self.counts[at], -1)[codes]
        return np.where(own >= 0, own, self.ending_class[endings]), count


def read_lexicon(vocabulary: DataFrame) -> Lexicon:
    """Classes and frequent words from the table of all words (``word``,
    ``ending``, ``n``). At most 200,000 words and 65,536 endings reach the driver."""
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "ending", "n").toPandas()
    by_ending = vocabulary.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    mass = np.zeros(1 << 16)
    mass[by_ending.ending] = by_ending.n + UNSEEN * by_ending.kinds
    own = top[top.word == END].index.union(top.index[:OWN_CLASSES], sort=False)[:OWN_CLASSES]
    np.subtract.at(mass, top.ending[own].to_numpy(), top.n[own].to_numpy() + UNSEEN)
    shared = np.full(1 << 16, CLASSES - 1)
    shared[np.argsort(-mass, kind="stable")[: CLASSES - OWN_CLASSES - 1]] = np.arange(OWN_CLASSES, CLASSES - 1)
    class_mass = np.bincount(shared, np.maximum(mass, 0), CLASSES) + UNSEEN
    own_class = np.full(len(top), -1)
    own_class[own] = np.arange(len(own))
    class_mass[: len(own)] = top.n[own] + UNSEEN
    order = np.argsort(top.word.to_numpy())
    return Lexicon(top.word.to_numpy()[order], top.n.to_numpy()[order], own_class[order], shared, class_mass, int(by_ending.n.sum()), int(by_ending.kinds.sum()))


def context_rows(hashes: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token, the weight rows of its three context features. ``first``
    marks where texts begin; nothing before them counts."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))

    def back(values: np.ndarray, k: int) -> np.ndarray:
        out = np.full(len(values), CLASSES, np.int64)
        out[k:] = values[:-k] if k < len(values) else values[:0]
        out[place < k] = CLASSES
        return out

    one, two, three = (back(classes, k) for k in (1, 2, 3))
    features = back(hashes, 1), one * 1000 + two, 1_000_000 + two * 1000 + three
    return np.stack([(mix(f.view(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64) + k * BUCKETS for k, f in enumerate(features)])


def context_keys(hashes: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token, 48-bit keys of its class after the word before the last
    one, after the last word, and after both. The low 6 bits are the class."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    one, two = np.zeros((2, len(hashes)), np.uint64)
    one[1:], two[2:] = hashes[:-1].view(np.uint64), hashes[:-2].view(np.uint64)
    one[place < 1], two[place < 2] = 0, 0
    two = mix(two + np.uint64(1))
    contexts = np.stack([two, mix(one + np.uint64(2)), mix(two + one)])
    return contexts >> np.uint64(22) << np.uint64(6) | classes.astype(np.uint64)


def to_bytes(values: np.ndarray) -> bytes:
    """Whole numbers as the lowest bytes of all, then the next ones: small
    numbers leave runs of zeros, which compress away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def class_scores(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes, one line for each token."""
    out = weights[rows[0]]
    out += weights[rows[1]]
    out += weights[rows[2]]
    out += bias
    out -= out.max(axis=1, keepdims=True)
    out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
    return out


def _texts(column: pa.Array, lexicon: Lexicon) -> Iterator[tuple]:
    for words in slices(column):
        hashes, endings = with_ends(words)
        classes, counts = lexicon.look_up(hashes, endings)
        first = words.first + np.arange(words.texts + 1)
        yield words, hashes, classes, counts, first


def _train(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, weights: np.ndarray, rate: float) -> Iterator[pa.RecordBatch]:
    weights, seen = weights.copy(), np.zeros(len(weights), np.float32)
    bias = np.log(lexicon.class_mass / lexicon.class_mass.sum()).astype(np.float32)
    for batch in batches:
        for _, hashes, classes, _, first in _texts(batch.column(0), lexicon):
            rows = context_rows(hashes, classes, first)
            for k in range(0, len(classes), MINIBATCH):
                part, target = rows[:, k : k + MINIBATCH], classes[k : k + MINIBATCH]
                gradient = np.exp(class_scores(weights, bias, part))
                gradient[np.arange(len(target)), target] -= 1
                for feature in part:
                    order = np.argsort(feature)
                    ordered = feature[order]
                    begin = np.flatnonzero(np.diff(ordered, prepend=-1))
                    met, times = ordered[begin], np.diff(begin, append=len(ordered)).astype(np.float32)
                    seen[met] += times
                    step = rate / np.sqrt(times * seen[met])
                    weights[met] -= np.add.reduceat(gradient[order], begin) * step[:, None]
    met = np.flatnonzero(seen)
    for k in range(0, len(met), 1024):
        at = met[k : k + 1024]
        values = (weights[at] * seen[at, None]).astype("<f4")
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at].astype(float)), pa.array([v.tobytes() for v in values], pa.binary())], names=["row", "seen", "sums"])


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, seen, sums in zip(*(c.to_pylist() for c in batch.columns)):
            value = np.append(np.frombuffer(sums, "<f4").astype(float), seen)
            total[row] = total[row] + value if row in total else value
    if total:
        mean = [(v[:-1] / v[-1]).astype("<f4").tobytes() for v in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(mean, pa.binary())], names=["row", "weights"])


def train(docs: DataFrame, lexicon: Lexicon, rounds: int, rate: float) -> np.ndarray:
    """Rounds of gradient steps in every task, averaged after each round. The
    weights have a fixed size (12 MB), whatever the number of texts; what is
    particular to single words is left to the table of contexts."""
    weights = np.zeros((3 * BUCKETS, CLASSES), np.float32)
    context = docs.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast((lexicon, weights))
        local = docs.select("text").mapInArrow(lambda b: _train(b, *shared.value, rate), "row long, seen double, sums binary")
        mean = local.repartition("row").mapInArrow(_add_rows, "row long, weights binary").toArrow()
        weights = weights.copy()
        if mean.num_rows:
            weights[mean["row"].to_numpy()] = np.frombuffer(b"".join(mean["weights"].to_pylist()), "<f4").reshape(-1, CLASSES)
        shared.destroy()
    return weights


RUNS = pa.schema([("chunk", pa.int64()), ("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("text", pa.string()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def _find_contexts(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, parts: int) -> Iterator[pa.RecordBatch]:
    """Cut the texts into numbered runs. After the texts of a run come its
    distinct context keys, rising and cut into ``parts`` ranges, with their
    number in training texts."""
    row = chunk = TaskContext.get().partitionId() << 33
    bounds = np.array([(k << 42) // parts << 6 for k in range(1, parts)], np.uint64)

    def filled(rows: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(rows, f.type) for f in RUNS], schema=RUNS)

    for batch in batches:
        for words, hashes, classes, _, first in _texts(batch.column(2), lexicon):
            texts = batch.slice(words.row, words.texts)
            held_out = np.repeat(texts.column(1).to_numpy(zero_copy_only=False), np.diff(first)).astype(np.uint64)
            keys = np.sort((context_keys(hashes, classes, first) << np.uint64(1) | held_out).ravel())
            begin = run_starts(keys >> np.uint64(1))
            counts = np.add.reduceat(np.uint64(1) - (keys & np.uint64(1)), begin)
            keys = keys[begin] >> np.uint64(1)
            cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
            found = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            same = lambda n: pa.array(np.full(n, chunk))
            yield filled(words.texts, chunk=same(words.texts), row=pa.array(np.arange(row, row + words.texts)), doc_id=texts.column(0), held_out=texts.column(1), text=texts.column(2))
            steps = [to_bytes(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in found]
            yield filled(len(found), chunk=same(len(found)), part=pa.array([k for k, _, _ in found]), keys=pa.array(steps, pa.binary()), counts=pa.array([to_bytes(counts[a:b]) for _, a, b in found], pa.binary()))
            row, chunk = row + words.texts, chunk + 1


def _total_contexts(runs: pa.Table) -> pa.Table:
    """Answer each run's keys of one range, in their order: how often training
    texts have the class after the context, and the context at all."""
    asked = [np.cumsum(from_bytes(keys.as_py()), dtype=np.uint64) for keys in runs["keys"]]
    keys = np.sort(np.concatenate(asked))
    keys = keys[run_starts(keys)]
    places = [np.searchsorted(keys, part) for part in asked]
    followed = np.zeros(len(keys), np.uint64)
    for at, counts in zip(places, runs["counts"]):
        followed[at] += from_bytes(counts.as_py())
    begin = run_starts(keys >> np.uint64(6))
    met = np.repeat(np.add.reduceat(followed, begin), np.diff(begin, append=len(keys)))
    return pa.table({"chunk": runs["chunk"], "part": runs["part"], "followed": pa.array([to_bytes(followed[at]) for at in places], pa.binary()), "met": pa.array([to_bytes(met[at]) for at in places], pa.binary())})


SCORED = "row long, doc_id long, held_out boolean, tokens long, known long, logs double, class_logs double, rare array<long>"


def _score(texts: pa.Table, totals: pa.Table, lexicon: Lexicon, weights: np.ndarray) -> pa.Table:
    """Score one run of texts with the totals of its contexts."""
    bias = np.log(lexicon.class_mass / lexicon.class_mass.sum()).astype(np.float32)
    totals = totals.sort_by("part")
    followed, met = (np.concatenate([from_bytes(v.as_py()) for v in totals[name]]).astype(float) for name in ("followed", "met"))
    ((words, hashes, classes, counts, first),) = _texts(texts["text"], lexicon)
    rows, keys = context_rows(hashes, classes, first), context_keys(hashes, classes, first)
    logs = np.empty(len(classes))
    for k in range(0, len(classes), MINIBATCH):
        target = classes[k : k + MINIBATCH]
        logs[k : k + MINIBATCH] = class_scores(weights, bias, rows[:, k : k + MINIBATCH])[np.arange(len(target)), target]
    chance = np.exp(logs)
    own = np.repeat(~texts["held_out"].to_numpy(), np.diff(first))
    known = np.sort(keys.ravel())
    known = known[run_starts(known)]
    for context in keys:
        at = np.searchsorted(known, context)
        chance = (followed[at] - own + PRIOR * chance) / (met[at] - own + PRIOR)
    logs = np.log10(chance) - np.log10(lexicon.class_mass)[classes]
    here = counts >= 0
    add = lambda values: np.add.reduceat(values, first[:-1])
    rare = np.concatenate([[0], np.cumsum(~here)])[first]
    ids = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~here]))
    return pa.table(
        [texts["row"], texts["doc_id"], texts["held_out"], pa.array(np.diff(first)), pa.array(add(here.astype(np.int64))), pa.array(add(np.where(here, np.log10(np.maximum(counts, 0) + UNSEEN), 0.0))), pa.array(add(logs)), ids],
        names=["row", "doc_id", "held_out", "tokens", "known", "logs", "class_logs", "rare"],
    )


def score_texts(docs: DataFrame, held_out: Column, rounds: int = 1, rate: float = 1.0) -> DataFrame:
    """Log10 probability of every text under a model of the texts that
    ``held_out`` doesn't mark.

    ``docs`` has ``doc_id`` and ``text``. Returns for each row: ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those met in
    training), ``train_tokens``, ``base_score`` (the words' own frequencies
    alone) and ``score`` (the model). A null or empty text is an end alone; a
    null mark counts as training; repeated rows are scored each; other columns
    are ignored; an empty table gives no rows, and without training texts every
    word is unseen.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = texts.where(~F.col("held_out")).select("text")
    folder = run_dir(spark, "language-model")
    found = training.mapInArrow(_count_words, "word long, ending long, n long")
    found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    lexicon = read_lexicon(vocabulary)
    if not lexicon.tokens:
        lexicon = Lexicon(np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, -1), np.full(1 << 16, CLASSES - 1), np.full(CLASSES, UNSEEN / CLASSES), 0, 0)
    weights = train(training, lexicon, rounds, rate)
    shared = spark.sparkContext.broadcast((lexicon, weights))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    texts.mapInArrow(lambda b: _find_contexts(b, shared.value[0], parts), "chunk long, row long, doc_id long, held_out boolean, text string, part long, keys binary, counts binary").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    asked = runs.where("part is not null").select("chunk", "part", "keys", "counts")
    totals = asked.groupBy("part").applyInArrow(_total_contexts, "chunk long, part long, followed binary, met binary")
    by_run = runs.where("part is null").select("chunk", "row", "doc_id", "held_out", "text").groupBy("chunk").cogroup(totals.groupBy("chunk"))
    by_run.applyInArrow(lambda t, found: _score(t, found, *shared.value), SCORED).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    # rare words get their counts by a join; a text's sums then meet in one aggregation
    rare = scored.select("row", F.explode("rare").alias("word")).join(vocabulary.select("word", "n"), "word", "left")
    rare = rare.select("row", F.log10(F.coalesce("n", F.lit(0)) + F.lit(UNSEEN)).alias("logs"), F.col("n").isNotNull().cast("long").alias("known"))
    parts = scored.drop("rare").unionByName(rare, allowMissingColumns=True)
    sums = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("logs").alias("logs"), F.max("class_logs").alias("class_logs"))
    scale = float(np.log10(lexicon.tokens + UNSEEN * (lexicon.distinct + 1)))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(lexicon.tokens).cast("long").alias("train_tokens"), (F.col("logs") - F.col("n_tokens") * scale).alias("base_score"), (F.col("logs") + F.col("class_logs")).alias("score"))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``, holding out a tenth of them by id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
