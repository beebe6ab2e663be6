"""Document quality from a conditional random field over lines.

Every line is good or bad. What speaks for either are measures of the line, of
the line before and of the line after, each cut into ranges, and the label of
the neighbouring line. The forward-backward algorithm gives each line's
probability to be good; their mean, weighted by length, is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.labels import labelled_sample
from cabflow.llm.words import Words, mix, slices

RATIOS = np.array([0.0, 0.01, 0.03, 0.06, 0.12, 0.25, 0.5])
LENGTHS = np.array([0, 10, 40, 100, 300, 1000, 3000])
WORD_LENGTHS = np.array([0, 2, 3, 4.5, 6, 8, 12])
RANGES = 8
BYTE_GROUPS = [bytes(range(65, 91)), b"0123456789", b"#*$%&|<>=+~^{}[]\\/@_", b"!?", b".,;:'\"()-"]
MEASURES = len(BYTE_GROUPS) + 4


def measure_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of all lines of the texts, as ranges; each line's length in
    bytes; and the first line of each text. An empty text has one empty line."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    end = np.append(begin[1:], len(data))
    size = end - begin

    def total(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[end] - sums[begin]

    share = lambda n, of: np.searchsorted(RATIOS, n / np.maximum(of, 1))
    out = [np.searchsorted(LENGTHS, size)]
    for group in BYTE_GROUPS:
        table = np.zeros(256, bool)
        table[list(group)] = True
        out.append(share(total(table[data]), size))
    # the last line that begins at or before a word holds it: an empty text may begin at the same byte
    line = np.searchsorted(begin, words.start, side="right") - 1
    count = np.bincount(line, minlength=len(begin))
    hashes = words.hashes()
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    again = pd.Series(mix(hashes ^ mix(line.astype(np.uint64)))).duplicated().to_numpy()
    out.append(share(np.bincount(line, same, len(begin)), count))
    out.append(share(np.bincount(line, again, len(begin)), count))
    out.append(np.searchsorted(WORD_LENGTHS, np.bincount(line, words.end - words.start, len(begin)) / np.maximum(count, 1)))
    return np.stack(out, axis=1), size, first


def with_neighbours(measures: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each line, the weight rows of its own measures and of the lines
    before and after it; beyond a text's ends stands a range of its own."""
    rows = measures + RANGES * np.arange(MEASURES)
    width, outside = RANGES * MEASURES, 3 * RANGES * MEASURES
    before, after = np.full_like(rows, outside), np.full_like(rows, outside + 1)
    before[1:], after[:-1] = rows[:-1] + width, rows[1:] + 2 * width
    before[first[:-1]] = outside
    after[first[1:] - 1] = outside + 1
    return np.concatenate([rows, before, after], axis=1)


def forward_backward(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line's two labels, and the expected number of each
    pair of neighbouring labels. All texts advance together, line by line."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    active = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
    ahead, back = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(active)):
        at = begin[: active[t]] + t
        last = ahead[at - 1]
        ahead[at] += np.logaddexp(last[:, :1] + moves[0], last[:, 1:] + moves[1])
    for t in range(len(active) - 1, 0, -1):
        at = begin[: active[t]] + t
        after = back[at] + scores[at]
        back[at - 1] = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
    joint = ahead + back
    norm = np.logaddexp(joint[:, 0], joint[:, 1])
    inner = np.ones(len(scores), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + moves + (scores + back)[at][:, None, :] - norm[at][:, None, None]
    return np.exp(joint - norm[:, None]), np.exp(pairs).sum(axis=0)


@dataclass
class LineModel:
    weights: np.ndarray  # of each measure's range, for both labels
    moves: np.ndarray  # from a line's label to the next

    def good_lines(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return forward_backward(self.weights[rows].sum(axis=1), self.moves, first)[0][:, 1]


def fit(rows: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 100, rate: float = 0.1, decay: float = 1e-4) -> LineModel:
    """Maximise the likelihood of the lines' labels, which are their document's."""
    lines = np.repeat(labels, np.diff(first))
    wanted = np.stack([1 - lines, lines], axis=1).astype(float)
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (labels, labels), np.diff(first) - 1)
    model = LineModel(np.zeros((3 * RANGES * MEASURES + 2, 2)), np.zeros((2, 2)))
    state = [(np.zeros_like(x), np.zeros_like(x)) for x in (model.weights, model.moves)]
    flat = rows.ravel()
    for step in range(1, steps + 1):
        found, moves = forward_backward(model.weights[rows].sum(axis=1), model.moves, first)
        miss = np.repeat(wanted - found, rows.shape[1], axis=0)
        gradient = np.stack([np.bincount(flat, miss[:, k], len(model.weights)) for k in (0, 1)], axis=1)
        for x, g, (mean, square) in zip((model.weights, model.moves), (gradient, seen_moves - moves), state):
            g = g / len(lines) - decay * x
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in slices(batch.column(0)):
            measures, _, first = measure_lines(words)
            packed = [measures[a:b].astype(np.uint8).tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(words.row, words.texts), pa.array(packed, pa.binary())], names=["label", "measures"])


def train(sample: DataFrame) -> LineModel:
    """Fit the model on a bounded sample (``text``, ``label``). Only the lines'
    measures reach the driver, nine bytes for each line. Without examples of
    both labels every line is good."""
    table = sample.select("text", "label").mapInArrow(_measure, "label int, measures binary").toArrow()
    labels = table["label"].to_numpy()
    if len(set(labels)) < 2:
        model = LineModel(np.zeros((3 * RANGES * MEASURES + 2, 2)), np.zeros((2, 2)))
        model.weights[:, 1] = 1.0
        return model
    packed = table["measures"].to_pylist()
    measures = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, MEASURES).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(p) // MEASURES for p in packed])])
    return fit(with_neighbours(measures, first), first, labels)


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is good.

    ``docs`` has ``text``; all columns and rows stay (a column named ``score`` is
    replaced). A null or empty text is scored as one empty line.
    """
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column(at)):
                measures, size, first = measure_lines(words)
                good = model.good_lines(with_neighbours(measures, first), first)
                weight = size + 1.0
                value = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
                part = batch.slice(words.row, words.texts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(value, 0, 1))], names=[*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, score double")


def quality_scores(spark: SparkSession, folder: str, sample: int = 4000) -> DataFrame:
    """Quality of all ``documents``, learned from at most ``sample`` of the
    ``labels``; a fifth of the documents, by id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality", ~held_out, sample))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
