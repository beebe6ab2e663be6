"""Toxicity scores from weak supervision.

Voters are lexicons and patterns; each says whether it finds something in a
text. Besides the built-in word lists there are lexicons mined from labelled
examples: words and beginnings of words that toxic texts have and others don't,
so that inflected and unknown forms count. A generative model estimates, without
labels, how often each voter fires on toxic and on clean texts; voters that
agree more than this explains are correlated and share their say. Its posterior
labels train a linear classifier over words and word beginnings, which scores
whole texts.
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
from cabflow.llm.words import Words, slices

#: English words by what they do; each list is a voter
LEXICONS = {
    "stupidity": "dumb fool foolish idiot idiotic idiots imbecile moron moronic morons stupid stupidity",
    "contempt": "clown clowns joke loser losers pathetic pitiful ridiculous useless worthless",
    "disgust": "disgusting filth filthy garbage gross nasty revolting scum sick trash vermin",
    "abuse": "bastard bitch crap damn fuck fucking hate kill shit shut",
}
BEGINNINGS = (4, 5, 6)
MINED_LEXICONS = 8
CELLS = 1 << 20


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, stripped of closing marks, and of their beginnings;
    the text of each. Beginnings are marked by their length."""
    text = np.repeat(np.arange(words.texts), words.counts())
    length = words.end - words.start
    found, owner = [words.hashes()], [text]
    for k in BEGINNINGS:
        long = length > k
        found.append((words.hashes(first=k) + np.uint64(k))[long])
        owner.append(text[long])
    return np.concatenate(found).view(np.int64), np.concatenate(owner)


def word_hashes(listed: str) -> np.ndarray:
    """Hashes of the words of a list, as ``features`` gives them."""
    return next(slices(pa.array([listed]), punctuation=True)).hashes().view(np.int64)


def shouting(words: Words) -> np.ndarray:
    """Texts with a run of three exclamation marks."""
    marks = words.data == ord("!")
    runs = np.flatnonzero(marks[2:] & marks[1:-1] & marks[:-2])
    return np.bincount(np.searchsorted(words.offsets, runs, side="right") - 1, minlength=words.texts)[: words.texts] > 0


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in slices(batch.column(0), punctuation=True):
            found, owner = features(words)
            once = ~pd.DataFrame({"f": found, "o": owner}).duplicated().to_numpy()
            order = np.argsort(owner[once], kind="stable")
            bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[once], minlength=words.texts))])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found[once][order]))
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(words.row, words.texts), pa.array(shouting(words)), lists], names=["label", "shouts", "features"])


def posterior_labels(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability of each text to be toxic, from what the voters say alone.

    ``votes`` (texts x voters) is 1 where a voter fires. Expectation maximisation
    estimates the rates at which a voter fires on either kind of text, beginning
    with ``prior`` and a belief that rises with the number of votes. Residual
    correlation between voters then divides their weight.
    """
    heard = votes.sum(axis=1)
    belief = np.where(heard > 0, 0.5 + 0.5 * heard / (heard + 1), prior / 10)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        fires = [(votes * b[:, None]).sum(axis=0) + 0.01 for b in (1 - belief, belief)]
        clean, toxic = (np.clip(f / (b.sum() + 0.02), 1e-4, 1 - 1e-4) for f, b in zip(fires, (1 - belief, belief)))
        rest = votes - np.where(belief[:, None] > 0.5, toxic, clean)  # what the likelier label leaves open
        spread = np.sqrt((rest**2).mean(axis=0)) + 0.01
        correlation = np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread))
        share = 1 / np.maximum(1, np.where(correlation > 0.3, correlation, 0).sum(axis=0))
        odds = votes * np.log(toxic / clean)  # a silent voter abstains: lexicons know few languages
        rate = np.clip(belief.mean(), 1e-3, 0.5)
        belief = np.where(heard > 0, 1 / (1 + np.exp(-np.clip(odds @ share + np.log(rate / (1 - rate)), -30, 30))), prior / 10)
    return belief


@dataclass
class ToxicityModel:
    features: np.ndarray  # hashes with a weight, rising
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.cells = np.zeros(CELLS, bool)
        self.cells[self.features & (CELLS - 1)] = True

    def score(self, words: Words) -> np.ndarray:
        found, owner = features(words)
        maybe = self.cells[found & (CELLS - 1)]  # most features have no weight
        found, owner = found[maybe], owner[maybe]
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        hit = self.features[at] == found if len(found) else np.zeros(0, bool)
        pairs = np.unique(owner[hit] * len(self.features) + at[hit])
        total = np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], words.texts)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit(labels: np.ndarray, shouts: np.ndarray, owner: np.ndarray, found: np.ndarray, steps: int = 300) -> ToxicityModel:
    """Mine lexicons, weigh the voters, and train the classifier on their verdict.

    ``found`` and ``owner`` are the distinct features of the texts; labels serve
    to mine lexicons and for the share of toxic texts."""
    texts = len(labels)
    codes, names = pd.factorize(found)
    kinds = np.bincount(codes, minlength=len(names))
    toxic = np.bincount(codes, labels[owner], len(names))
    # seen in three toxic texts at least, and in hardly any other
    mined = np.flatnonzero((toxic >= 3) & (toxic >= 0.9 * kinds))
    lexicon = np.full(len(names), -1)
    lexicon[mined] = np.arange(len(mined)) % MINED_LEXICONS
    votes = [shouts]
    for listed in LEXICONS.values():
        votes.append(np.bincount(owner[np.isin(found, word_hashes(listed))], minlength=texts) > 0)
    for k in range(MINED_LEXICONS):
        votes.append(np.bincount(owner[lexicon[codes] == k], minlength=texts) > 0)
    belief = posterior_labels(np.stack(votes, axis=1).astype(float), float(labels.mean()) if texts else 0.0)

    # features that the posterior labels tie to toxic texts; the rest has weight 0
    weight = np.bincount(codes, belief[owner], len(names))
    listed = np.concatenate([word_hashes(words) for words in LEXICONS.values()])
    chosen = (kinds >= 3) & (weight >= 0.7 * kinds) | np.isin(names, listed) & (weight >= 0.5 * kinds)
    use = chosen[codes]
    place = np.cumsum(chosen) - 1
    at, text = place[codes[use]], owner[use]
    weights, bias = np.zeros(int(chosen.sum())), -2.0
    speed = 1 / np.maximum(1, np.bincount(text, minlength=texts).max(initial=1)) if len(text) else 0.0
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(text, weights[at], texts) + bias, -30, 30)))
        miss = belief - guess
        weights += 20 * speed * (np.bincount(at, miss[text], len(weights)) / np.sqrt(kinds[chosen]) - 0.001 * weights)
        bias += miss.mean()
    order = np.argsort(names[chosen])
    return ToxicityModel(names[chosen][order], weights[order], float(bias))


def train(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample (``text``, ``label``), of which the hashed
    distinct features reach the driver. An empty sample gives a model that finds
    every text clean."""
    table = sample.select("text", "label").mapInArrow(_examples, "label int, shouts boolean, features array<long>").toArrow().combine_chunks()
    if not table.num_rows:
        return ToxicityModel(np.zeros(1, np.int64), np.zeros(1), -3.0)
    lists = table["features"].combine_chunks()
    owner = np.repeat(np.arange(table.num_rows), lists.value_lengths().to_numpy())
    model = fit(table["label"].to_numpy(), table["shouts"].to_numpy(), owner, lists.flatten().to_numpy())
    return model if len(model.features) else ToxicityModel(np.zeros(1, np.int64), np.zeros(1), model.bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``,
    ``text``). A null or empty text gets the score of a text without findings;
    other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column(1), punctuation=True):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.row, words.texts), pa.array(model.score(words))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str, sample: int = 4000) -> DataFrame:
    """Toxicity of all ``documents``, learned from at most ``sample`` of the
    ``labels``; a quarter of the documents, by id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic", ~held_out, sample))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
