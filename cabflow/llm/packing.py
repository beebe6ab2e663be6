"""Pack tokenized documents into training sequences of fixed length.

Documents keep their order. Where a sequence ends is chosen by dynamic
programming over the places where a cut does little harm: between documents,
after a sentence, and, only in long stretches without either, at a few places
inside. The cost of a plan is its padding plus a penalty for each document cut;
the cheapest predecessor of each place comes from a monotone queue over the
places at most one sequence length back, so the work is linear in the input.

Every task packs the documents of its own input partition as they stream by.
Nothing is shuffled, memory holds a few dozen sequences, and a task that is
lost and run again gives the same sequences.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cabflow.llm.words import Words, slices

CACHED_WORDS = 400_000
# Texts worked on at once; their words take some fifty times as much memory.
SLICE_BYTES = 1 << 20


class WordTokens:
    """Token ids of texts, for a tokenizer that lower-cases and whose tokens
    never span white space or the border of a letter and a punctuation mark.

    Each distinct word is encoded once and kept; ``CACHED_WORDS`` bounds the
    kept words and has no influence on the ids.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        vocabulary = self.tokenizer.get_vocab()
        closing = [i for t, i in vocabulary.items() if t.endswith("</w>") and set(t[:-4]) & set(".!?") and not any(c.isalnum() for c in t[:-4])]
        self.ends_sentence, self.ends_word = np.zeros((2, max(vocabulary.values()) + 1), bool)
        self.ends_sentence[closing] = True
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.size = np.zeros(0, np.int64)
        self.begin = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the words; for each word how many it has and where they begin. Words of letters alone
        are encoded many at a time: each ends with its only word-closing id."""
        plain = [k for k, w in enumerate(words) if w.isalpha()]
        runs = [plain[k : k + 1000] for k in range(0, len(plain), 1000)]
        size, parts, order = np.zeros(len(words), np.int64), [], []
        rest = set(range(len(words))).difference(plain)
        for run in runs:  # an encoding takes much memory, so only one is held
            ids = np.array(self.tokenizer.encode(" ".join([words[k] for k in run]), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(run) or ends[-1] != len(ids):
                rest.update(run)
                continue
            size[run] = np.diff(ends, prepend=0)
            parts.append(ids)
            order += run
        alone = sorted(rest)
        for k, encoding in zip(alone, self.tokenizer.encode_batch([words[k] for k in alone], add_special_tokens=False)):
            parts.append(np.array(encoding.ids, np.uint32))
            size[k] = len(parts[-1])
            order.append(k)
        begin = np.zeros(len(words), np.int64)
        begin[order] = np.cumsum(size[order]) - size[order]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32), size, begin

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``; ids per text."""
        if len(self.known) > CACHED_WORDS:
            self.clear()
        # names of special tokens keep their case, all else is lower-cased
        marked = b"<|" in words.data.tobytes()
        codes, distinct = pd.factorize(words.hashes(lower=not marked) ^ np.uint64(marked))
        keys = distinct.tolist()
        get = self.known.get
        at = np.array([get(h, -1) for h in keys], np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            where = np.zeros(len(keys), np.int64)
            where[codes] = np.arange(len(codes))
            data, start, end = words.data.tobytes(), words.start[where[new]].tolist(), words.end[where[new]].tolist()
            ids, size, begin = self.encode_words([data[a:b].decode("utf-8", "replace") for a, b in zip(start, end)])
            at[new] = np.arange(len(self.size), len(self.size) + len(new))
            self.known.update(zip(distinct[new].tolist(), at[new].tolist()))
            self.begin = np.concatenate([self.begin, len(self.ids) + begin])
            self.size, self.ids = np.concatenate([self.size, size]), np.concatenate([self.ids, ids])
        at = at[codes]
        size, begin = self.size[at], self.begin[at]
        # the closing id stands after each text's last word
        size = np.insert(size, words.first[1:], 1)
        begin = np.insert(begin, words.first[1:], len(self.ids))
        last = words.first[1:] + np.arange(words.texts)
        total = np.concatenate([[0], np.cumsum(size)])
        source = np.arange(total[-1]) - np.repeat(total[:-1] - begin, size)
        ids = np.append(self.ids, np.uint32(self.end_id))[source]
        return ids, np.diff(total[last + 1], prepend=0)


def choose_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """Ends of the sequences that cover ``0 .. places[-1]`` at the least cost.

    ``places`` rise and lie at most ``length`` apart; the cost is the padding
    up to ``length`` of each sequence plus the penalty of the place it ends at.
    """
    best, back = [0], [0]
    at = [0, *places]
    queue = deque([(0, 0)])  # (cost so far + place, index), rising: the head is the cheapest within reach
    for k, place in enumerate(places, 1):
        low = place - length
        while at[queue[0][1]] < low:
            queue.popleft()
        key, j = queue[0]
        cost = key - low + penalties[k - 1]
        best.append(cost)
        back.append(j)
        key = cost + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, k))
    cuts, k = [], len(places)
    while k:
        cuts.append(at[k])
        k = back[k]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, length: int, sentence_penalty: int, word_penalty: int) -> tuple[list[int], list[int]]:
    """Where a sequence may end, and what it costs: nothing after a document,
    ``sentence_penalty`` after a sentence, ``word_penalty`` every
    ``length / 64`` ids in a stretch that has neither."""
    step = max(1, length // 64)
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[1:][ends_sentence[ids]] = sentence_penalty
    penalty[doc_ends] = 0
    penalty[len(ids)] = max(penalty[len(ids)], 0)
    places = np.flatnonzero(penalty >= 0)
    gaps = np.diff(places, prepend=0)
    wide = np.flatnonzero(gaps > 4 * step)
    if len(wide):
        extra = np.concatenate([np.arange(places[k] - gaps[k] + step, places[k], step) for k in wide])
        penalty[extra] = word_penalty
        places = np.flatnonzero(penalty >= 0)
    places = places[places > 0]
    return places.tolist(), penalty[places].tolist()


def powers_of_two(size: int, length: int) -> list[int]:
    """Sizes of unpadded sequences that hold a rest of ``size`` ids."""
    out = []
    while size:
        out.append(min(length, 1 << (size.bit_length() - 1)))
        size -= out[-1]
    return out


PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.list_(pa.int32())), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack_partition(batches: Iterator[pa.RecordBatch], path: str, end_id: int, length: int, sentence_penalty: int, word_penalty: int, hold: int) -> Iterator[pa.RecordBatch]:
    tokens = WordTokens(path, end_id)
    sequence = TaskContext.get().partitionId() << 33
    # ids not yet packed, and for each open document: its name, and its size, its ids already packed, its ids here
    ids, names, docs = np.zeros(0, np.uint32), pa.array([], pa.int64()), np.zeros((0, 3), np.int64)

    def emit(cuts: np.ndarray) -> pa.RecordBatch:
        nonlocal ids, names, docs, sequence
        ends = np.cumsum(docs[:, 2])
        stops = np.union1d(cuts, ends[ends <= cuts[-1]])
        starts = np.concatenate([[0], stops[:-1]])
        doc = np.searchsorted(ends, starts, side="right")
        seq = np.searchsorted(cuts, starts, side="right")
        seq_start = np.concatenate([[0], cuts])[seq]
        begin = starts - (ends - docs[:, 2])[doc] + docs[doc, 1]
        pieces = pa.ListArray.from_arrays(pa.array(np.append(starts, stops[-1]), pa.int32()), pa.array(ids[: cuts[-1]].view(np.int32)))
        out = pa.RecordBatch.from_arrays([names.take(pa.array(doc)), pa.array(begin), pieces, pa.array(docs[doc, 0]), pa.array(sequence + seq), pa.array(starts - seq_start)], schema=PIECE)
        sequence += len(cuts)
        used = np.clip(cuts[-1] - (ends - docs[:, 2]), 0, docs[:, 2])
        docs = docs + np.outer(used, [0, 1, -1])
        still = docs[:, 2] > 0
        ids, names, docs = ids[cuts[-1] :], names.filter(pa.array(still)), docs[still]
        return out

    def plan() -> np.ndarray:
        places, penalties = cut_places(ids, np.cumsum(docs[:, 2]), tokens.ends_sentence, length, sentence_penalty, word_penalty)
        return np.array(choose_cuts(places, penalties, length), np.int64)

    for batch in batches:
        for words in slices(batch.column(1), SLICE_BYTES, punctuation=True):
            more, sizes = tokens.encode(words)
            ids = np.concatenate([ids, more])
            names = pa.concat_arrays([names, batch.column(0).slice(words.row, words.texts).cast(pa.int64())])
            docs = np.concatenate([docs, np.stack([sizes, np.zeros_like(sizes), sizes], axis=1)])
            if len(ids) >= hold * length:
                yield emit(plan()[:-1])  # the last sequence can still take more
    if len(ids):
        cuts = plan()
        rest = int(cuts[-1] - (cuts[-2] if len(cuts) > 1 else 0))
        tail = np.cumsum(powers_of_two(rest, length)) + (cuts[-1] - rest)
        yield emit(np.concatenate([cuts[:-1], tail]))


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    length: int = 4096,
    sentence_penalty: int = 8,
    word_penalty: int = 64,
    hold: int = 48,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``length`` ids.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (ids of
    the document before the piece), ``ids``, ``doc_tokens`` (ids of the whole
    document with its closing ``end_id``), ``sequence_id`` and ``offset`` (the
    piece's place in the sequence). Pieces of a sequence follow each other
    without a gap. A sequence is padded to ``length`` when it is fed to a
    model, except where its size is a power of two; the rest of a partition is
    dealt into such sizes.

    ``tokenizer`` is the path of a ``tokenizers`` file whose tokens never span
    white space. A null or empty text gives the closing id alone; repeated rows
    are packed each; a null ``doc_id`` stays null; other columns are ignored.
    An empty table gives no rows. ``hold`` is the number of sequences planned
    at a time and only bounds memory.
    """

    def run(batches):
        return _pack_partition(batches, tokenizer, end_id, length, sentence_penalty, word_penalty, hold)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, ids array<int>, doc_tokens long, sequence_id long, offset long")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(0)
        bounds = column.offsets.to_numpy().tolist()
        data = memoryview(np.ascontiguousarray(column.values.to_numpy()).astype("<i4", copy=False)).cast("B")
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())], names=[*batch.schema.names[1:], "length", "ids_crc32"])


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their number and their CRC-32 (as
    little-endian 32-bit values), enough to compare packings."""
    out = pieces.select("ids", "doc_id", "start", "doc_tokens", "sequence_id", "offset").mapInArrow(_checksums, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, length long, ids_crc32 long")
    return out.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of all ``documents`` packed into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return piece_checksums(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
