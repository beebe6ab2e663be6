"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text into tokens. Where an A token and a B token end at the
same byte, the two are linked. How often a pair of ids is linked in the whole
corpus tells how well the ids match.

Each pair of ids has an inverted list of the documents that link it, kept as
compressed bitmaps over blocks of documents. A bitmap for each binary digit (a
plane) says how often a document links the pair. Counting the bits gives a pair's
documents and links; the pair's score then goes back along its lists to the
documents.

Both tokenizers treat a blank between two other characters as the start of
something new, so a text is cut there, and each distinct piece is encoded once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir

BLOCK_CHARS, BLOCK_TEXTS = 1 << 23, 1 << 15
RUN_CHARS = 1 << 20
KNOWN_PIECES = 1 << 18

_NEAR_SPACE = re.compile(r" \s|\s |\A | \Z")
_START = re.compile(r"(?<=\S) (?=\S)")


def pieces(text: str) -> list[str]:
    """A text cut at each blank between two characters that aren't white space;
    these blanks are left out."""
    return _START.split(text) if _NEAR_SPACE.search(text) else text.split(" ")


def runs(text: str) -> Iterator[str]:
    """A long text in runs, cut where :func:`pieces` cuts too."""
    at = 0
    while cut := _START.search(text, at + RUN_CHARS):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


@cache
def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others,
    in order, as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Tokens and links of pieces of text, each computed once."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_tokenizer)
        byte = _byte_of_character()
        size = self.a.get_vocab_size()
        self.a_bytes = [b""] * size
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            if set(token) <= byte.keys():
                self.a_bytes[i] = bytes(byte[c] for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_length, self.b_length = (np.array(list(map(len, parts))) for parts in (self.a_bytes, self.b_bytes))
        numbers = range(max(size, len(names)))
        self.written = np.array([[b"%d%c" % (i, separator) for i in numbers] for separator in b",|;"], object)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes | None] = []  # as text; None: the tokens don't give the piece back
        self.sizes = np.zeros((0, 3), np.int64)  # A tokens, B tokens and groups
        self.links = np.zeros(0, np.int64)

    def learn(self, texts: list[str]) -> None:
        """Align pieces that aren't known yet."""
        for at in range(0, len(texts), 10_000):
            some = texts[at : at + 10_000]
            a = [e.ids for e in self.a.encode_batch([f" {t}" for t in some], add_special_tokens=False)]
            b = self.b.encode(some, num_threads=1)
            whole = [f" {t}".encode() for t in some]
            same = [b"".join(map(self.a_bytes.__getitem__, x)) == w == b"".join(map(self.b_bytes.__getitem__, y)) for w, x, y in zip(whole, a, b)]
            order = sorted(range(len(some)), key=same.__getitem__, reverse=True)
            good = sum(same)
            self.known.update({some[k]: len(self.groups) + n for n, k in enumerate(order)})
            if good:
                self._align([a[k] for k in order[:good]], [b[k] for k in order[:good]])
            self.groups += [None] * (len(some) - good)
            self.sizes = np.concatenate([self.sizes, np.zeros((len(some) - good, 3), np.int64)])

    def _align(self, a: list[list[int]], b: list[list[int]]) -> None:
        """Cut pieces, laid end to end, where tokens of both end."""
        n_a, n_b = np.array(list(map(len, a))), np.array(list(map(len, b)))
        a_ids, b_ids = np.array(list(chain.from_iterable(a))), np.array(list(chain.from_iterable(b)))
        a_end, b_end = np.cumsum(self.a_length[a_ids]), np.cumsum(self.b_length[b_ids])
        shared = np.intersect1d(a_end, b_end, assume_unique=True)
        links = a_ids[np.searchsorted(a_end, shared)] << 32 | b_ids[np.searchsorted(b_end, shared)]
        # a group's A tokens, then its B tokens
        side = np.concatenate([2 * np.searchsorted(shared, a_end), 2 * np.searchsorted(shared, b_end) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        follows = np.diff(side, append=side[-1] + 1)
        separator = np.where(follows == 0, 0, np.where(side % 2 == 0, 1, 2))
        written = self.written[separator, np.concatenate([a_ids, b_ids])[order]].tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        self.groups += [b"".join(written[i:j])[:-1] for i, j in zip([0, *ends], ends)]
        n_groups = np.diff(np.searchsorted(shared, a_end[np.cumsum(n_a) - 1], side="right"), prepend=0)
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups], axis=1)])
        self.links = np.concatenate([self.links, links])


_DOCUMENT = [("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string())]
_LIST = [("pair", pa.int64()), ("plane", pa.int32()), ("held", pa.int32()), ("documents", pa.int32()), ("bitmap", pa.binary())]
LISTS = pa.schema([("block", pa.int64()), *_LIST, *_DOCUMENT])
_SPARK = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
LISTS_SCHEMA = ", ".join(f"{f.name} {_SPARK[f.type]}" for f in LISTS)


def _rows(block: int, n: int, **columns) -> pa.RecordBatch:
    held = {"block": pa.array(np.full(n, block))} | columns
    return pa.RecordBatch.from_arrays([pa.array(held[f.name], f.type) if f.name in held else pa.nulls(n, f.type) for f in LISTS], schema=LISTS)


def write_bitmaps(pair: np.ndarray, place: np.ndarray, times: np.ndarray, texts: int) -> Iterator[dict]:
    """The inverted lists of a block's (pair, place, times), sorted by pair and place.

    A plane's places are written as 16-bit numbers, or as ``texts`` bits where
    these are shorter.
    """
    plane = 0
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    documents = dict(zip(pair[starts].tolist(), np.diff(starts, append=len(pair)).tolist()))
    while times.any():
        some = (times & 1).astype(bool)
        pairs, first, held = np.unique(pair[some], return_index=True, return_counts=True)
        data, width = place[some].astype("<u2"), (texts + 7) // 8
        bitmaps = []
        for at, n in zip(first.tolist(), held.tolist()):
            places = data[at : at + n]
            if 2 * n > width:
                bits = np.zeros(width * 8, np.uint8)
                bits[places] = 1
                bitmaps.append(np.packbits(bits).tobytes())
            else:
                bitmaps.append(places.tobytes())
        # every document of the pair counts once, on the pair's lowest plane
        yield {"pair": pairs, "plane": np.full(len(pairs), plane), "held": held, "documents": [documents.pop(p, 0) for p in pairs.tolist()], "bitmap": bitmaps}
        times, plane = times >> 1, plane + 1


def read_bitmaps(bitmaps: list[bytes], held: np.ndarray) -> np.ndarray:
    """The places of all bitmaps, one after the other."""
    parts = [np.frombuffer(b, "<u2") if len(b) == 2 * n else np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))) for b, n in zip(bitmaps, held.tolist())]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


class _Block:
    """Counts and inverted lists of consecutive texts."""

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self.documents: list[list] = []
        self.pieces: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.chars = 0

    def add(self, doc_ids: list, texts: list[str | None]) -> None:
        """Add texts that are short together."""
        self._add([[doc_id, [text] if text else []] for doc_id, text in zip(doc_ids, texts)])

    def add_long(self, doc_id: int | None, text: str) -> None:
        self._add([[doc_id, runs(text)]])

    def _add(self, texts: list) -> None:
        cut = [[pieces(part) for part in parts] for _, parts in texts] if len(texts) > 1 else None
        if cut is not None:
            self._learn({p for parts in cut for part in parts for p in part})
        for k, (doc_id, parts) in enumerate(texts):
            self._document(doc_id, cut[k] if cut is not None else map(pieces, parts))

    def _learn(self, found: set[str]) -> None:
        new = [p for p in found if p not in self.aligner.known]
        if new:
            self.aligner.learn(new)

    def _document(self, doc_id: int | None, parts) -> None:
        aligner, said, place = self.aligner, hashlib.sha256(), len(self.documents)
        sizes, found, whole, some = np.zeros(3, np.int64), [], True, False
        for part in parts:
            self.chars += sum(map(len, part)) + len(part)
            if missing := [p for p in set(part) if p not in aligner.known]:
                aligner.learn(missing)
            numbers = list(map(aligner.known.__getitem__, part))
            groups = list(map(aligner.groups.__getitem__, numbers))
            if None in groups:
                whole = False
                break
            said.update((b";" if some else b"") + b";".join(groups))
            some = True
            found.append(np.unique(numbers, return_counts=True))
        if whole and some:
            for number, times in found:
                self.pieces.append((np.full(len(number), place), number, times))
            sizes = sum((aligner.sizes[number] * times[:, None]).sum(axis=0) for number, times in found)
        self.documents.append([place, doc_id, *sizes.tolist(), said.hexdigest() if whole and some else ""])

    def finish(self, block: int) -> Iterator[pa.RecordBatch]:
        yield _rows(block, len(self.documents), **dict(zip([name for name, _ in _DOCUMENT], map(list, zip(*self.documents)))))
        if not self.pieces:
            return
        place, number, times = (np.concatenate(c) for c in zip(*self.pieces))
        size, links = self.aligner.sizes[:, 2], self.aligner.links
        begin = np.cumsum(size) - size
        n = size[number]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pair, place, times = links[np.repeat(begin[number], n) + within], np.repeat(place, n), np.repeat(times, n)
        order = np.lexsort((place, pair))
        pair, place, times = pair[order], place[order], times[order]
        first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
        for lists in write_bitmaps(pair[first], place[first], np.add.reduceat(times, first), len(self.documents)):
            yield _rows(block, len(lists["pair"]), **lists)


def _lists(batches: Iterator[pa.RecordBatch], byte_tokenizer: str, piece_tokenizer: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    aligner = Aligner(byte_tokenizer, piece_tokenizer)
    number, block = TaskContext.get().partitionId() << 32, _Block(aligner)
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            ids, texts = (c.to_pylist() for c in batch.slice(at, 512).columns)
            short = [t is None or len(t) <= RUN_CHARS // 8 for t in texts]
            block.add([i for i, s in zip(ids, short) if s], [t for t, s in zip(texts, short) if s])
            for doc_id, text, s in zip(ids, texts, short):
                if not s:
                    block.add_long(doc_id, text)
            if block.chars >= BLOCK_CHARS or len(block.documents) >= BLOCK_TEXTS:
                yield from block.finish(number)
                if len(aligner.known) > KNOWN_PIECES:
                    aligner.forget()
                number, block = number + 1, _Block(aligner)
    if block.documents:
        yield from block.finish(number)


def pair_lists(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Encode all ``docs`` and store what they link: a row for each document (null
    ``pair``) and one for each pair, plane and block, read back from the shared folder."""
    spark = docs.sparkSession
    folder = run_dir(spark, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _lists(b, byte_tokenizer, piece_tokenizer), LISTS_SCHEMA).write.parquet(folder)
    return spark.read.schema(LISTS_SCHEMA).parquet(folder)


def pair_scores(lists: DataFrame) -> DataFrame:
    """For each linked ``pair`` of ids: ``a``, ``b``, the ``documents`` that link it,
    all its ``links``, and whether no other A id has more links with this ``b``."""
    links = F.sum(F.expr("shiftleft(CAST(held AS BIGINT), plane)")).alias("links")
    counted = lists.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("documents").alias("documents"), links)
    a, b = F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b")
    highest = F.max("links").over(Window.partitionBy("b"))
    return counted.select("pair", a, b, "documents", "links").withColumn("best", F.col("links") == highest)


RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _return_scores(block: pa.Table) -> pa.Table:
    """Add up in each document of a block what its pairs' lists bring."""
    is_list = block.column("pair").is_valid()
    documents, lists = block.filter(pc.invert(is_list)).sort_by("place"), block.filter(is_list)
    held, plane, links, best = (lists.column(c).to_numpy().astype(np.int64) for c in ("held", "plane", "links", "best"))
    place = read_bitmaps(lists.column("bitmap").to_pylist(), held)
    sums = np.zeros((2, documents.num_rows), np.int64)
    np.add.at(sums[0], place, np.repeat(best << plane, held))
    np.add.at(sums[1], place, np.repeat(links << plane, held))
    columns = [documents.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
    names = [part.split()[0] for part in RESULT.split(", ")]
    return pa.table([*columns, pa.array(sums[0]), pa.array(sums[1]), documents.column("groups_sha256")], names=names)


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document.

    ``byte_tokenizer`` is the file of a byte-level tokenizer (A), which gets a blank
    and the text, ``piece_tokenizer`` that of a piece tokenizer (B), which puts the
    blank there itself. Bytes where tokens of both end cut a text into groups.
    Returns for each row of ``docs`` its ``doc_id``, tokens, groups and links, the
    links whose pair is the most frequent of its B id (``n_best``), the sum of the
    links' frequencies in the corpus (``count_sum``), and the SHA-256 of the groups,
    written as ``a1,a2|b1;a3|b2``.

    A null or empty text, and one that either tokenizer doesn't give back byte for
    byte, has no tokens: zeros and an empty string. Ids may be null or repeat.
    Other columns are ignored; an empty table gives no rows.
    """
    lists = pair_lists(docs, byte_tokenizer, piece_tokenizer)
    scores = pair_scores(lists).select("pair", "links", F.col("best").cast("int").alias("best"))
    returned = lists.where("pair IS NOT NULL").join(scores, "pair")
    documents = lists.where("pair IS NULL")
    return documents.unionByName(returned, allowMissingColumns=True).groupBy("block").applyInArrow(_return_scores, RESULT)


def aligned_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Matching tokens of all ``documents`` for two public tokenizers."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_documents(docs, *(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
