"""Token alignment against encoding whole texts and counting every link."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np

from cabflow.llm import token_alignment
from cabflow.llm.token_alignment import Aligner, align_documents, pair_lists, pair_scores

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [
    None, "", " ", "a", " lead", "trail ", "two  blanks", "line\nbreak \n indented", "tab\tend\n", "<|endoftext|> and </s>", "a▁b", "▁", "it's 1234,5 ok",
    "é ü ß 漢字 🙂🙂", " x  y", "\x1c z", "same words same words same words", "same words", "Same words", "(a) [b] 'c' \"d\"", "x" * 300,
]


def _expected(texts: list[str | None]) -> tuple[list[tuple], Counter, Counter]:
    aligner, links, documents, found = Aligner(*FILES), Counter(), Counter(), []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = aligner.a.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        a_parts, b_parts = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
        if not b"".join(a_parts) == whole == b"".join(b_parts):
            found.append(None)
            continue
        a_ends, b_ends = np.cumsum(list(map(len, a_parts))).tolist(), np.cumsum(list(map(len, b_parts))).tolist()
        own, groups, i, j = [], [], 0, 0
        a_at, b_at = ({end: k + 1 for k, end in enumerate(ends)} for ends in (a_ends, b_ends))
        for end in sorted(a_at.keys() & b_at.keys()):
            to_a, to_b = a_at[end], b_at[end]
            own.append((a[to_a - 1], b[to_b - 1]))
            groups.append(f"{','.join(map(str, a[i:to_a]))}|{','.join(map(str, b[j:to_b]))}")
            i, j = to_a, to_b
        links.update(own)
        documents.update(set(own))
        found.append((len(a), len(b), own, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest: Counter = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    rows = []
    for row in found:
        if row is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, own, said = row
            rows.append((n_a, n_b, len(own), len(own), sum(links[p] == highest[p[1]] for p in own), sum(links[p] for p in own), said))
    return rows, links, documents


def test_equals_encoding_whole_texts(spark):
    pick = random.Random(5)
    words = ["the", "And", "unbelievable", "x1", "12,5", "naïve", "to-do", "the", "the"]
    texts = ODD + [" ".join(pick.choices(words, k=pick.randint(1, 30))) for _ in range(150)] + ["yyy rare"]
    texts.append(" ".join(pick.choices(words, k=token_alignment.RUN_CHARS // 4)))  # takes more than one run
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    rows, links, documents = _expected(texts)
    assert {r.doc_id: tuple(r)[1:] for r in align_documents(docs, *FILES).collect()} == dict(enumerate(rows))
    scores = pair_scores(pair_lists(docs, *FILES)).collect()
    assert {(r.a, r.b): (r.links, r.documents) for r in scores} == {p: (n, documents[p]) for p, n in links.items()}


def test_runs_cut_where_pieces_do(monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN_CHARS", 10)
    text = " one two  three\nfour five, six   seven eight "
    assert [p for run in token_alignment.runs(text) for p in token_alignment.pieces(run)] == token_alignment.pieces(text)


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a"), (1, "a"), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in align_documents(docs, *FILES).collect()) == [(0, 1, 3), (0, 2, 4), (1, 0, 0), (1, 1, 3)]
    assert align_documents(docs.where("false"), *FILES).count() == 0
