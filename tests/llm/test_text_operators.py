"""The text operators on small made-up tables, against plain computations."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cabflow.llm import chat_format, language_model, line_quality, main_text, mixing, packing, quality_rules, toxicity, vector_search
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the cat and the dog went to the sea in a small boat that was made of wood and sailed for days"
# made-up documents: null, empty and blank texts, copies, near copies, one long text
TEXTS = [None, "", " \n\t ", "Short text", "short TEXT", PROSE, PROSE, PROSE + " today", PROSE.upper(), "\n".join([PROSE] * 3), "é " * 50 + "x", " ".join(f"w{k}" for k in range(3000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 4 == 0 else f"s{k % 3}", "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def words(text):
    return WORD.findall(text or "")


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(docs, path, length=64, hold=4).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = list(itertools.chain.from_iterable(p.ids for p in own))
        assert ids == Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for _, sequence in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        at = 0
        for piece in sequence:
            assert piece.offset == at
            at += len(piece.ids)
        assert at <= 64


def test_packing_takes_null_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    big = (1 << 60) + 1
    table = spark.createDataFrame([(big, PROSE), (None, PROSE), (7, "")], "doc_id long, text string").coalesce(1)
    pieces = packing.pack(table, path, length=16, hold=1).collect()
    sizes = Counter()
    for piece in pieces:
        sizes[piece.doc_id] += len(piece.ids)
    assert sizes[big] == sizes[None] > 16 and sizes[7] == 1 and len(sizes) == 3


def test_packing_follows_the_written_order(spark, scratch):
    # later files are larger, and larger files are read first
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("array_join(transform(sequence(0, id * id div 40), k -> hex(xxhash64(id, k))), ' ')").alias("text"))
    rows.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(scratch)
    table = spark.read.parquet(scratch)
    assert [r.doc_id for r in table.select("doc_id").collect()] != list(range(400))
    pieces = corpus_pipeline.pack_sequences(spark, table, "").drop("ids").collect()
    order = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert list(dict.fromkeys(order)) == list(range(400)) and order == sorted(order)


def test_cuts_cost_the_least():
    def cost(cuts, places, penalties):
        return sum(10 - (b - a) + penalties[places.index(b)] for a, b in zip([0, *cuts], cuts))

    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.cumsum(rng.integers(1, 7, 9)).tolist()
        penalties = rng.integers(0, 9, 9).tolist()
        plans = (sorted(inner) + [places[-1]] for r in range(9) for inner in itertools.combinations(places[:-1], r))
        best = min(cost(p, places, penalties) for p in plans if max(np.diff([0, *p])) <= 10)
        assert cost(packing.choose_cuts(places, penalties, 10), places, penalties) == best


def test_rules_measure_exactly(docs):
    for row in quality_rules.apply_rules(docs).collect():
        found = words(row.text)
        runs = Counter(tuple(found[k : k + 5]) for k in range(len(found) - 4))
        covered = {k + i for k in range(len(found) - 4) if runs[tuple(found[k : k + 5])] > 1 for i in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert row.score == "clash"
        if row.text == PROSE:
            assert row.kept


def test_texts_without_common_words_are_rejected(spark):
    # made-up texts: invented words in ordinary letters, and the same with common words of each language
    odd = [f"{a}{b}{c}o" for a in ("bal", "kir", "mun", "tef") for b in "aeiou" for c in ("rn", "st", "lp", "gd", "v")]
    rows = [("none", " ".join(odd))]
    for language, shares in quality_rules.WORD_SHARES.items():
        common = [w for w, share in shares.items() for _ in range(round(130 * share))]
        rows.append((language, " ".join(w for pair in itertools.zip_longest(odd, common) for w in pair if w)))
    table = spark.createDataFrame(rows, "doc_id string, text string")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(table).collect()}
    assert kept == {"none": False, "en": True, "de": True, "fr": True, "es": True}


def test_one_of_each_group_with_odd_ids(spark):
    # made-up rows: null and repeated ids, with texts that differ and texts that don't
    other = " ".join(f"w{k}" for k in range(40))
    rows = [(None, PROSE), (None, other), (None, PROSE.upper()), (3, "one two"), (3, "three four"), (3, "three four"), (2, other), (3, other + " more"), (5, ""), (5, ""), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, (r.text or "").lower()) for r in corpus_pipeline.keep_one_of_each_group(spark, table, "").collect())
    assert kept == Counter([(None, PROSE), (3, "one two"), (3, "three four"), (2, other), (5, ""), (None, "")])


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(words(t)) for k, t in enumerate(TEXTS)}
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert abs(sum(r.taken for r in rows) - 1.5 * total) < len(targets) + 1
    assert all(0 <= p <= 1 for r in rows for p in r.positions)


def test_base_score_is_the_unigram_model(docs):
    rows = language_model.score_texts(docs, F.col("doc_id") == 5).collect()
    tokens = {k: words((t or "").lower()) + ["\n"] for k, t in enumerate(TEXTS)}
    counts = Counter(w for k, found in tokens.items() if k != 5 for w in found)
    total = sum(counts.values())
    for row in rows:
        want = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[row.doc_id])
        assert row.base_score == pytest.approx(want)
        assert row.score < 0 and row.n_tokens == len(tokens[row.doc_id]) and row.train_tokens == total


def test_each_word_has_a_context_of_its_own(spark):
    # made-up texts: each of 60,000 words is always followed by the same one of two words
    names = [f"n{k}x" for k in range(60_000)]
    follower = np.random.default_rng(3).integers(0, 2, len(names))
    say = lambda keys, other=0: " ".join(f"{names[k]} {('yes', 'no')[follower[k] ^ other]}" for k in keys)
    orders = [np.random.default_rng(k).permutation(len(names)) for k in range(4)]
    rows = [(k, say(order)) for k, order in enumerate(orders)] + [(10, say(range(0, 60_000, 20))), (11, say(range(0, 60_000, 20), 1))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_texts(table, F.col("doc_id") >= 10).collect()}
    assert score[10] - score[11] > 3000 * 0.4


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 8))
    vectors[50:60] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_matches(table, table.where("vec_id % 20 = 0"), 5).collect()
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        want = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == want


def test_chat_turns_read_back():
    # made-up turns built from the template's own control strings
    parts = ["\\", "###", "### user: ", "</turn>", "\n", "\n</turn>\n", "a"]
    for said in itertools.product(parts, repeat=3):
        turns = [("user", "".join(said)), ("a:b\n%", "".join(reversed(said)))]
        assert [t[:2] for t in chat_format.parse(chat_format.render(turns))] == turns


def test_main_text_leaves_out_what_surrounds_it():
    page = """<body><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav><div class="content"><h2>Fish &amp; chips</h2>
    <p>A long paragraph, with commas, about what people like to eat by the sea.<p>Second   one.</div>
    <div id="comments"><p>I disagree, strongly, with all of this, you know.</p></div><form>Subscribe</form></body>"""
    assert main_text.main_text(page) == "Fish & chips A long paragraph, with commas, about what people like to eat by the sea. Second one."
    assert main_text.main_text(None) == "" and main_text.main_text("just text") == "just text"


def test_main_text_keeps_wrappers_and_topics():
    said = "A long paragraph, with commas, about what people like to eat by the sea."
    for name in ("content-sidebar-wrap", "has-sidebar"):
        assert main_text.main_text(f"<body><div class='{name}'><article><p>{said}</article><div class=sidebar>More, and more</div></div></body>") == said
        assert main_text.main_text(f"<body><div class='{name}'><p>{said}</div><div class='ad-box'>Buy, now</div></body>") == said
    page = f"<article><p>{said}</p><section id='related-work'><h2 id='social-costs'>Costs</h2><p>{said}</p></section><div class='big ad'>Buy, now</div></article>"
    assert main_text.main_text(page) == f"{said} Costs {said}"
    comments = f"<div id=comments><article><p>{said * 3}</p></article></div>"
    assert main_text.main_text(f"<body><article><p>{said}</p></article>{comments}</body>") == said


@pytest.mark.parametrize("learn", [(line_quality, "%%% ### $$$ &&& " * 6), (toxicity, "you are a pathetic moron and a worthless idiot ")])
def test_classifiers_on_unseen_texts(spark, learn):
    # made-up texts: ordinary ones, and ones that carry the given mark
    module, mark = learn
    plain = [f"{PROSE} number {k} of many, said the man.\n{PROSE}." for k in range(60)]
    rows = [(k, mark + text if k % 3 == 0 else text, int((k % 3 == 0) == (module is toxicity))) for k, text in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = module.train(table.where("doc_id < 45").select("text", "label"))
    scores = {r.doc_id: r.score for r in module.score(table.select("doc_id", "text"), model).collect()}
    assert all((scores[k] >= 0.3) == bool(label) for k, _, label in rows if k >= 45)
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in module.score(odd, model).collect())


def test_checksums(spark):
    piece = spark.createDataFrame([([1, 70000], 3, 0, 2, 5, 0)], "ids array<int>, doc_id long, start long, doc_tokens long, sequence_id long, offset long")
    assert packing.piece_checksums(piece).first().ids_crc32 == zlib.crc32(np.array([1, 70000], "<u4").tobytes())
