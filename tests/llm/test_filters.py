"""Text filters against brute force, exact SQL results and held-out labels, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import language_model, toxicity
from riskloom.llm.exact_dedup import exact_duplicates
from riskloom.llm.html_text import main_text
from riskloom.llm.labelled import labelled_sample
from riskloom.llm.language_model import END, score_texts, words_of
from riskloom.llm.line_quality import fit_line_quality, quality_scores
from riskloom.llm.quality_rules import quality_verdicts
from riskloom.llm.toxicity import fit_toxicity, toxicity_scores, without_toxic

WORDS = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: every fourth is junk, every fifth carries an insult."""
    rng = random.Random(1)
    rows = []
    for i in range(240):
        words = [rng.choice(["sun", "rain", "wind", "cloud", "river", "stone"]) + rng.choice(["", "s", "y"]) for _ in range(90)]
        if i % 4 == 0:
            words = [w.upper() + "***" for w in words]
        if i % 5 == 0:
            words[7] = "nitwit"
        rows.append((i, " ".join(words[:45]) + "\n" + " ".join(words[45:]), int(i % 4 != 0), int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "x") for i, t, _, _ in corpus] + [(900, None, None), (901, "", "x")],
                                 "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def labels(spark, corpus):
    return spark.createDataFrame([(i, q, t) for i, _, q, t in corpus], "doc_id long, quality int, toxic int")


def test_toxicity_finds_held_out_insults(docs, labels, corpus, tmp_path):
    model = fit_toxicity(labelled_sample(docs, labels.where("doc_id < 160"), "toxic", f"{tmp_path}/sample"))
    found = {r.doc_id: r.toxicity for r in toxicity_scores(docs, model).collect()}
    assert all((found[i] >= 0.5) == bool(toxic) for i, _, _, toxic in corpus) and found[900] == found[901] < 0.5
    assert without_toxic(docs, model).columns == docs.columns
    assert without_toxic(docs, model).count() == 2 + sum(1 - toxic for *_, toxic in corpus)
    empty = labelled_sample(docs, labels.where("false"), "toxic", f"{tmp_path}/none")
    assert toxicity_scores(docs, fit_toxicity(empty)).where("toxicity < 0.5").count() == docs.count()


def test_line_quality_finds_held_out_junk(docs, labels, corpus, tmp_path):
    model = fit_line_quality(labelled_sample(docs, labels.where("doc_id < 160"), "quality", f"{tmp_path}/sample"))
    found = {r.doc_id: r.quality for r in quality_scores(docs, model).collect()}
    assert all((found[i] >= 0.5) == bool(quality) for i, _, quality, _ in corpus) and 0 <= found[900] == found[901] <= 1


def test_quality_rules_equal_brute_force(spark, docs, labels, corpus):
    extra = [(1000, "a b c a b c x"), (1001, "a a a a"), (1002, "one\n\n one\none\n one"), (1003, "#|<> é &\v\fx"),
             (1004, "p q r " * 40)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    found = {r.doc_id: r for r in quality_verdicts(every, labels.where("quality = 1")).collect()}
    for row in every.collect():
        text = row.text or ""
        words = re.findall(WORDS, text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(WORDS, line)]
        r = found[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert all(found[i].kept == bool(quality) for i, _, quality, _ in corpus)


def test_exact_duplicates(spark):
    rows = [(5, "a  b"), (3, "a\nb"), (9, "a b"), (4, "a b "), (7, None), (6, ""), (None, "a b"), (None, "alone"), (3, "a b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, group_size int")
    expected = Counter([(5, 3, 5, False), (3, 3, 5, True), (9, 3, 5, False), (4, 4, 1, True), (7, 6, 2, False),
                        (6, 6, 2, True), (None, 3, 5, False), (None, None, 1, True), (3, 3, 5, True)])
    for digest in (lambda t: F.sha2(t, 256), lambda t: F.lit("same")):  # the second one makes all digests clash
        found = exact_duplicates(docs, digest).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected
    assert exact_duplicates(docs.where("false")).count() == 0


def test_language_model_counts_and_order(docs, corpus):
    training = docs.where("doc_id % 3 <> 0")
    found = {r.doc_id: r for r in score_texts(docs, training).collect()}
    counts = Counter(w for r in training.collect() for w in words_of(r.text))
    total, kinds = sum(counts.values()), len(counts)
    for row in docs.collect():
        words, r = words_of(row.text), found[row.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words))
        assert r.score < 0
    assert words_of("A É\x0bb") == [b"a", "É".encode(), b"b", END]
    assert score_texts(docs, training.where("false")).where("n_known = 0 and score <= 0").count() == docs.count()


@pytest.mark.parametrize("looked_up", [1 << 21, 300, 0])
def test_language_model_keeps_repeated_ngrams_at_every_size(spark, monkeypatch, looked_up):
    monkeypatch.setattr(language_model, "LOOKED_UP", looked_up)
    rng = random.Random(2)
    # Made-up texts: pairs that occur twice must count although the corpus holds 600,000 tokens.
    texts = ["north wind brings cold rain", "the north wind brings snow", *(
        " ".join(rng.choices("abcdefgh", k=3000)) for _ in range(200))]
    rows = spark.createDataFrame(list(enumerate([*texts, "wind brings a new north", "brings north wind cold"])),
                                 "doc_id long, text string")
    training = rows.where(F.col("doc_id") < len(texts))
    found = {r.doc_id: r.score for r in score_texts(rows.where("doc_id < 5 or doc_id > 201"), training).collect()}
    counts = [Counter(g for t in texts for w in [words_of(t)] for g in zip(*(w[i:] for i in range(n)))) for n in (1, 2, 3)]
    total, kinds = counts[0].total(), len(counts[0])
    following = {}
    for grams in counts[1:]:
        for gram, n in grams.items():
            if n >= 2:
                following.setdefault(gram[:-1], []).append(gram)

    def probability(gram):
        """Of the last word after the others, not in logarithms."""
        if len(gram) == 1:
            return (counts[0][gram] or kinds) / (total + kinds)
        n, context = counts[len(gram) - 1][gram], gram[:-1]
        share = lambda g: (counts[len(g) - 1][g] - 0.5) / counts[len(g) - 2][g[:-1]]
        if n >= 2:
            return share(gram)
        if context not in following:
            return probability(gram[1:])
        used = sum(map(share, following[context]))
        lower = sum(probability(g[1:]) for g in following[context])
        return max(1 - used, 1e-9) / max(1 - lower, 1e-9) * probability(gram[1:])

    for row in rows.where(F.col("doc_id").isin(list(found))).collect():
        words = words_of(row.text)
        cached = {g: log10(probability(g)) for g in {tuple(words[max(0, i - 2):i + 1]) for i in range(len(words))}}
        assert found[row.doc_id] == pytest.approx(sum(cached[tuple(words[max(0, i - 2):i + 1])] for i in range(len(words))))


def test_main_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies to give you the best experience on this long page</div>
      <main><h1>Big &amp; small</h1><p>First  paragraph with<br>many words in it, and more of them.</p><p>No.</p>
      <form><label>Search</label></form><script>var x = "<p>no</p>";</script>
      <p>Last <b>paragraph <i>has</i> enough words to count as text.<p>End</main>
      <section id="comments"><p>I am a reader and this is my long comment about it.</p></section><footer>(c)</footer>"""
    assert main_text(page) == ("Big & small\nFirst paragraph with many words in it, and more of them.\nNo.\n"
                               "Last paragraph has enough words to count as text.\nEnd")
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_keeps_short_parts_of_the_content():
    long = "This paragraph has more than enough words in it to stand out as text on any page."
    blocks = ["A title", long, "Short.", long + " " + long, "End"]
    nav = "<nav><a>Home</a></nav>"
    assert main_text(f"{nav}<div>{''.join(f'<div>{b}</div>' for b in blocks)}</div>") == "\n".join(blocks)
    assert main_text(f"{nav}<article><p>{long}</p><p>{long}</p></article><article><p>Brief.</p></article>") == (
        f"{long}\n{long}\nBrief.")


def test_main_text_ends_hidden_parts_where_they_end():
    long = "This paragraph has more than enough words in it to stand out as text on any page."
    for names in ("content no-sidebar", "site has-sidebar"):
        assert main_text(f'<div class="{names}"><p>{long}</p></div>') == long
    assert main_text(f'<div class="sidebar-layout"><article><p>{long}</p></article><p>Links</p></div>') == long
    assert main_text(f'<div id="comments"><article class="comment"><p>{long}</p></article></div>') == ""
    assert main_text(f'<div><p class="ad">Buy<p>{long}<ul><li class="share">Share<li>Item</ul></div>') == f"{long}\nItem"


def test_main_text_reads_names_as_a_whole():
    long = "This paragraph has more than enough words in it to stand out as text on any page."
    assert main_text(f'<article><header class="entry-header"><h1>Title</h1></header><p>{long}</p></article>') == f"Title\n{long}"
    for names in ('class="navy"', 'id="social-history"', 'class="text-widget"', 'class="widget"'):
        assert main_text(f"<article><div {names}><p>{long}</p></div></article>") == long
    for names in ("comments", "comment-list", "related-links"):
        assert main_text(f'<section class="{names}"><article><p>{long}</p></article></section>') == ""
    assert main_text(f'<div class="site-footer"><p>{long}</p></div><div><p>{long}</p></div>') == long


def test_main_text_is_where_the_text_is_dense(monkeypatch):
    long = "This paragraph has more than enough words in it to stand out as text on any page."
    page = f"<article><h1>Title</h1><div><p>{long}</p><p>{long}</p></div></article><div><article><p>More</p></article></div>"
    assert main_text(page) == f"Title\n{long}\n{long}"
    monkeypatch.setattr("riskloom.llm.html_text.content_lines", lambda ratios: ratios > 0)
    assert main_text(page) == f"Title\n{long}\n{long}\nMore"


def test_long_texts_are_scored_whole():
    text = "".join(chr(97 + i * i % 23) + " " * (i % 7 == 0) for i in range(toxicity.BYTES_AT_ONCE + 500)) + "rare end"
    buckets = np.unique(toxicity.gram_buckets(text))
    model = toxicity.ToxicityModel(buckets, np.full(len(buckets), 1 / len(buckets)), -1.0)
    assert model.score(text) == pytest.approx(0.5)
