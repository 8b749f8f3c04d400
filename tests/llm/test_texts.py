"""Classifiers, page texts, mixing and packing on small rows, odd ones included."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import jobs, toxicity
from starloom.llm.html_text import visible_text
from starloom.llm.language_id import fit_language_model, language_of
from starloom.llm.mixing import document_rates
from starloom.llm.packing import best_fit, pack_pieces, token_pieces
from starloom.llm.toxicity import fit_toxicity_model, toxicity_of

ODD = [None, "", " \n ", "½ ² 3 !?", "Ünï 漢字   it's we'LL", "x" * 5000, "Don't (stop)... é ΑΣ <|endoftext|>"]


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    pick = random.Random(1)
    letters = {"aa": "abcde", "bb": "defgh"}
    rows = [("".join(pick.choices(letters[k] + " ", k=80)), k) for k in letters for _ in range(30)]
    labelled = spark.createDataFrame([*rows, (None, "aa"), ("abc", None)], "text string, lang string")
    docs = spark.createDataFrame([(t,) for t in [*ODD[:4], "abcab abba", "GHFG hgf"]], "text string")
    found = docs.select(language_of(F.col("text"), fit_language_model(labelled), docs).alias("f")).collect()
    assert [r.f.lang_pred for r in found] == ["und"] * 4 + ["aa", "bb"]
    assert all(0 <= r.f.score <= 1 for r in found)
    nothing = fit_language_model(labelled.where("false"))
    assert docs.select(language_of(F.col("text"), nothing, docs)["lang_pred"]).distinct().count() == 1


def test_held_out_documents_get_the_right_language_and_toxicity(spark, data_root):
    source = f"{data_root}/sf0.01"
    truth = jobs.read_table(spark, source, "documents").select("doc_id", "lang")
    found = jobs.language_id(spark, source).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = jobs.toxicity(spark, source).where("held_out")
    judged = judged.join(jobs.read_table(spark, source, "labels"), "doc_id")
    assert judged.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def split(spark, rows):
    """Documents and their labels from (text, toxic) rows."""
    both = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, toxic int")
    return both.select("doc_id", "text"), both.select("doc_id", "toxic")


def test_long_clean_texts_stay_clean(spark, data_root):
    source = f"{data_root}/sf0.01"
    docs, labels = (jobs.read_table(spark, source, name) for name in ("documents", "labels"))
    model = fit_toxicity_model(docs, labels)
    clean = [r.text for r in docs.join(labels, "doc_id").where("toxic = 0 and text is not null").select("text").collect()]
    short = [text for text in clean if model.score(text)[0] < 0.5]
    assert model.weights and len(short) > 0.98 * len(clean)
    assert all(model.score((text + "\n") * 300)[0] < 0.5 for text in short[:100])
    assert model.score("This is a harmless sentence. " * 100_000)[0] < 0.01
    assert fit_toxicity_model(docs.where("false"), labels).score("any text") == (0.0, [])


def test_toxic_sentences_are_located(spark):
    # Made-up insults for the test.
    rows = [(f"fine words here {n}. you zorgle now. more of it", 1) for n in range(40)]
    rows += [(f"fine words here {n}. you nice now. more of it", 0) for n in range(160)] + [(None, 1), ("zorgle", None)]
    model = fit_toxicity_model(*split(spark, rows))
    text = "Such a day! What a ZORGLE you are. Bye"
    docs = spark.createDataFrame([(t,) for t in [text, "Such a day! Bye", *ODD]], "text string")
    found = [r.f for r in docs.select(toxicity_of(F.col("text"), model, docs).alias("f")).collect()]
    assert [text[s.start : s.end].strip() for s in found[0].sentences] == ["What a ZORGLE you are."]
    assert found[0].score > 0.5 and all(f.score < 0.5 and not f.sentences for f in found[1:])


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(toxicity, "_fit", lambda texts, toxic: learned.extend(texts))
    rows = [(f"words {'abc'[n % 3]}", 0) for n in range(300)] + [(f"more {'x' * n}", 1) for n in range(10)]
    fit_toxicity_model(*split(spark, rows), max_documents=100)
    assert len(learned) == 13


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("just text &amp; more", "just text & more"),
        ("<p>One<p>two <b>bold</b><br>three", "One\n\ntwo bold\nthree"),
        ("<title>T</title><div>a</div><div hidden>b<p>c</div><i style='display: none'>d</i>e", "a\ne"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
        ("<table><tr><th>Name<th>N<tr><td>long one<td>1<tr><td>b<td>22</table>", "Name     | N\nlong one | 1\nb        | 22"),
        ("<pre>a  b\n  c</pre><script>var x='</p>'</script> 1 < 2", "a  b\n  c\n\n1 < 2"),
        ("<td>stray</td>" + "<i>" * 3000 + "deep", "stray\ndeep"),
        ("<table><form><tr><td>a<td>b</form></table>", "a | b"),
        ("<head><title>T</title><p>Text", "Text"),
        ("<head>\n<meta charset=utf-8><style>p {}</style>\nText<p>more", "Text\n\nmore"),
        ("<head><noscript><img alt=x></noscript><link rel=x></head><body>a", "a"),
        ("so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds", "so x=1 holds"),
        (
            "<table><tr><th rowspan=2>Name<th colspan=2>Size in cm<tr><td>w<td>h<tr><td>box<td>10<td>200</table>",
            "Name | Size in cm\n     | w  | h\nbox  | 10 | 200",
        ),
        ("<table><tr><td>a<td>b<tr><td colspan=2>a long cell<tr><td colspan=x>c<td rowspan=0>d</table>", "a | b\na long cell\nc | d"),
        ("<div style='visibility:hidden'>a<b style='visibility: visible'>b</b>c<hr></div>d", "b\nd"),
        ("<div style='display:none'><b style='visibility:visible'>b</b></div>d", "d"),
        ("<svg><title/><defs/><desc>d</desc><text>Jan</text><path d='M0'/><text>Feb</text></svg><p>b", "Jan Feb\n\nb"),
    ],
)
def test_page_layout(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(
    "page", ["<i>" * 30_000 + "<p>x" * 30_000, '<a "' * 100_000, "<table><tr>" + "<td colspan=1000 rowspan=9>x" * 20_000, "<b>\n" * 30_000]
)
def test_odd_pages_take_seconds(page):
    start = time.process_time()
    assert visible_text(page).count("x") == page.count("x")
    assert time.process_time() - start < 20


def test_rates_meet_the_targets(spark):
    good = [(n, " ".join(f"word{n}x{k}" for k in range(50 + n % 7))) for n in range(200)]
    poor = [(1000 + n, "same %% " * (40 + n % 5)) for n in range(200)]
    docs = spark.createDataFrame([*good, *poor, (5000, None), (None, "a b")], "doc_id long, text string")
    docs = docs.withColumns({"tokens": F.lit("x"), "domain": F.lit(1)})
    labelled = docs.where("doc_id % 2 = 0").select("doc_id", F.when(F.col("doc_id") < 1000, "good").otherwise("poor").alias("domain"))
    rates = document_rates(docs, labelled, {"good": 3, "poor": 1})
    sums = rates.agg(
        F.sum("tokens"), *[F.sum(F.col("tokens") * F.col("rate") * F.col("domains")[d]) for d in ("good", "poor")]
    ).first()
    assert sums[1] / sums[0] == pytest.approx(0.75, abs=0.001) and sums[2] / sums[0] == pytest.approx(0.25, abs=0.001)
    assert rates.count() == docs.count() and rates.where("rate < 0 or abs(copies - rate) >= 1").count() == 0
    assert {r.rate for r in document_rates(docs, labelled.where("false"), {"good": 1}).collect()} == {1.0}
    assert document_rates(docs.where("false"), labelled, {"good": 1}).count() == 0


def test_long_prose_is_as_good_as_short_prose(spark):
    pick = random.Random(4)
    vocabulary = [f"word{n}" for n in range(600)]
    prose = lambda words: " ".join(pick.choices(vocabulary, k=words))
    good = [(n, prose(200 + 5 * n)) for n in range(60)]
    poor = [(100 + n, " ".join(pick.choices(vocabulary[:60], k=200 + 5 * n))) for n in range(60)]
    docs = spark.createDataFrame([*good, *poor, (500, prose(30_050))], "doc_id long, text string")
    labelled = docs.where("doc_id < 500").select("doc_id", F.when(F.col("doc_id") < 100, "good").otherwise("poor").alias("domain"))
    found = document_rates(docs, labelled, {"good": 0.95, "poor": 0.05}).where("doc_id = 500").first()
    assert found.tokens == 30_050 and found.domains["good"] > 0.99


def test_topics_of_equal_style_are_told_apart(spark):
    pick = random.Random(5)
    topics = {t: [f"{t}{n:03}" for n in range(300)] for t in ("sea", "sky", "ice")}
    common = [f"all{n:03}" for n in range(300)]
    rows = [(n, " ".join(pick.choices(topics[t] + common, k=150)), t) for n, t in enumerate(sorted(topics) * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rates = document_rates(docs, docs.where("doc_id < 120").select("doc_id", "domain"), {"sea": 2, "sky": 1, "ice": 1})
    found = rates.join(docs.select("doc_id", "domain"), "doc_id").where("doc_id >= 120").collect()
    assert len(found) == 120 and sum(r.domains[r.domain] > 0.5 for r in found) >= 118
    assert found[0].reached == pytest.approx({"sea": 0.5, "sky": 0.25, "ice": 0.25}, abs=0.001)
    missed = document_rates(docs, docs.where("doc_id < 120").select("doc_id", "domain"), {"sea": 1}, max_steps=0).first()
    assert missed.reached["sea"] == pytest.approx(1 / 3, abs=0.02)


def test_pieces_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [*ODD, "Some words, some MORE words.\nAnd: the 's end!!", "word " * 700]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("length", F.lit("x"))
    packed = pack_pieces(token_pieces(docs, path, 64, keep_ids=True), len(texts), 64).collect()
    for doc_id, text in enumerate(texts):
        pieces = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [i for r in pieces for i in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.start == 64 * r.piece and r.length == len(r.ids) for r in pieces)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    for sequence in {r.sequence_id for r in packed}:
        at = 0
        for r in sorted((r for r in packed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_bins_respect_every_limit_and_none_is_spare():
    lengths = np.random.default_rng(2).integers(1, 400, 3000)
    demands = np.stack([lengths, np.ones(3000), lengths**2.0], axis=1)
    for limits, weights in (([2048, 2048, 2048**2], [1, 0, 0]), ([2048, 9, 5e5], [1, 1, 1])):
        bins = best_fit(demands, np.array(limits, float), np.array(weights, float))
        totals = np.stack([np.bincount(bins, d) for d in demands.T], axis=1)
        assert (totals <= limits).all()
        spare = (totals[:, None] + totals[None] <= limits).all(axis=2)
        assert not np.triu(spare, 1).any()  # no two sequences fit into one
        if weights == [1, 0, 0]:
            assert len(totals) == -(-demands[:, 0].sum() // 2048)
