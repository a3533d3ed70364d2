"""The text operators against brute force and round trips, on small made-up rows with odd cases."""

import gzip
import hashlib
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlens.llm import (bit_model, decontamination, html_text, jobs, language, mixing, near_copies, perplexity,
                          tokens, vector_copies, warc)

DOCS = "doc_id long, text string, lang string, source string, hash long"


def words(seed: int, n: int) -> str:
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near and exact copies, null, empty, very long, repeated and without an id; `hash` is a clashing name."""
    base = words(1, 300)
    near = base.split()
    near[50], near[200] = "changed", "too"
    rows = [(1, base), (2, " ".join(near)), (3, base.upper()), (4, words(2, 300)), (5, None), (6, ""), (7, None),
            (8, words(3, 30_000)), (9, "one two"), (9, "one two"), (None, words(4, 50)), (10, "!?!"), (11, words(5, 40) + " " + words(9, 20))]
    return spark.createDataFrame([(i, t, "en", "a" if (i or 0) % 3 else None, 0) for i, t in rows], DOCS).cache()


def test_near_copies(spark, docs):
    found = {r.doc_id: (r.class_id, r.kept) for r in near_copies.near_copy_classes(docs).collect()}
    assert {i for i, (c, _) in found.items() if c == 1} == {1, 2, 3}
    assert all(found[i] == (i, True) for i in (4, 5, 6, 7, 8, 9, 10, 11))
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10, 11]
    assert near_copies.near_copy_classes(docs.limit(0)).count() == 0


def test_texts_of_one_id_are_judged_apart(spark):
    # Made-up texts: id 5 has a copy of text 1 and one of its own.
    rows = [(1, words(1, 60)), (5, words(1, 60).upper()), (5, words(2, 60)), (5, words(2, 60)), (6, words(3, 60)), (None, None)]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "").lower() for r in kept) == sorted(["", words(1, 60), words(2, 60), words(3, 60)])


def test_similar_texts_agree_on_a_sketch():
    r = np.random.default_rng(3)
    for replaced, least in ((38, 0.9), (30, 0.97), (20, 0.99)):  # of 200 words
        texts = r.integers(1, 2**63, (300, 200), np.uint64)
        others = texts.copy()
        for row in others:
            row[r.choice(200, replaced, replace=False)] = r.integers(1, 2**63, replaced, np.uint64)
        a, b = [near_copies.order_sketches(t.reshape(-1), np.full(300, 200), 5, 2, 64) for t in (texts, others)]
        assert (a == b).any(axis=1).mean() >= least


def test_near_copies_in_one_sketch_are_all_found(spark):
    # Made-up texts. 3 is like 1 and 2, which are unlike each other.
    middle, other = words(0, 100).split(), words(1000, 30).split()
    chain = [other[:15] + middle[15:], middle[:85] + other[15:], middle]
    # Three pairs of copies; all have a long passage in common.
    pairs = [[*words(5, 75).split(), *words(5 + 1000 * group, 25 - end).split(), *["x"] * end] for group in (1, 2, 3) for end in (0, 1)]
    for texts, classes in ((chain, [1, 1, 1]), (pairs, [1, 1, 3, 3, 5, 5])):
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts, 1)], "doc_id long, text string")
        found = near_copies.near_copy_classes(docs, sketches=1).orderBy("doc_id").collect()
        assert [r.class_id for r in found] == classes


def test_benchmark_items(spark, docs):
    items = spark.createDataFrame([(1, words(9, 20)), (2, "one two"), (3, None), (4, words(77, 30)), (5, words(9, 20).upper())],
                                  "item_id long, text string")
    pairs = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert pairs == {(11, 1), (11, 5), (9, 2)}
    left = decontamination.remove_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 3
    assert decontamination.contained_items(docs.limit(0), items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_schedule_stays_within_one_block():
    shares = mixing.whole_shares({"a": 0.5, "b": 0.3, None: 0.2}, 1000)
    for source, slots in mixing.period_schedule(shares).items():
        had = np.cumsum(np.isin(np.arange(1000), slots))
        assert abs(had - shares[source] / 1000 * np.arange(1, 1001)).max() < 1


def test_mixing_keeps_every_row(spark, docs):
    mixed = mixing.mix_sources(docs, {"a": 1.0, None: 1.0}, block_rows=2)
    assert mixed.where("mix_pass = 0").count() == docs.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"a": 1.0})


def test_token_shards_round_trip(spark, docs):
    ranks = {bytes([i]): i for i in range(256)}  # each byte is a token
    path = f"{tempfile.mkdtemp(prefix='playlens-test-', dir='/tmp')}/shards"
    order = tokens.training_order(docs, ranks, 256, length=64, shard_sequences=100).cache()
    rows = order.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    got = {}
    for r in sorted(rows, key=lambda r: r.slot):
        for d in r.docs:
            got[d.doc] = got.get(d.doc, 0) + d["count"]
    assert got[8] == len(docs.where("doc_id = 8").first().text) + 1 and got[5] == 1 and got[9] == 16
    tokens.write_shards(order, path)
    shard = tokens.read_shard(spark, path, 1, 64, first=3)
    assert (shard[0] == np.frombuffer(next(r.tokens for r in rows if r.slot == 103), "<u2")).all()
    assert tokens.training_order(docs.limit(0), ranks, 256).count() == 0


def test_last_stage_writes_the_shards(spark, docs, monkeypatch):
    monkeypatch.setattr(jobs, "tokenizer_ranks", lambda: {bytes([i]): i for i in range(256)})  # each byte is a token
    found = corpus_pipeline.as_token_shards(spark, docs, "")
    rows = found.collect()
    assert [r.slot for r in rows] == list(range(len(rows))) and {d.doc for r in rows for d in r.docs} == {r.doc_id for r in docs.collect()}
    assert sum(r.n_tokens for r in rows) == sum(len(r.text or "") + 1 for r in docs.collect())
    file, = found.inputFiles()
    assert "/shard=0/" in file
    written = tokens.read_shard(spark, file.split("/shard=")[0], 0, 2048)
    assert written.tobytes() == b"".join(r.tokens for r in rows)
    assert corpus_pipeline.as_token_shards(spark, docs.limit(0), "").count() == 0


def test_permutation_is_one_to_one():
    for n in (1, 2, 5, 1000):
        assert sorted(tokens.permute(np.arange(n), n, key=9)) == list(range(n))


def test_language(spark, docs):
    # Made-up sentences in two languages.
    texts = [("the cat and the dog are in the house with all of them", "en"), ("der Hund und die Katze sind mit allen in dem Haus", "de")]
    labelled = spark.createDataFrame([(f"{t} {i}", k) for t, k in texts for i in range(9)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.CompressionClassifier(language.learn_dictionaries(labelled))
    assert model.predict("with the dog and all of them")[0] == "en" and model.predict("die Katze und dem Hund")[0] == "de"
    assert model.predict(None) == model.predict("12 ! \u00bd\u00b2\u2460") == ("und", 0.0)
    found = language.identify_language(docs, {})
    assert found.count() == docs.count() and found.where("lang_pred != 'und' or not lang_rejected").count() == 0


def test_language_margin_rejects_unlearnt_languages(spark):
    # Made-up languages of 80 words each.
    def text(seed: int, lang: int) -> str:
        return " ".join(random.Random(seed).choices(words(lang, 80).split(), k=40))
    labelled = spark.createDataFrame([(text(i, k), str(k)) for i in range(300) for k in (1, 2)], "text string, lang string")
    dictionaries = language.learn_dictionaries(labelled)
    margin = language.learn_margin(labelled, dictionaries)
    new = spark.createDataFrame([(i, text(1000 + i, s)) for i, s in enumerate([1] * 20 + [2] * 20 + [3] * 20)], "id int, text string")
    rejected = [r.id for r in language.identify_language(new, dictionaries, min_margin=margin).where("lang_rejected").collect()]
    assert margin > 0 and min(rejected) >= 40 and len(rejected) >= 18
    assert language.learn_margin(labelled.limit(0), {}) == 0


def test_language_margin_is_measured_on_all_other_texts(spark, monkeypatch):
    # Made-up languages of 80 words each; 20 texts of each make its dictionary.
    texts = [(" ".join(random.Random(i).choices(words(k, 80).split(), k=40)), str(k)) for i in range(300) for k in (1, 2)]
    labelled = spark.createDataFrame(texts * 2, "text string, lang string")
    dictionaries = language.learn_dictionaries(labelled, texts_per_language=20)
    measured, identify = [], language.identify_language
    monkeypatch.setattr(language, "identify_language", lambda docs, *a, **k: measured.append(docs) or identify(docs, *a, **k))
    assert language.learn_margin(labelled, dictionaries, texts_per_language=20) > 0
    assert measured[0].select("text").distinct().count() == len(set(texts)) - 40


def test_vectors_match_brute_force(spark):
    r = np.random.default_rng(5)
    centres = r.standard_normal((40, 32))
    x = np.concatenate([centres + r.standard_normal(centres.shape) * s for s in (0, 0.02, 0.1)] + [centres[:3] * 2])
    rows = [(i, [float(v) for v in e], i % 2) for i, e in enumerate(x)] + [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows_like(x), None)]
    found = {a.vec_id: a for a in vector_copies.vector_copy_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2) & ~np.eye(len(x), dtype=bool)
    assert near.any() and [found[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in (900, 901, 902, 903))


def rows_like(x: np.ndarray) -> list[float]:
    return [float(v) for v in x[0]]


def test_archives_round_trip(spark):
    long = "<p>" + "ä" * 1000
    rows = [(1, "http://a", long), (2, "http://b\r\nx", long), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", long),
            (8, "u", long + "x"), (9, "u", long + "x"), (8, "v", long + "y")]  # one id on two pages
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.archive_pages(pages).collect()}
    want = set()
    for i, _, h in rows:
        b = (h or "").encode()
        again = {1: 2, 8: 9}.get(i) if b[-1:] != b"y" else None
        want.add((f"<urn:page:{i or 'none'}>", "revisit" if again else "response", f"<urn:page:{again}>" if again else None, len(b), hashlib.sha1(b).hexdigest()))
    assert found == want
    assert warc.archive_pages(pages.limit(0)).count() == 0
    large = b"WARC" + bytes(1 << 24)
    assert gzip.decompress(warc.as_member(large)) == large and warc.as_member(large)[-1] == 0


def test_page_text():
    # Made-up pages.
    page = ("<title>t</title><nav>Menu</nav><article><h1>Head</h1><p class='ad'>Buy<p>One &amp;\n two<br>three</p><script>'</p>'</script>"
            "<p>Of.</p><form>Name</form><div id=comments>No!</div></article><footer>(c)</footer>")
    assert html_text.main_text(page) == "Head\nOne & two three\nOf."
    body = "Long enough to be running text, sentence after sentence. " * 4
    plain = f"<div class=menu><a>Home</a></div><p>{body}<p>Short.<p>{body}<ul><li><a>Link</a><li><a>Other</a></ul>"
    assert html_text.main_text(plain) == f"{body.strip()}\nShort.\n{body.strip()}"
    assert html_text.main_text(None) == html_text.main_text("<p></p>") == ""


def test_page_text_keeps_the_article():
    # Made-up pages whose markup is misleading.
    body = ("Long enough to be running text, sentence after sentence. " * 4).strip()
    ad, remarks = "<div class=ad>Buy</div>", f"<div id=comments><p>{body * 5}</div>"
    for page in (f"<nav>Menu</nav><article class='post category-social'><p>{body}{ad}</article>", f"<form><p>{body}{ad}{remarks}</form>",
                 f"<div id='search-results'><article><p>{body}{ad}</article></div>", f"<article>Teaser</article><div><p>{body}{ad}</div>"):
        assert html_text.main_text(page) == body
    assert html_text.main_text("<article><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>.") == "So x=1."
    assert html_text.main_text("<div><p>Some other words</div><article>Few.</article>") == "Few."


def test_page_text_goes_on_after_links_and_lists():
    # A made-up page that doesn't mark its article.
    body = "Long enough to be running text, sentence after sentence. " * 4
    items = [f"Item {i}" for i in range(8)]
    page = f"<p><a>Home</a><p>{body}<p><a>See also this</a><p>{body}{body}<ul><li>{'<li>'.join(items)}</ul><p>{body}<p><a>Next</a>"
    assert html_text.main_text(page).split("\n") == [body.strip(), "See also this", (body + body).strip(), *items, body.strip()]


def test_kneser_ney_sums_to_one(spark):
    counts = np.random.default_rng(0).poisson(0.05, (2, 48, 48, 48))
    symbols = [chr(0x3B1 + i) for i in range(48)]
    rows = [(m, symbols[a] + symbols[b] + symbols[c], int(n)) for (m, a, b, c), n in np.ndenumerate(counts)]
    found = perplexity.kneser_ney(spark.createDataFrame(rows, "model int, gram string, n long"), order=3)
    sums = [r[0] for r in found.groupBy("model", F.substring("gram", 1, 2)).agg(F.sum("p")).select("sum(p)").collect()]
    assert len(sums) == 2 * 48 * 48 and np.allclose(sums, 1)


def test_quality_tells_letters_of_any_script_apart(spark, monkeypatch):
    # Made-up texts in Greek capitals: the good ones repeat a few words, every tenth one has the same letters at random.
    def text(i: int) -> str:
        r = random.Random(i)
        good = " ".join(r.choices(words(1, 30).split(), k=60)).translate({97 + k: 0x391 + k for k in range(10)})
        return "".join(r.sample(good, len(good))) if i % 10 == 0 else good
    docs = spark.createDataFrame([(i, text(i), "el") for i in range(200)], "doc_id long, text string, lang string")
    good = docs.where("doc_id % 10 != 0").select("doc_id")
    found = {r.doc_id: r for r in perplexity.classify_quality(docs, good).collect()}
    assert not any(found[i].kept for i in range(0, 200, 10)) and sum(r.kept for r in found.values()) >= 170
    # Grams that no task knows by heart are joined with their counts: same result.
    monkeypatch.setattr(perplexity, "FREQUENT_GRAMS", 50)
    for r in perplexity.classify_quality(docs, good).collect():
        assert r.kept == found[r.doc_id].kept and np.isclose(r.perplexity, found[r.doc_id].perplexity, rtol=1e-5)


def test_quality(spark):
    # Made-up texts: every tenth one is noise.
    rows = [(i, "".join(random.Random(i).choice("#$%&*") for _ in range(200)) if i % 10 == 0 else words(i, 60), "en" if i % 7 else None) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "", "en")], "doc_id long, text string, lang string")
    good = docs.where("doc_id % 10 != 0 and doc_id < 900").select("doc_id")
    found = {r.doc_id: r.kept for r in perplexity.classify_quality(docs, good).collect()}
    assert not any(found[i] for i in range(0, 200, 10)) and not found[900] and not found[901]
    assert sum(found[i] for i in range(200) if i % 10) >= 170
    assert perplexity.classify_quality(docs, good.limit(0)).where("kept").count() == 200


def test_bit_model_gives_probabilities():
    mixer = bit_model.BitMixer(bit_model.votes_of(np.random.default_rng(1).integers(0, 9, 2 * bit_model.SLOTS).astype(np.float32)))
    ends = 10 ** mixer.log10([bytes([c]) for c in range(256)])
    assert 0 < ends.sum() <= 1 + 1e-9
