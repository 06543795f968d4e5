"""Classifiers, pseudonyms, url judgement and vectors on made-up rows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import host_reputation, language, pseudonyms, quality, toxicity, vectors
from sensorlake.llm.factorization import FactorizationMachine
from sensorlake.llm.samples import with_labels


def accuracy(scored, label):
    rows = scored.where(F.col(label).isNotNull()).select(label, "score").collect()
    return sum((r.score >= 0.5) == (r[label] == 1) for r in rows) / len(rows)


def test_toxicity_learns_terms_and_pairs(spark):
    # Made-up words stand for insults ("blarg") and for groups ("zorps") that are harmful only with "smell".
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("lo", "mi", "ra", "tu") for b in ("ne", "ko", "sa", "pi", "de")]
    rows = []
    for i in range(1600):
        words = [rng.choice(plain) for _ in range(rng.choice([5, 30, 200]))]
        kind = i % 5
        extra = {0: ["blarging"], 1: ["zorps", "smell"], 2: ["zorps"], 3: ["smell"], 4: []}[kind]
        for w in extra:
            words.insert(rng.randrange(len(words)), w.upper() if i % 3 == 0 else w)
        rows.append((i, " ".join(words), int(kind < 2)))
    docs = spark.createDataFrame([*rows, (9999, None, None), (9998, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 1200"))
    scored = toxicity.score_toxicity(docs, model)
    assert accuracy(scored.where("doc_id >= 1200"), "toxic") > 0.95
    assert scored.where("score between 0 and 1").count() == docs.count()
    nothing = toxicity.fit_toxicity(docs.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.5}


def test_quality_learns_shapes_of_text(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.choice([4, 40, 300]))]
        bad = i % 3 == 0
        text = " ".join(words[:1] * len(words) if i % 2 else [w.upper() + "!!" for w in words]) if bad else " ".join(words) + "."
        rows.append((i, text, int(not bad)))
    docs = spark.createDataFrame([*rows, (9999, None, None), (9998, "", 7)], "doc_id long, text string, quality int")
    labelled = with_labels(docs, docs.select("doc_id", "quality").where("doc_id < 600"), "quality", 400)
    assert 300 < labelled.count() < 500
    scored = quality.score_quality(docs, quality.fit_quality(labelled))
    assert accuracy(scored.where("doc_id between 600 and 5000"), "quality") > 0.97
    assert scored.where("score between 0 and 1").count() == docs.count()
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs.limit(0))).collect()} == {0.5}


def test_languages_are_told_apart_and_letterless_texts_are_unknown(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "ti", "mo"], "bb": ["schu", "ein", "ver"], "cc": ["при", "да", "не"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(rng.choice([3, 50])))
    rows = [(text(lang), lang) for lang in syllables for _ in range(60)]
    odd = [(None, "aa"), ("", "aa"), ("12 34 !", "bb"), (text("aa"), None)]
    docs = spark.createDataFrame(rows + odd, "text string, lang string").withColumn("score", F.lit("x"))
    model = language.fit_languages(docs.where("lang is not null"), max_rows=40)
    found = language.identify_languages(docs, model)
    assert found.where("lang_pred = lang").count() == len(rows)
    assert found.where("lang_pred = 'und' and score = 0").count() == 3
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


# Made up for the test; none belongs to a person.
PERSONAL = [
    "call +1 (017) 555-7713 or +10175557713.", "card 4539 5787 6362 1486, ok", "from 97.51.17.173 to you",
    "mail Jo.Doe-72@mail3.example.com now", "born 1984-02-29, 31.12.1999, 12/31/1999 and 31/12/1999",
    "ssn 123-45-6789", "account DE89 3704 0044 0532 0130 00.",
]
HARMLESS = ["card 4539578763621487", "version 1.2.3.4.5 of 300.1.1.1", "2020-13-01", "000-11-2222", "3.14 and 42", "a @ b", "", "x" * 5000 + " 7"]


def test_pseudonyms_keep_format_link_equal_values_and_can_be_reversed(spark):
    there, back, other = pseudonyms.Pseudonyms(b"k"), pseudonyms.Pseudonyms(b"k", back=True), pseudonyms.Pseudonyms(b"other")
    shape = lambda t: ["9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c for c in t]
    for text in PERSONAL:
        new, counts = there.replace(text)
        assert new != text and other.replace(text)[0] != new
        assert ".51." in text or shape(new) == shape(text)
        assert back.replace(new) == (text, counts)
    first = there.replace(PERSONAL[0])[0]
    digits = "".join(c for c in first if c.isdigit())
    assert digits[:11] == digits[11:]
    for text in HARMLESS:
        assert there.replace(text) == (text, {})
    assert there.replace("y" * 3000 + PERSONAL[3] + "z" * 3000)[1] == {"mail": 1}
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*PERSONAL, *HARMLESS, None])], "id long, text string, replaced string")
    hidden = pseudonyms.pseudonymize(docs, "k", count_col="replaced")
    assert hidden.where("size(replaced) > 0").count() == len(PERSONAL)
    assert sorted(map(str, pseudonyms.pseudonymize(hidden, "k", back=True).select("id", "text").collect())) == sorted(
        map(str, docs.select("id", "text").collect()))


# Made up for the test as well: a valid value, and the text around it that must stay.
BESIDE_NUMBERS = [
    ("card ", "4111 1111 1111 1111", " 12/25"), ("", "4111111111111111", " 123"), ("IBAN ", "BE68 5390 0754 7034", " BIC GEBABEBB"),
    ("call ", "555-123-4567", " 1200 times"), ("order 1200 ", "4111 1111 1111 1111", " paid"), ("call +", "351 912 345 678", " 2024 1200 1300"),
]


@pytest.mark.parametrize("before, value, after", BESIDE_NUMBERS)
def test_values_beside_other_numbers_are_replaced_and_can_be_reversed(before, value, after):
    for key in range(100):
        text = before + value + after
        new, counts = pseudonyms.Pseudonyms(b"k%d" % key).replace(text)
        assert sum(counts.values()) == 1 and value not in new
        if "+" not in before and "order" not in before:
            assert new.startswith(before) and new.endswith(after)
            assert pseudonyms.Pseudonyms(b"k%d" % key, back=True).replace(new) == (text, counts)


def test_a_value_has_one_pseudonym_however_written_and_whatever_follows():
    # Made-up dates, a card and an account, each with a valid check.
    dates = ["1984-03-29", "1984/03/29", "29.03.1984", "29/03/1984", "03/29/1984"]
    rests = ["", " 123", " 12/25", " 1234", " 99 88", ", 5", " and 7", " 000", " 4539 5787", " x"]
    for key in range(100):
        names = pseudonyms.Pseudonyms(b"k%d" % key)
        days = set()
        for text in dates:
            new = re.split("[-./]", names.replace(text)[0])
            year_first, month_first = len(new[0]) == 4, text.startswith("03/")
            days.add(tuple(new) if year_first else (new[2], new[0], new[1]) if month_first else (new[2], new[1], new[0]))
        assert len(days) == 1
        for value in ("4539 5787 6362 1486", "BE68 5390 0754 7034"):
            assert len({names.replace(value + rest)[0][: len(value)] for rest in rests}) == 1


def test_tables_of_small_numbers_hold_no_cards():
    rng = random.Random(8)
    rows = [" ".join(str(rng.randrange(10, 100)) for _ in range(40)) for _ in range(200)]
    names = pseudonyms.Pseudonyms(b"k")
    assert sum(sum(names.replace(row)[1].values()) for row in rows) < len(rows) / 2


def test_the_feistel_network_permutes_small_domains():
    permute = pseudonyms.Permutation(b"k", "test")
    assert len({tuple(permute.once([a, b, c], [3, 4, 5])) for a in range(3) for b in range(4) for c in range(5)}) == 60


def test_urls_follow_the_longest_rule_and_then_the_host(spark):
    rules = [("allow", "com/"), ("block", "bad.com/"), ("allow", "bad.com/ok/"), ("block", "spam.org/ads")]
    urls = ["http://BAD.com/x?q=/ok/", "https://a.bad.com/ok/1#z", "http://notbad.com", "http://notbad.com/", "nonsense", None, "://", "http://new.net/a"]
    urls += ["http://www.spam.org/ads/%d" % i for i in range(40)] + ["http://www.spam.org/page"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.url: r for r in host_reputation.judge_urls(pages, rules).collect()}
    row = lambda u: tuple(found[u][c] for c in ("host", "path", "rule", "verdict"))
    assert row(urls[0]) == ("bad.com", "/x", "bad.com/", "block")
    assert row(urls[1]) == ("a.bad.com", "/ok/1", "bad.com/ok/", "allow")
    assert row(urls[2])[:3] == ("notbad.com", "", None) and row(urls[3])[2] == "com/"
    assert [row(u)[:3] for u in urls[4:7]] == [("", "", None)] * 3
    assert row("http://www.spam.org/page") == ("www.spam.org", "/page", None, "block")
    assert row("http://new.net/a")[3] == "allow"
    assert host_reputation.judge_urls(pages.limit(0), rules).count() == 0


def test_pages_beside_blocked_ones_of_their_host_stay_allowed(spark):
    urls = [f"http://www.site{i % 3}.net/{part}/{i}" for i in range(300) for part in ("en", "de", "fr")] + ["http://other.net/"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = host_reputation.judge_urls(pages, [("block", "net/fr/")])
    assert {(r.path[:4], r.verdict) for r in judged.collect()} == {("/en/", "allow"), ("/de/", "allow"), ("/fr/", "block"), ("/", "allow")}


@pytest.mark.parametrize("group_rows", [2_000, 15])
def test_near_vectors_match_brute_force(spark, group_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(250, 16))
    near = base[rng.integers(0, 60, 250)] + rng.normal(size=(250, 16)) * 0.12
    made = [*base.tolist(), *near.tolist(), *[base[0].tolist()] * 30]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [], [1.0, 2.0]]
    rows = list(enumerate([*odd, *made]))
    found = {r.id: r for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), leaf_rows=40, group_rows=group_rows).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(len(odd)))
    x = np.array(made)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    want = links.sum(axis=1) - 1
    mine = np.array([found[i + len(odd)].n_links for i in range(len(made))])
    assert (mine <= want).all() and mine.sum() >= 0.98 * want.sum() > 1000
    group = np.array([found[i + len(odd)].component_id for i in range(len(made))]) - len(odd)
    assert (group <= np.arange(len(made))).all() and (links[np.arange(len(made)), group] | (want > 0)).all()


def test_vectors_of_each_length_link_among_themselves(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size in (8, 24, 24, 3):
        base = rng.normal(size=(60, size))
        rows += [*base.tolist(), *(base + rng.normal(size=base.shape) * 0.01).tolist()]
    found = {r.id: r for r in vectors.near_vectors(
        spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), leaf_rows=50).collect()}
    assert all(found[i + 60].component_id == found[i].component_id <= i for start in range(0, 480, 120) for i in range(start, start + 60))
    assert all(len(rows[i]) == len(rows[r.component_id]) for i, r in found.items())


def test_a_dense_group_of_different_vectors_is_not_copied_down_the_trees():
    rng = np.random.default_rng(8)
    n, size = 200_000, 64
    x = rng.normal(size=(n, size))
    x[: n // 3] = x[0] + 0.08 * rng.normal(size=(n // 3, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = vectors.overlap(0.95, size)
    sample = x[rng.choice(n, vectors.SAMPLE_ROWS, replace=False)]
    trees = [vectors.grow_tree(sample, n, near, vectors.LEAF_ROWS, rng) for _ in range(vectors.TREES)]
    some = np.append(np.arange(0, n // 3, 40), np.arange(n // 3, n, 400))
    copies = sum(np.bincount(tree.leaves(x[some], near)[0], minlength=len(some)) for tree in trees)
    assert copies.mean() < 30 and copies[: n // 120].mean() < 30
    # Links of new vectors, made from others at a cosine of about 0.96, are found.
    ours = x[n // 3 :: 400]
    moved = ours + rng.normal(size=ours.shape) * 0.29 / np.sqrt(size)
    moved /= np.linalg.norm(moved, axis=1, keepdims=True)
    linked = (ours * moved).sum(axis=1) >= 0.95
    met = np.zeros(len(ours), bool)
    for tree in trees:
        a, b = ({*zip(*(v.tolist() for v in tree.leaves(y, near)))} for y in (ours, moved))
        met[[row for row, _ in a & b]] = True
    assert linked.sum() > 200 and met[linked].mean() > 0.9


@pytest.mark.parametrize("hint", [False, True])
def test_toxicity_finds_harmful_pairs_among_thousands_of_words(spark, hint):
    # Made-up words.  Without a hint each of the four is as often in harmless texts; only pairs tell.
    rng = random.Random(3)
    pairs = [("zorp", "smelk"), ("quaft", "brimd")] if not hint else [("zorp", "smelk")]
    harmless = [("zorp", "brimd"), ("quaft", "smelk")] if not hint else [("zorp",), ("smelk",), ()]
    fillers = ["".join(rng.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(20_000 if hint else 5_000)]
    rows = []
    for i in range(4_000):
        toxic = i % 3 == 0
        words = [rng.choice(fillers) for _ in range(rng.choice([10, 40, 120]))] + list(rng.choice(pairs if toxic else harmless))
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.where("doc_id < 3000"))).where("doc_id >= 3000")
    found = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("share")).collect()}
    assert found[1] >= 0.9 and found[0] <= 0.05


def test_toxicity_scores_are_naive_sums_over_terms_and_pairs(spark):
    rng = np.random.default_rng(2)
    hashed = lambda text: np.concatenate([t for _, t, _ in toxicity._terms(pa.array([text], pa.string()))])
    texts = ["a harmless text", "Other words, other WORDS", "", None, "long " * 70_000 + "text"]
    terms = np.unique(np.concatenate([hashed(t) for t in texts[:2]]))
    model = toxicity.ToxicityModel(terms, FactorizationMachine(0.3, rng.normal(size=len(terms)), rng.normal(size=(len(terms), 3))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in toxicity.score_toxicity(docs, model).collect():
        at = [int(np.searchsorted(terms, t)) for t in hashed(r.text) if t in terms]
        margin = 0.3 + sum(model.machine.w[i] for i in at) + sum(
            float(model.machine.v[i] @ model.machine.v[j]) for n, i in enumerate(at) for j in at[:n])
        assert r.score == pytest.approx(1 / (1 + np.exp(-margin)))
