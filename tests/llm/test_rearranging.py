"""Periodic runs, quality rules and fill-in-the-middle texts against plain statements of their results, on made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import infilling, isolation_forest, jobs, periodic, quality_rules
from sensorlake.llm.words import text_slices
from tests.llm.test_documents import ascii_words, made_up_docs

DOCS = "doc_id long, text string, source string, id string, form string, output string, runs int"


@pytest.fixture(scope="module")
def rows():
    return made_up_docs(seed=8, n=120)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[5]], DOCS).repartition(3).cache()


def plain_runs(words):
    """Every run by trying each period over the whole text; the least period of equal stretches stays."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(12, 2 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def found_runs(texts):
    out = []
    for batch in periodic._collapse([pa.record_batch([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["id", "text"])]):
        for runs, collapsed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            out.append(([tuple(r.values()) for r in runs], collapsed))
    return out


def plain_collapse(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating_text(rng):
    """Few different words, with stretches repeated once to several times, nested and side by side."""
    words = []
    while len(words) < rng.choice([5, 60, 300]):
        part = [rng.choice("abcdefgh"[: rng.choice([1, 2, 8])]) for _ in range(rng.choice([1, 2, 5, 15, 16, 17, 31, 32, 40, 70]))]
        if rng.random() < 0.4:
            part = part * rng.choice([2, 3]) + part[: rng.randrange(len(part))]
        words += part * rng.choice([1, 1, 2, 3, 6]) + part[: rng.randrange(len(part))]
    return " ".join(words)


def test_runs_are_those_of_trying_every_period():
    rng = random.Random(12)
    texts = [None, "", "  ", "a", "a " * 11, "a " * 12, "a b " * 6, "ab " * 3000, *(repeating_text(rng) for _ in range(400))]
    for text, (runs, collapsed) in zip(texts, found_runs(texts)):
        words = ascii_words(text)
        want = plain_runs(words) if len(words) < 2000 else [(0, len(words), 1)]
        assert runs == want, text
        assert collapsed == plain_collapse(words, want)


def test_runs_of_long_periods_are_found_in_long_texts():
    rng = random.Random(3)
    for period in (100, 1023, 1024, 5000):
        part = [str(rng.randrange(10**6)) for _ in range(period)]
        lead, tail = ["x"] * 5, [part[0] + "-", "end"]
        (runs, collapsed), = found_runs([" ".join(lead + part * 3 + part[:7] + tail)])
        assert runs == [(5, 3 * period + 7, period)]
        assert collapsed == " ".join(lead + part + tail)


def test_run_report_names_the_longest_run(spark):
    part = "one two three four five six seven"
    texts = ["a " * 12 + f"{part} {part} {part}", "b " * 12 + "c " * 12, "nothing", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.repeated_runs(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[0] == (2, 12, 21, 7, 3000, sha("0,12,1\n12,21,7\n"), sha(f"a {part}"))
    assert got[1] == (2, 0, 12, 1, 12000, sha("0,12,1\n12,12,1\n"), sha("b c"))
    assert got[2] == (0, None, None, None, None, sha(""), sha("nothing"))
    assert got[3] == (0, None, None, None, None, sha(""), sha(""))


def test_runs_and_rearranged_texts_of_clashing_columns_and_empty_tables(spark, docs):
    assert periodic.collapse_runs(docs).count() == docs.count()
    assert periodic.collapse_runs(docs.limit(0)).count() == infilling.fill_in_middle(docs.limit(0)).count() == 0


def units(text):
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or "")


def test_texts_are_cut_and_rearranged_as_their_id_says(spark, docs, rows):
    odd = [(10_000 + i, t, None, "x", "psm", "y", 0) for i, t in enumerate(
        ["has a <P> mark", "<S>", "a < b", "<P", "é ü " * 9, "tail \n", " lead", "<<S> x"] * 9)]
    all_docs = docs.union(spark.createDataFrame(odd, DOCS))
    got = infilling.restore(infilling.fill_in_middle(all_docs)).collect()
    assert len(got) == all_docs.count()
    texts = {r[0]: r[1] for r in [*rows, *odd]}
    forms = Counter()
    for r in got:
        text = texts[r.id] or ""
        parts = units(text)
        n = len(parts)
        h = hashlib.sha256(f"42:{r.id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50 else "spm" if h4 % 100 < 80 else "psm"
        want = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r.n_units, r.form, r.output, r.restored) == (n, form, want, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
        assert r.output_sha256 == hashlib.sha256(want.encode()).hexdigest()
        forms[form] += 1
    assert min(forms.values()) > 3 and len(forms) == 3


def plain_counts(text):
    words, text = ascii_words(text), text or ""
    groups = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if groups[g] > 1 for k in range(3)}
    lines = text.split("\n")
    dup_lines = sum(bool(ascii_words(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated)


def test_rule_counts_are_those_of_plain_counting(spark, rows):
    texts = [r[1] for r in rows] + ["a b c a b c", "x\nx\n\n\nx ", "# é|<\n# é|<", "a b a b a b", "a b c\n" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.judge(docs, quality_rules.RuleModel(None, 0.0)).collect():
        want = plain_counts(texts[r.id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0])
        assert r.kept == (not r.base_failed)


def test_unusual_texts_are_told_from_usual_ones_and_the_limit_follows_labels(spark):
    # Made-up texts; bad ones carry symbols, which no fixed limit catches.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    texts = []
    for i in range(900):
        words = [word() for _ in range(rng.choice([60, 200, 900]))]
        texts.append((i, " ".join(w + "#%" * (i % 10 == 0) for w in words), int(i % 10 > 0)))
    docs = spark.createDataFrame([*texts, (9999, None, 1), (9998, "", 5)], "doc_id long, text string, quality int")
    model = quality_rules.fit_rules(docs.where("doc_id < 600"))
    new = quality_rules.judge(docs.where("doc_id between 600 and 899"), model).join(docs, F.col("id") == F.col("doc_id"))
    assert new.where("quality = 0 and kept").count() == 0
    assert new.where("quality = 1 and kept").count() > 0.9 * 270
    assert quality_rules.judge(docs, model).where("id > 9000 and base_failed and not kept").count() == 2
    everything = quality_rules.judge(docs, quality_rules.fit_rules(docs.limit(0)))
    assert everything.where("kept").count() == 900


def test_every_labelled_text_counts_for_the_limit(spark):
    # Statistics made up for the test: good texts on the left, and more of them than the trees hold rows.
    shown = spark.range(80_000).selectExpr(
        "cast(id % 4 > 0 as int) label", "if(id % 4 > 0, 4, 12) + (id * 7919 % 1000) / 500 word_length", "0d symbols", "(id * 31 % 100) / 1000 repeated")
    model = quality_rules.fit_statistics(shown)
    rows = shown.toPandas()
    anomaly = model.anomaly(rows[["word_length", "symbols", "repeated"]].to_numpy())
    order = np.argsort(anomaly, kind="stable")
    anomaly, right = anomaly[order], np.cumsum(np.where(rows["label"].to_numpy()[order] == 1, 1, -1))
    last = np.flatnonzero(np.append(anomaly[1:] > anomaly[:-1], True))
    best = last[right[last].argmax()]
    assert model.limit == pytest.approx(anomaly[best : best + 2].mean(), abs=1e-12)


def test_forest_paths_match_a_walk_down_each_tree():
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(size=(300, 3)), [[9, 9, 9]], np.zeros((5, 3))])
    forest = isolation_forest.grow(x, trees=20, tree_rows=64)
    got = forest.anomaly(x)
    inner = forest.feature.shape[1]
    for i in (0, 7, 300, 303):
        lengths = []
        for t in range(20):
            node = 0
            while node < inner:
                node = 2 * node + 1 + int(x[i, forest.feature[t, node]] > forest.split[t, node])
            lengths.append(forest.path[t, node])
        assert got[i] == pytest.approx(2 ** (-np.mean(lengths) / forest.usual))
    assert got.argmax() == 300
    assert isolation_forest.grow(np.ones((4, 2))).anomaly(np.ones((4, 2))).max() <= 1


def test_long_texts_are_sliced_alone():
    column = pa.array(["a" * 10, None, "b" * (3 << 20), "c"])
    assert [(row, len(offsets) - 1) for row, offsets, _ in text_slices(column)] == [(0, 2), (2, 1), (3, 1)]
