"""Operators on whole documents, each against a brute-force statement of its result on made-up rows."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorlake.llm import decontamination, mixing, repeats, simhash

DOCS = "doc_id long, text string, source string, id string, fp string, words string, row int"


def made_up_docs(seed=3, n=150):
    """Random texts with copies, near copies, shared passages, nulls, empty and very long texts."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in "bcdfgklmn" for b in ("a", "é", "o", "Ki", "t x")]
    texts = [None, "", " \t\n", "Word", "word", "a b", "same " * 400, "lone" * 30000]
    passage = [rng.choice(vocabulary) for _ in range(20)]
    while len(texts) < n:
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 12, 13, 40, 200]))]
        kind = rng.random()
        if kind < 0.2:
            words[len(words) // 2:len(words) // 2] = passage
        elif kind < 0.4 and len(texts) > 20:
            words = (rng.choice(texts[8:]) or "x").split(" ")
            if rng.random() < 0.6:
                words[rng.randrange(len(words))] = "changed"
        texts.append(rng.choice([" ", " ", "\n"]).join(words))
    rng.shuffle(texts)
    return [(i, t, rng.choice(["a", "b", None]), "x", None, "y", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_fingerprint_is_the_majority_of_shingle_hashes(rows):
    for _, text, *_ in rows:
        words = ascii_words(ascii_lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(None if text is None else text.encode()) == want


def test_block_choices_cover_every_way_four_bits_can_fall():
    for errors in itertools.product(range(5), repeat=6):
        if sum(errors) == 4:
            assert any(
                errors[a] == errors[b] == 0 and errors[c] + errors[d] <= 2 for (a, b), (c, d) in simhash.CHOICES.items())


def brute_components(prints, max_bits):
    group = {p: p for p in prints}

    def find(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= max_bits:
            group[find(a)] = find(b)
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("group_rows", [20_000, 7])
def test_linked_fingerprints_connect_what_brute_force_connects(spark, group_rows):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:30]:  # chains and clusters up to and beyond the distance
        for _ in range(8):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 4, 5, 6])))
            prints.add(p)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "fp long"), 4, group_rows).collect()
    found = brute_components(prints, -1)
    for a, b in ((r.a % (1 << 64), r.b % (1 << 64)) for r in links):
        assert (a ^ b).bit_count() <= 4
        old, new = found[a], found[b]
        found = {p: new if g == old else g for p, g in found.items()}
    want = brute_components(prints, 4)
    partition = lambda groups: {frozenset(p for p in prints if groups[p] == g) for g in set(groups.values())}
    assert partition(found) == partition(want)


def test_near_duplicates_keep_rows_and_one_document_of_each_group(spark, docs, rows):
    found = simhash.near_duplicates(docs).collect()
    assert sorted(r.id for r in found) == sorted(r[0] for r in rows)
    prints = {r.fp % (1 << 64) for r in found}
    group = brute_components(prints, 4)
    least = {}
    for r in found:
        g = group[r.fp % (1 << 64)]
        least[g] = min(least.get(g, r.id), r.id)
    assert all(r.component_id == least[group[r.fp % (1 << 64)]] for r in found)
    kept = simhash.keep_one(docs.union(docs))  # every row repeated
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_filters_judge_different_texts_under_one_id_apart(spark):
    words = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, words("a")), (2, words("a")), (2, words("b")), (None, words("c")), (None, words("c")), (None, words("d")), (3, words("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("k")).withColumn("id", F.lit("i"))
    kept = sorted((str(r.doc_id), r.text[0]) for r in simhash.keep_one(docs).collect())
    assert kept == [("1", "a"), ("2", "b"), ("3", "d"), ("None", "c")]
    items = spark.createDataFrame([(1, words("b", 12)), (2, words("d", 12))], "item_id long, text string")
    left = sorted((str(r.doc_id), r.text[0]) for r in decontamination.without_contaminated(docs, items).collect())
    assert left == [("1", "a"), ("2", "a"), ("None", "c"), ("None", "c")]


@pytest.mark.parametrize("window", [1, 3, 10])
def test_benchmark_hits_match_brute_force(spark, docs, rows, window):
    items = [(1, "Word"), (2, None), (3, "!"), (4, "b a"), (5, "same same"), (6, "same " * 12), (None, "a b")]
    items += [(10 + i, t) for i, (_, t, *_) in enumerate(rows[::9])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add("" if item is None else str(item))
    found = {r.id: r for r in decontamination.benchmark_hits(
        docs, spark.createDataFrame(items, "item_id long, text string"), window_words=window).collect()}
    assert len(found) == len(rows)
    for doc, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(words[i : i + n])]
        assert (found[doc].n_words, found[doc].n_hit, found[doc]["items"]) == (len(words), len(hit), sorted(names))


def test_contaminated_documents_go_and_no_items_means_no_hits(spark, docs):
    items = spark.createDataFrame([(1, "same same same")], "item_id long, text string")
    kept = decontamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns and docs.count() - kept.count() == docs.where("text like 'same %'").count() > 0
    assert decontamination.without_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontamination.benchmark_hits(docs.limit(0), items).count() == 0


def test_repeated_passages_match_brute_force(docs, rows):
    found = {r.id: r for r in repeats.without_repeats(docs).collect()}
    first = {}
    assert len(found) == len(rows)
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        words, gone = ascii_words(text), set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc) < doc:
                gone |= set(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc].n_words, found[doc].n_removed, found[doc].kept) == (len(words), len(gone), kept)


def test_repeats_of_rows_without_an_id_or_with_the_same_id_stay(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text), (8, None)], "doc_id long, text string")
    found = sorted((r.id or 0, r.n_removed) for r in repeats.without_repeats(docs).collect())
    assert found == [(0, 0), (5, 0), (5, 0), (7, 20), (8, 0)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_lose_only_their_own_repeats(spark):
    passage, other = " ".join(f"p{i}" for i in range(15)), " ".join(f"a{i}" for i in range(40))
    rows = [(1, passage), (5, f"{other} {passage}"), (5, "too short"), (5, f"x y {passage} z"), (5, other)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.kept) for r in found) == [(1, passage), (5, other), (5, other), (5, "too short"), (5, "x y z")]


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "c", "D", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", None), (5002, "w " * 40, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = mixing.sized(docs)
    plan = mixing.mixing_plan(sized, mixing.cycled_weights(sized, (3, 1, 2)), 1.5, 2)
    taken = mixing.times_taken(sized, plan).groupBy("source", "source_size", "target").agg(F.sum(F.col("size") * F.col("times")).alias("taken"))
    found = {r.source: r for r in taken.collect()}
    sizes = {s: r.source_size for s, r in found.items()}
    assert sum(sizes.values()) == sum(len((t or "").split()) for _, t, _ in rows)
    weights = dict(zip(["D", "a", "b", "c", "tiny", None], [3, 1, 2, 3, 1, 2]))
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = {s: (total - sum(full.values())) * w / sum(v for k, v in weights.items() if k not in full) for s, w in weights.items() if s not in full}
        above = {s: 2.0 * sizes[s] for s, t in rest.items() if t > 2 * sizes[s]}
        if not above:
            break
        full |= above
    for source, target in (rest | full).items():
        assert found[source].target == pytest.approx(target)
        assert abs(found[source].taken - target) <= 30
    mixed = mixing.mixed(docs, plan)
    once, again = (sorted((r.doc_id, r.repeat) for r in mixed.collect()) for _ in range(2))
    assert once == again and max(r for _, r in once) <= 2
    assert mixing.mixed(docs.limit(0), plan).count() == 0
    empty = mixing.sized(docs.limit(0))
    assert mixing.mixing_plan(empty, mixing.cycled_weights(empty, (1,))).count() == 0


def test_word_hashes_agree_with_words(rows):
    import pyarrow as pa

    from sensorlake.llm.words import SPACED, text_slices, word_hashes

    column = pa.array([t for _, t, *_ in rows])
    by_word = {}
    seen = 0
    for row, offsets, data in text_slices(column):
        hashes, counts = word_hashes(offsets, data, SPACED)
        for i in range(len(offsets) - 1):
            words = ascii_words(column[row + i].as_py())
            mine = hashes[counts[i] : counts[i + 1]].tolist()
            assert len(words) == len(mine)
            assert all(by_word.setdefault(ascii_lower(w), h) == h or w != ascii_lower(w) for w, h in zip(words, mine) if w == ascii_lower(w))
            seen += 1
    assert seen == len(rows) and len(set(by_word.values())) == len(by_word)
    assert isinstance(np.uint64(1), np.unsignedinteger)
