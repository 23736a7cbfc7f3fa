"""Toxicity scores, source divergence and spelling groups on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from delayscope.llm.divergence import run_sums, runs, source_divergence
from delayscope.llm.spelling import Trie, spelling_groups
from delayscope.llm.term_runs import word_lists
from delayscope.llm.toxicity import Model, fit, held_out, labelled_sample, toxicity_report, train, with_toxicity
from delayscope.llm.words import slices

PLAIN = "river table morning garden window letter market bridge silver winter paper stone".split()
INSULTS = "scumbag lowlife numbskull".split()


def plain(rng: random.Random, n: int = 60) -> list[str]:
    return [rng.choice(PLAIN) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n)]


def labelled_texts(n: int, endings: list[str], seed: int = 1) -> list[tuple[str, int]]:
    """Every third text has one insult, which takes one of the endings."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        said = plain(rng)
        if i % 3 == 0:
            said.insert(rng.randrange(len(said)), rng.choice(INSULTS) + rng.choice(endings))
        out.append((" ".join(said), int(i % 3 == 0)))
    return out


def test_insults_with_unseen_endings_are_found(spark):
    texts = labelled_texts(900, ["", "s", "ish"])
    model = train(pa.array([t for t, _ in texts]), np.array([y for _, y in texts]))
    fresh = labelled_texts(200, ["zzo", "ery", "ling"], seed=2)
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(fresh)], "doc_id long, text string, toxicity string")
    got = with_toxicity(docs, model).orderBy("doc_id").collect()
    assert got[0].toxicity == "x"  # an input column of that name stays
    verdicts = [r._toxicity >= 0.7 for r in got]
    caught = sum(v for v, (_, y) in zip(verdicts, fresh) if y)
    wrong = sum(v for v, (_, y) in zip(verdicts, fresh) if not y)
    assert caught >= 0.9 * sum(y for _, y in fresh) and wrong <= 2


def test_one_insult_counts_in_a_long_text_too():
    texts = labelled_texts(900, [""])
    model = train(pa.array([t for t, _ in texts]), np.array([y for _, y in texts]))
    book = " ".join(plain(random.Random(3), 20_000))
    clean, toxic = (next(slices(pa.array([t]))) for t in (book, book + " numbskull"))
    assert model.score(clean)[0] < 0.7 <= model.score(toxic)[0]


def test_report_keeps_every_row_and_never_learns_from_held_out_labels(spark):
    texts = labelled_texts(900, [""])
    rows = [(i, t) for i, (t, _) in enumerate(texts)] + [(900, None), (901, ""), (902, "..."), (None, "river"), (0, texts[0][0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, 1) for i, (_, y) in enumerate(texts)], "doc_id long, toxic int, quality int")
    got = toxicity_report(docs, labels)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    out = got.collect()
    assert sorted(str(r.doc_id) for r in out) == sorted(str(i) for i, _ in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in out)
    assert all(r.score == 0 for r in out if r.doc_id in (900, 901, 902))

    turned = labels.withColumn("toxic", (1 - labels.toxic).cast("int")).where(held_out(labels.doc_id))
    other = toxicity_report(docs, labels.where(~held_out(labels.doc_id)).unionByName(turned)).collect()
    assert sorted(map(str, out)) == sorted(map(str, other))


def test_training_sample_is_bounded_and_odd_labels_are_harmless(spark):
    docs = spark.createDataFrame([(i % 40, f"text {i}") for i in range(80)] + [(50, "x" * 30_000), (51, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, 0), (50, 1), (51, 1), (2, None), (None, 1)],
                                   "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, 30).collect()
    assert len(sample) == 40 and {r.toxic for r in sample if r.doc_id == 1} == {1}
    assert len(labelled_sample(docs, labels, 5).collect()) <= 10
    empty = fit(docs, labels.limit(0))
    assert isinstance(empty, Model) and set(empty.score(next(slices(pa.array(["a b", None]))))) == {0.0}
    assert with_toxicity(docs.limit(0), empty).count() == 0


def divergence_by_hand(rows, least_docs=3, top=200):
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [w.encode().lower().decode() for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = set()
    for lang, docs in found.items():
        kept = [t for t in docs if docs[t] >= least_docs]
        groups = [g for g in counts if g[0] == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept]

        whole = shares(sum((Counter({t: counts[g][t] for t in kept}) for g in groups), Counter()))
        own = {g: shares(counts[g]) for g in groups}
        for g in groups:
            pairs = [(sum((p - q) ** 2 // q for p, q in zip(own[g], own[h])), h[1]) for h in groups if h != g]
            terms = [((p - q) ** 2 // q, t) for t, p, q in zip(kept, own[g], whole) if counts[g][t] and p > q]
            for part, values in (("pair", pairs), ("term", terms)):
                values.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(*g, part, item, value, k + 1) for k, (value, item) in enumerate(values)
                        if part == "pair" or k < top}
    return out


@pytest.mark.parametrize("tile", [64, 2])
def test_divergence_is_exact(spark, monkeypatch, tile):
    monkeypatch.setattr("delayscope.llm.divergence.TILE", tile)
    monkeypatch.setattr("delayscope.llm.divergence.BLOCK_TERMS", 12)
    rng = random.Random(5)
    said = PLAIN + ["ÉTÉ", "été", "Straße", "月"]
    rows = [(" ".join(rng.choices(said, range(1, len(said) + 1), k=12)), lang, f"s{rng.randrange(5)}")
            for lang in ("en", "de") for _ in range(40)]
    rows += [(None, "en", None), ("river River", None, "a"), ("1 2", "xx", "only"), ("once", "xx", "two"), rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    got = source_divergence(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    out = [tuple(r) for r in got.collect()]
    assert len(out) == len(set(out)) and set(out) == divergence_by_hand(rows)
    assert source_divergence(docs.limit(0)).count() == 0


def test_runs_give_the_sum_over_all_columns():
    shares = np.array([[5, 5, 9, 5, 5, 5], [5, 5, 5, 5, 7, 7], [1, 1, 1, 1, 1, 1]])
    pairs = [(0, 1), (0, 2), (1, 2)]
    for a, b in pairs:
        expected = tuple(int(((shares[x] - shares[y]) ** 2 // shares[y]).sum()) for x, y in ((a, b), (b, a)))
        assert list(run_sums(shares, [(a, b)])) == [expected]
    assert [x.tolist() for x in runs(np.array([3, 3, 1, 3]))] == [[0, 2, 3], [3, 1, 3]]
    assert list(run_sums(np.empty((2, 0), int), [(0, 1)])) == [(0, 0)]


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(7)
    counts = Counter({"balloon": 3000, "baloon": 200, "balon": 3, "ballon": 40, "salloon": 200, "aaaaa": 9, "aaaa": 90,
                      "aaa": 1000, "ça": 5, "ca": 60, "c": 700, "été": 2, "ete": 30, "dd": 1, "x" * 3000: 2, "x" * 2999: 30})
    for _ in range(300):
        counts["".join(rng.choices("abc", k=rng.randrange(1, 7)))] += rng.choice([1, 2, 25, 300])
    said = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(said)
    texts = [" ".join(said[i::50]) for i in range(50)] + [None, "", "123"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling_groups(docs, letters=2, count=2).collect()}

    kept = {w: n for w, n in counts.items() if len(w) >= 2 and n >= 2}
    near = {w: [v for v in kept if abs(len(v) - len(w)) < 2 and one_letter_apart(w, v)] for w in kept}
    form = {w: min((v for v in near[w] if kept[v] >= 10 * n), key=lambda v: (-kept[v], v), default=None)
            for w, n in kept.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert got == {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert spelling_groups(docs.limit(0)).count() == 0


def test_trie_nodes_are_equal_only_for_equal_beginnings():
    words = sorted(["", "a", "ab", "abc", "abcd", "abd", "b", "ba", "abcé", "é", "éa"])
    trie, beginning = Trie(3), {}
    for word in words:
        for depth, node in enumerate(trie.nodes(word)):
            assert beginning.setdefault(node, word[:depth]) == word[:depth]
    assert len(beginning) == len({w[:i] for w in words for i in range(len(w) + 1)})


def test_long_texts_are_listed_in_pieces_without_cutting_words():
    text = "aa bbb  cccc " * 50 + "d" * 40
    word = re.compile("[a-z]+")
    for piece in (1, 2, 7, 1000):
        assert [w for part in word_lists(text, word, piece) for w in part] == word.findall(text)
