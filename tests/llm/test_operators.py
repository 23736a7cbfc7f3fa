"""Every operator against a plain recomputation, on small rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from delayscope.llm.chat import canonical_turns, format_chats, formatting_digest, gather_messages
from delayscope.llm.contamination import clean_documents, contamination_report
from delayscope.llm.groups import components
from delayscope.llm.html_text import main_text, page_texts
from delayscope.llm.line_dedup import dedup_lines, documents_with_new_lines
from delayscope.llm.near_dup import BAND_ROWS, BANDS, SIMILARITY, near_duplicate_groups, one_of_each_group
from delayscope.llm.packing import COSTS, packed_sequences
from delayscope.llm.passages import repeated_passages
from delayscope.llm.quality import good_documents, quality_report
from delayscope.llm.shards import GroupEnds, minimax_cuts, shard_documents
from delayscope.llm.token_count import PairCounter, read_ranks, token_counts

DOC = "doc_id long, text string, n_words string"  # a column that clashes with results
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def prose(seed: int, n: int) -> str:
    """Made-up words that hardly repeat."""
    return " ".join(hashlib.md5(f"{seed} {i}".encode()).hexdigest()[:5] for i in range(n))


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def documents(spark, texts: dict[int, str | None] | list[tuple[int | None, str | None]]):
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x") for i, t in rows], DOC)


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that hold the template's own marks.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "a<\\|b <|", None, "", "<", "é\n"]
    rows = [(c, t, r, x) for c in (1, 2) for t, (r, x) in enumerate(
        zip(["user", "assistant", None, "a b\n", "assistant", "user"], texts, strict=True))]
    rows.append(rows[0])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in formatting_digest(format_chats(gather_messages(table))).collect()}
    for conv in (1, 2):
        said = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        loss = "".join(x for _, r, x in said if r == "assistant")
        told = "".join(f"{r}\n{x}\n" for _, r, x in said)
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert got[conv].loss_chars == len(loss)
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_each_record_gets_the_mapping_of_its_layout(spark):
    table = spark.createDataFrame(
        [("q", "a", None, None, None, None), (None, None, "do", "it", "done", None),
         (None, None, "do", None, "done", None), (None,) * 5 + ([("human", "x"), ("gpt", "y")],),
         ("q", "a", "do", None, "done", None), (None,) * 6],
        "prompt string, response string, instruction string, input string, output string, "
        "conversations array<struct<`from`:string,value:string>>")
    got = [r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(table).collect()]
    assert got == [[("user", "q"), ("assistant", "a")], [("user", "do\n\nit"), ("assistant", "done")],
                   [("user", "do"), ("assistant", "done")], [("user", "x"), ("assistant", "y")],
                   None, None]


def least_capacity(sizes: list[int], shards: int) -> int:
    capacity = max(max(sizes), -(-sum(sizes) // shards))
    while True:
        used, room = 1, capacity
        for size in sizes:
            used, room = (used, room - size) if size <= room else (used + 1, capacity - size)
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("sizes", [[1], [5, 1, 1], [7, 100, 3, 3, 3, 90, 2] * 4, list(range(1, 60))])
def test_cuts_have_the_least_possible_capacity(sizes):
    ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
    slots = sorted({0, ends[len(ends) // 3], ends[-1]})
    known = GroupEnds(slots, lambda i: [e for e in ends if slots[i] < e <= slots[i + 1]])
    cuts = minimax_cuts(known, 8)
    assert set(cuts) <= {0, *ends} and cuts[-1] == ends[-1]
    assert max(b - a for a, b in pairwise(cuts)) == least_capacity(sizes, 8)


def test_shards_keep_equal_texts_together_and_count_slots(spark):
    rows = [(i, prose(i % 70, 5 + i % 9)) for i in range(200)] + [(900, None), (901, ""), (5, None)]
    got = shard_documents(documents(spark, rows)).collect()
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shard_of[r.text_crc32].add(r.shard)
    assert len(got) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert shard_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("opened, closed", [
    ('<div class="layout has-sidebar"><article>', "</article></div>"),
    ('<article class="post with-sidebar">', "</article>"),
    ('<div class="page no-comments"><main>', "</main></div>"),
    ('<div id="sidebar-layout"><article>', "</article></div>"),
    ('<div class="sidebar"><article>', "</article></div>"),
])
def test_names_of_the_layout_lose_no_article(opened, closed):
    story = "The river is at the end of the road and it was there for as long as we have lived in the town."
    page = (f'<body><nav><a href="/">Home</a></nav>{opened}<div class="article-header"><h1>A town</h1></div>'
            f'<p>{story}</p><div class="share-box">Tell a friend</div>{closed}'
            f'<div id="comments"><article><p>{story} I like it.</p></article></div>'
            f'<div class="sidebar"><p>{story} Read more.</p></div></body>')
    assert main_text(page) == f"A town {story}"


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><head><title>T</title><script>x='<p>no</p>'</script></head><body><nav><a href='/'>Home"
            "</a></nav><div class='cookie-notice'>We use cookies on this site.</div><article><h1>A &amp; B"
            "</h1><p>One <b>two<br>three\n four<p>Five<aside>Ad</aside><p>Six</article>"
            "<section id='comments'><article>Nice!</article></section><footer>&copy; me</footer>")
    assert main_text(page) == "A & B One two three four Five Six"
    plain = ("<div><a href=x>Menu entry</a></div><h2>Title</h2><p>" + "This is the story of a man and "
             "the sea that he was on with it. " * 3 + "</p><p>The end.</p>")
    assert main_text(plain).startswith("Title This is") and main_text(plain).endswith("The end.")
    story = "This is the story of a man and the sea that he was on with it. " * 5
    beside = (f"<div><h2>Title</h2><div>{story}</div></div><div>Menu</div><div>Entry</div><div>More</div>"
              "<article><p>Read this too.</p></article><div>Imprint</div>")
    assert story.strip() in main_text(beside) and "Imprint" not in main_text(beside)
    table = spark.createDataFrame([(1, "u", None), (None, None, "<p>hi"), (1, "u", "")],
                                  "page_id long, url string, html string")
    assert sorted(r.text for r in page_texts(table).collect()) == ["", "", "hi"]


def test_packing_holds_every_character_once(spark):
    rows = [(i, prose(i, 3 + i * 7 % 900)) for i in range(60)] + [(99, "é" * 40_000), (7, None), (8, "")]
    got = packed_sequences(documents(spark, rows), block_bytes=60_000).collect()
    parts = defaultdict(list)
    for r in got:
        assert r.used <= r.capacity and not any(r.used <= c < r.capacity for c in COSTS)
        for doc, start, length, text in zip(r.doc_ids, r.starts, r.lengths, r.texts, strict=True):
            assert length == len(text)
            parts[doc].append((start, text))
    assert len({r.sequence_id for r in got}) == len(got)
    assert "".join(t for _, t in sorted(parts[99])) == "é" * 40_000
    assert sum(len(p) for i, p in parts.items() if i != 99) == len(rows) - 1
    assert packed_sequences(documents(spark, [])).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_contamination_equals_a_scan_for_every_window(spark, block_bytes):
    items = [(1, prose(1, 14)), (2, prose(2, 10)), (10, prose(1, 14)), (3, "two words"), (4, None), (2, "")]
    rows = [(1, prose(8, 30) + " " + prose(1, 14).upper() + ". " + prose(9, 5)), (2, None), (3, ""),
            (4, prose(2, 9)), (5, "x Two, WORDS! " + prose(2, 10)), (5, prose(2, 10)), (6, prose(7, 400))]
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item))
    expected = []
    for doc, text in rows:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        listed = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc, len(w), len(hit), len(found), listed, bool(hit)))
    docs = documents(spark, rows)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in contamination_report(docs, table, block_bytes).collect()]
    assert sorted(got) == sorted(expected)
    clean = clean_documents(docs, table)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 6]


def test_repeated_lines_go_from_all_but_the_first(spark):
    shared = "a\nb\nc\nd"
    docs = documents(spark, [(1, f"x\n{shared}\ny"), (2, f"{shared}\nz"), (3, shared), (4, "a\nb"),
                             (5, None), (6, ""), (None, f"q\n{shared}"), (7, "r\ns\nt\nr\ns\nt")])
    got = {r.doc_id: r.text for r in dedup_lines(docs).collect()}
    assert got == {None: f"q\n{shared}", 1: "x\ny", 2: "z", 3: "", 4: "a\nb", 5: None, 6: "",
                   7: "r\ns\nt"}
    left = documents_with_new_lines(docs)
    assert left.columns == docs.columns and 3 not in {r.doc_id for r in left.collect()}


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", " ", "  two  blanks ", "Hello, world! <s>x</s>", "tab\there\n\n new  line", "é汉字🙂\x00",
             "▁", "a" * 3000, "the of and " * 50, None]
    got = token_counts(documents(spark, dict(enumerate(texts))), path, limit=100).collect()
    assert [r.n_tokens for r in got] == [len(library.encode(t or "")) for t in texts]
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in got] == [r.n_tokens > 100 for r in got]
    with open(path, "rb") as file:
        assert PairCounter(read_ranks(file.read())).count("x y") == len(library.encode("x y"))


def test_quality_counts_and_held_out_verdicts(spark):
    good = {i: " ".join(["the sea and a man"] + [prose(i * 100 + j, 8) + "." for j in range(12)])
            for i in range(60)}
    bad = {i: " ".join(w.upper() + "!!@@" for w in prose(i, 90).split()) for i in range(60, 90)}
    odd = {90: None, 91: "", 92: "a b c " * 40, 93: "x\nx\n \n \nx | y z"}
    docs = documents(spark, good | bad | odd)
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 90, 2)] + [(1, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_report(docs, labels).collect()}
    assert {i for i, r in got.items() if r.kept} == set(good)
    for i, text in (good | odd).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        hit = {k + j for k in range(len(w) - 2) if seen[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        assert tuple(got[i])[1:6] == (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(hit))
    assert good_documents(docs, labels).columns == docs.columns
    assert quality_report(docs, labels.limit(0)).count() == len(got)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_near_duplicates_equal_all_pairs_compared(spark):
    texts = {}
    for family in range(6):
        base = prose(family, 120).split()
        for copy in range(8):
            edited = list(base)
            for j in range(copy // 2):  # each edit changes up to five shingles
                edited[(copy * 37 + j * 41) % 120] = f"new{copy}{j}"
            texts[family * 10 + copy] = " ".join(edited)
    texts |= {100: None, 101: "", 102: "one two", 103: "one two", 104: "..."}
    shingles = {i: Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4)))
                for i, t in texts.items() if (w := words(t))}
    root = {i: i for i in texts}
    for a in shingles:
        for b in shingles:
            both = (shingles[a] & shingles[b]).total()
            if a < b and both >= 0.8 * (shingles[a] | shingles[b]).total():
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    docs = documents(spark, texts)
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()} == root
    repeated = docs.union(docs.where("doc_id in (0, 100)"))
    assert sorted(r.doc_id for r in one_of_each_group(repeated).where("text is not null").collect()) == [
        i for i, r in root.items() if i == r and texts[i] is not None]


def test_shared_passages_are_found_wherever_they_stand(spark):
    passage = prose(1, 51)
    texts = {i: f"{prose(10 + i, 5 + 3 * i)} {passage} {prose(50 + i, 9)}" for i in range(9)}
    texts |= {20: prose(99, 300), 21: None, 22: "", 23: prose(98, 60) + " " + prose(98, 60)}
    got = repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in got} == set(range(9))
    assert {r.kept_doc_id for r in got} == {0} and all(r.removed == (r.doc_id != 0) for r in got)
    assert all(texts[r.doc_id][r.start:r.end] in passage for r in got)
    assert repeated_passages(documents(spark, {})).count() == 0


def covered_characters(rows) -> dict[int, set[int]]:
    covered = defaultdict(set)
    for r in rows:
        covered[r.doc_id] |= set(range(r.start, r.end))
    return covered


def test_rows_cover_the_whole_of_a_shared_passage(spark):
    passages = [prose(200 + n, n) for n in (51, 100, 300)]
    texts = {i: f"é {prose(10 + i, 5 + 3 * i)} {passages[i % 3]} {prose(50 + i, 9)}" for i in range(12)}
    covered = covered_characters(repeated_passages(documents(spark, texts)).collect())
    for i, text in texts.items():
        at = text.index(passages[i % 3])
        assert covered[i] == set(range(at, at + len(passages[i % 3])))


def test_passages_with_a_changed_word_are_found_whole(spark):
    texts, places = {}, {}
    for i in range(1, 59):  # each passage of 60 words has a copy with another word at place i
        own = prose(1000 + i, 60).split()
        for doc, changed in ((i, own), (100 + i, [*own[:i], "changed", *own[i + 1:]])):
            before = prose(2000 + doc, doc % 17) + " "
            texts[doc] = before + " ".join(changed) + " " + prose(3000 + doc, 9)
            places[doc] = set(range(len(before), len(before) + len(" ".join(changed))))
    covered = covered_characters(repeated_passages(documents(spark, texts)).collect())
    far = [i for i in range(1, 59) if 5 <= i < 55]  # nearer to an end, nothing beyond is a shingle
    assert all(covered[i] == places[i] and covered[100 + i] == places[100 + i] for i in far)
    assert set(covered) == set(texts)


def test_short_copies_are_shared_passages(spark):
    texts = {100 * copy + n: prose(500 + n, n) for n in range(17, 51) for copy in (1, 2)}
    covered = covered_characters(repeated_passages(documents(spark, texts)).collect())
    assert covered == {i: set(range(len(t))) for i, t in texts.items() if i % 100 >= 20}


def test_a_passage_goes_on_past_many_changed_words(spark):
    own = prose(600, 500).split()
    changed = [f"changed{i}" if i >= 410 and i % 12 == 0 else w for i, w in enumerate(own)]
    texts = {1: " ".join(own), 2: prose(601, 40) + " " + " ".join(changed)}
    covered = covered_characters(repeated_passages(documents(spark, texts)).collect())
    end = texts[2].rindex("changed") - 1  # too few words follow the last change
    assert covered[2] >= set(range(len(prose(601, 40)) + 1, end))
    assert len(covered[1]) >= len(" ".join(own[:490]))


def test_shared_passages_equal_a_scan_of_all_runs(spark):
    """Made-up texts of pieces that come from a common stock, some repeated and in any order."""
    pick = random.Random(5)
    stock = [prose(800 + n, pick.randint(10, 70)) for n in range(30)]
    texts = {i: "\n".join(pick.choice(stock) if pick.random() < 0.4 else prose(900 + 20 * i + k, 30)
                          for k in range(pick.randint(1, 9))) for i in range(60)}
    holders, places = defaultdict(set), {}
    for i, text in texts.items():
        found = list(WORD.finditer(text))
        places[i] = [(" ".join(m.group() for m in found[k:k + 25]), found[k].start(), found[k + 24].end())
                     for k in range(len(found) - 24)]
        for run, _, _ in places[i]:
            holders[run].add(i)
    rows = repeated_passages(documents(spark, texts)).collect()
    covered = covered_characters(rows)
    for i, runs in places.items():
        for run, start, end in runs:
            if min(holders[run]) < i:  # an earlier text keeps it
                assert covered[i] >= set(range(start, end))
    stays = {r.doc_id for r in rows if not r.removed}
    assert {r.kept_doc_id for r in rows} <= stays
    pieces = Counter(p for t in texts.values() for p in set(t.split("\n")))
    for i, text in texts.items():
        at = 0
        for piece in text.split("\n"):
            if pieces[piece] == 1:  # but for chance, what no other text has is left alone
                assert not covered[i] & set(range(at + 6, at + len(piece) - 6)), (i, piece)
            at += len(piece) + 1


def test_bands_miss_less_than_one_near_duplicate_in_a_thousand():
    assert (1 - SIMILARITY ** BAND_ROWS) ** BANDS < 0.001


def test_a_repeated_id_keeps_its_unique_text(spark):
    copied, unique = prose(700, 80), prose(701, 80)
    rows = [(1, copied), (2, copied + " end"), (2, unique), (3, unique + " end")]
    kept = one_of_each_group(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, copied), (2, unique)]
