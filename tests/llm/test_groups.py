"""Operators on whole tables against brute force, and their behaviour on odd and empty tables."""

import hashlib
import re
import time
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F

from corpus_pipeline import near_dedup
from portolan.llm.chats import chat_digests, fold_events, formatted_text, read_turns, render_chats
from portolan.llm.decontamination import mark_contamination
from portolan.llm.fixity import audit_replicas
from portolan.llm.main_text import extract_main_text
from portolan.llm import near_duplicates as near_duplicates_module
from portolan.llm import paragraphs as paragraphs_module
from portolan.llm.near_duplicates import near_duplicates
from portolan.llm.paragraphs import all_repeats, repeated_paragraphs, repeated_runs
from portolan.llm.shards import assign_shards
from portolan.session import store

DOCS = "doc_id long, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    chain = [f"w{i}" for i in range(200)]
    for step in range(6):  # each text is close to the next one only
        texts.append((100 - step, " ".join(chain[step * 12 : step * 12 + 120])))
    sets = [(i, shingles(t)) for i, t in texts]
    label = {i: i for i, _ in sets if i is not None}
    for _ in label:
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    rows = near_duplicates(spark.createDataFrame(texts, DOCS), 80).collect()
    assert len(rows) == len(texts)
    assert {r["id"]: r["component"] for r in rows if r["id"] is not None} == label
    assert sorted(r["n_shingles"] for r in rows) == sorted(len(s) for _, s in sets)


def test_contamination_equals_brute_force(spark, texts):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    split = lambda t: re.findall(word, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(f"Word{i}, thé" for i in range(20, 27))), (2, "one-two"), (3, None), (4, "line of words line"), (5, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = mark_contamination(spark.createDataFrame(texts, DOCS), benchmark).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hit, found = split(row["text"]), set(), set()
        for item, text in items:
            passage = split(text)
            size = min(10, len(passage))
            for k in range(len(passage) - size + 1 if size else 0):
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == passage[k : k + size]:
                        hit |= set(range(i, i + size))
                        found.add(str(item))
        assert (row["contamination"]["n_hit"], row["contamination"]["items"]) == (len(hit), sorted(found))


def test_shards_are_even_and_slots_gapless(spark, texts):
    rows = assign_shards(spark.createDataFrame(texts * 20, DOCS), shards=4).collect()
    assert len(rows) == 20 * len(texts)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_chat_events_fold_and_read_back(spark):
    # Chat turns made up for the test; some look like the template's own marks.
    tricky = "\\### Assistant: </turn> ok\n</turn>\n####\\\\</turn>\\"
    events = [
        (1, 0, 0, "delta", "user", tricky),
        (1, 1, 1, "delta", "assistant", "wrong"),
        (1, 1, 2, "regenerate", "assistant", None),
        (1, 1, 3, "delta", "assistant", "He"),
        (1, 1, 4, "delta", "assistant", "y: ### a"),
        (1, 2, 5, "delta", "a: b", "typo"),
        (1, 2, 6, "edit", "a: b", "fixed"),
        (None, 0, 0, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    rendered = render_chats(fold_events(log)).select("conv_id", read_turns(formatted_text()).alias("turns"))
    turns = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rendered.collect()}
    assert turns == {1: [("user", tricky), ("assistant", "Hey: ### a"), ("a: b", "fixed")], None: [("", "")]}
    digests = {r["conv_id"]: r for r in chat_digests(log).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(b"Hey: ### a").hexdigest()


def test_audit_finds_only_what_differs(spark):
    schema = "archive string, offset long, payload string"
    left = [("a", i, f"r{i}") for i in range(200)] + [("b", 0, "x"), (None, None, None)]
    # A copy deliberately corrupted for the test.
    right = [(a, o, "bad" if o == 70 else p) for a, o, p in left if o != 130] + [("b", 5, "new")]
    found = audit_replicas(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    assert sorted(map(tuple, found)) == [("a", 70, "changed"), ("a", 130, "missing right"), ("b", 5, "missing left")]


def test_main_text_leaves_the_frame_of_a_page_out(spark):
    page = (
        "<html><head><title>t</title></head><body class='has-sidebar'><nav><li>menu</li></nav><div class='ad'>buy</div>"
        "<article><h1>A &amp;  b</h1><p><b>one<br>two<p>three</p><section id='comments'><p>first!</p></section></article>"
        "<footer>&copy; x</footer></body>"
    )
    plain = "<body><div class='top'>Always here</div><p>text {}</p></body>"
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "http://a.example/2", "")]
    rows += [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(6)]
    texts = {r["page_id"]: r["main_text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[0] == "A & b\n\none two\n\nthree"
    assert texts[1] == texts[2] == ""
    assert texts[10] == "text 0"


def main_texts(spark, pages):
    rows = [(i, f"http://{host}.example/{i}", html) for i, (host, html) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["main_text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_names_do_not_remove_what_encloses_the_article(spark):
    inner = "<header class='entry-header'><h1>Head</h1></header><p>one two three four five six</p>"
    wrapped = "<div class='content has-sidebar'>{}<div class='sidebar'>links</div></div>"
    plain = "<p>one two three four five six</p>"
    replies = "<article><p>short text</p><div id='comments'><p>many more words than the text has</p></div></article>"
    pages = [("a", wrapped.format(f"<article>{inner}</article>")), ("b", wrapped.format(plain)), ("c", replies)]
    assert main_texts(spark, pages) == ["Head\n\none two three four five six", "one two three four five six", "short text"]


def test_bare_pages_do_not_remove_marked_articles(spark):
    pages = [("a", "Not found")] * 6 + [("a", "<article>own text</article>")]
    assert main_texts(spark, pages)[-1] == "own text"


def test_copies_of_a_page_count_once(spark):
    page = "<div class='t'>" + "".join(f"<p>part {i}</p>" for i in range(3)) + "</div>"
    assert set(main_texts(spark, [("a", page)] * 40)) == {"part 0\n\npart 1\n\npart 2"}


def test_site_habits_hold_inside_articles_and_marks_are_no_bypass(spark):
    own = [f"text {i} of this page alone, longer than any teaser" for i in range(8)]
    pages = [("a", f"<article><p>{text}</p><div class='more'>Read our magazine</div></article>") for text in own]
    pages += [("b", f"<article>card {i}</article><div class='x'>{text}</div>") for i, text in enumerate(own)]
    texts = main_texts(spark, pages)
    assert texts[:8] == own
    assert all(text in found for text, found in zip(own, texts[8:]))


def test_headings_that_articles_share_stay(spark):
    recipe = "<article><h1>Cake {}</h1><h2>Ingredients</h2><p>{} eggs</p><p>Preheat the oven.</p></article><div>Our shop</div>"
    pages = [("a", recipe.format(i, i + 2)) for i in range(8)]
    assert main_texts(spark, pages) == [f"Cake {i}\n\nIngredients\n\n{i + 2} eggs\n\nPreheat the oven." for i in range(8)]


def test_repeated_paragraphs_name_the_copy_that_stays(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(1, f"intro\n{passage}"), (2, f"{passage} more"), (3, " ".join(f"q{i}" for i in range(50))), (4, None)]
    found = repeated_paragraphs(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, 1, False), (2, 0, 1, 1, True)]


def test_paragraphs_of_a_whole_batch_never_pile_up(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(paragraphs_module, "near_duplicates", lambda table, *rest: tables.append(table) or near_duplicates(table, *rest))
    repeated_paragraphs(spark.createDataFrame([(1, "a b\n" * 30), (2, None)], DOCS))
    plan = tables[0]._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_paragraphs_are_cut_once_and_not_beside_their_sketches(spark, monkeypatch):
    plans = []

    def watched(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return store(table)

    for module in (near_duplicates_module, paragraphs_module):
        monkeypatch.setattr(module, "store", watched)
    repeated_paragraphs(spark.createDataFrame([(1, "a b\n" * 30), (2, None)], DOCS))
    assert ["ArrowEvalPython" in plan for plan in plans if "MapInArrow" in plan] == [False]


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in re.findall(r"shuffle_\d+_\d+_\d+\.data", files.mkString(" "))}

    before = shuffled()
    assert len(store(spark.range(1000).groupBy(F.col("id") % 7).count()).collect()) == 7
    end = time.time() + 10  # Spark removes them in the background
    while shuffled() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffled() - before


def test_shared_runs_are_found_inside_long_and_over_short_lines(spark):
    words = [f"s{i}" for i in range(60)]
    own = [" ".join(f"{c}{i}" for i in range(100)) for c in "abcd"]
    wrapped = "\n".join(" ".join(words[i : i + 12]) for i in range(0, 60, 12))
    rows = [(1, f"{own[0]} {' '.join(words)} {own[1]}"), (2, f"{own[2]}\n\n{wrapped}\n\n{own[3]}"), (3, " ".join(words[:30] + own[0].split()[:19]))]
    found = sorted(map(tuple, all_repeats(spark.createDataFrame(rows, DOCS)).collect()))
    assert found == [(1, 0, 1, 0, False, 100, 160)] + [(2, 2 + i, 1, 0, True, 0, 12) for i in range(5)]


def test_repeated_runs_equal_brute_force(spark, texts):
    random = Random(5)
    stock = [[f"w{random.randrange(10**6)}" for _ in range(200)] for _ in range(4)]
    rows = [row for row in texts if row[0] != 7]
    for i in range(40):
        parts = [random.choice(stock)[(a := random.randrange(150)) : a + random.randrange(30, 120)] for _ in range(3)]
        rows.append((100 + i, "".join(w + random.choice("     \n") for part in parts for w in [*part, f"own{i}"])))
    places = defaultdict(set)
    for doc, text in rows:
        lines = [(w, n, k) for n, line in enumerate((text or "").encode().lower().split(b"\n")) for k, w in enumerate(line.split())]
        for i in range(len(lines) - 49 if doc is not None else 0):
            places[tuple(w for w, _, _ in lines[i : i + 50])].add((doc, i, tuple((n, k) for _, n, k in lines[i : i + 50])))
    expected = {(doc, *at) for same in places.values() if len(same) > 1 for doc, _, run in same for at in run}
    found = repeated_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.paragraph, k) for r in found for k in range(r.begin, r.end)} == expected


def test_repeated_runs_name_their_first_occurrence(spark):
    random = Random(8)
    stock = [f"w{i}" for i in range(400)]
    texts = {}
    for doc in range(60):  # passages of one text in other orders, some with a changed word
        parts = [stock[(a := random.randrange(340)) : a + random.randrange(40, 200)] for _ in range(3)]
        texts[doc] = [w if random.random() < 0.99 else f"new{random.randrange(3)}" for part in parts for w in part]
        if doc % 5 == 4:
            texts[doc] = texts[random.randrange(doc)]
    places = defaultdict(list)
    for doc, words in texts.items():
        for i in range(len(words) - 49):
            places[tuple(words[i : i + 50])].append((doc, i))
    starts = {(doc, first[0], first[1] - i, i) for first, *more in places.values() if more for doc, i in [first, *more]}
    expected = []
    for doc, first, shift, i in starts:
        if (doc, first, shift, i - 1) not in starts:
            end = next(k for k in range(i, 10**6) if (doc, first, shift, k) not in starts)
            expected.append((doc, 0, first, 0, (doc, 0) != (first, shift), i, end + 49))
    found = repeated_runs(spark.createDataFrame([(doc, " ".join(words)) for doc, words in texts.items()], DOCS)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_near_copies_over_short_lines_are_found(spark):
    words = [f"s{i}" for i in range(120)]
    edited = [w if i % 40 else "new" for i, w in enumerate(words)]
    rows = [(n, "\n".join(" ".join(t[i : i + 10]) for i in range(0, 120, 10))) for n, t in ((1, words), (2, edited))]
    found = repeated_paragraphs(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.paragraph, r.removed) for r in found} == {(n, i, n == 2) for n in (1, 2) for i in range(12)}


def test_different_texts_of_one_id_all_stay(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(1, first), (2, first + " more"), (2, second), (2, second), (3, third), (3, None), (None, first), (None, first)]
    kept = near_dedup(spark, spark.createDataFrame(rows, DOCS), "").collect()
    expected = [(1, first), (2, second), (3, third), (3, None), (None, first), (None, first)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == all_repeats(none).count() == repeated_paragraphs(none).count() == assign_shards(none).count() == 0
    assert mark_contamination(none, benchmark).count() == 0


def test_large_families_of_edited_copies_equal_brute_force(spark):
    """Copies of one text with a few changes each, some of them shared; many are just too far from the original."""
    random = Random(11)
    original = [f"w{i}" for i in range(80)]

    def edited(words, changes):
        words = list(words)
        for _ in range(changes):
            at = random.randrange(len(words))
            words[at : at + random.randrange(2)] = [f"new{random.randrange(10**6)}"] * random.randrange(2)
        return words

    versions = [original, edited(original, 3), edited(original, 4)]
    rows = [(i, " ".join(edited(random.choice(versions), random.randrange(5)))) for i in range(150)]
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    while True:
        before = list(label)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            break
    found = near_duplicates(spark.createDataFrame(rows, DOCS), 85).collect()
    assert len(set(label)) > 1
    assert {r["id"]: r["component"] for r in found} == dict(enumerate(label))


def test_bands_are_shuffled_once_and_narrow(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(near_duplicates_module, "store", lambda df: stored.append(df) or store(df))
    near_duplicates(spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g h")], DOCS))
    shared = [df for df in stored if df.columns == ["row", "band", "size"]]
    assert len(shared) == 1 and shared[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_changes_of_a_hub_alone_bring_no_texts_together(spark):
    random, base = Random(3), [f"w{i}" for i in range(150)]

    def edited(number, places):
        return " ".join(f"new{number}x{i}" if i in places else word for i, word in enumerate(base))

    # All but the hub have the words that it changed, and differ too much from each other to be linked.
    family = [(0, edited(0, {40, 90}))] + [(i, edited(i, set(random.sample(range(150), 7)))) for i in range(1, 120)]
    twin = family[7][1].replace("w149", "end")
    texts = spark.createDataFrame([*family, (500, twin)], "id long, text string")
    groups = texts.selectExpr("0L as hub", "id", "id as component")
    pairs = {tuple(row) for row in near_duplicates_module._close_changes(groups, texts, 85).collect()}
    sets = {i: shingles(text) for i, text in [*family, (500, twin)]}
    linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert (7, 500) in linked and linked <= pairs
    assert len(pairs) < len(family)


def test_shingles_of_a_family_are_counted_by_its_changes(spark):
    model = list(range(1000))
    sets = [(0, 0, model), (0, 1, model[10:] + [5000]), (0, 2, list(range(3000, 3100)) + [7])]
    sets += [(0, i, [*model[: i * 20], *model[i * 20 + 3 :], 4000, 6000 + i]) for i in range(3, 40)]
    sets += [(9, i, [1, 2, i]) for i in range(3, 6)]
    changes = near_duplicates_module._shingle_changes(spark.createDataFrame(sets, "hub long, id long, shingles array<long>"))
    counts = {(hub, shingle): n for hub, shingle, n in changes.groupBy("hub", "shingle").sum("n").collect() if n}
    assert counts == Counter((hub, shingle) for hub, _, own in sets for shingle in own)
    assert changes.count() < 1500


def test_a_family_is_compared_around_one_hub(spark, monkeypatch):
    random, groups, compare = Random(2), [], near_duplicates_module._close_changes
    monkeypatch.setattr(near_duplicates_module, "_close_changes", lambda g, *rest: groups.append(g) or compare(g, *rest))
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 200):
        places = set(random.sample(range(150), 5))
        rows.append((i, " ".join(f"new{i}x{k}" if k in places else word for k, word in enumerate(base))))
    near_duplicates(spark.createDataFrame(rows, DOCS), 85).collect()
    assert 100 < groups[0].count() <= 1.1 * groups[0].select("id").distinct().count()


def test_whole_documents_are_not_shuffled_to_remove_copies(spark):
    rows = [(i, f"text {i} " + " ".join(f"w{i // 2}x{j}" for j in range(60))) for i in range(40)] + [(None, "a b")]
    plan = near_dedup(spark, spark.createDataFrame([*rows, rows[1]], DOCS), "")
    assert {row["doc_id"] for row in plan.collect()} == {None, *range(0, 40, 2)}
    assert "SortMergeJoin" not in plan._jdf.queryExecution().executedPlan().toString()
