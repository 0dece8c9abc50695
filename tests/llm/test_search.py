"""Ranked search against a plain scoring of every document."""

import math
import re
from collections import Counter

from portolan.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def expected_matches(documents, queries):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    number, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    within = Counter(term for _, c in counted for term in c)
    found = []
    for item, text in queries:
        scores = []
        for doc, c in counted:
            length = 10 + 90 * sum(c.values()) * number // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * within[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:10], 1)]
    return sorted(map(str, found))


def matches(spark, documents, queries):
    found = search(
        spark.createDataFrame([(t, i, "x") for i, t in documents], "text string, doc_id long, score string"),
        spark.createDataFrame(queries, ITEMS),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(str, map(tuple, found.collect())))


def corpus(texts):
    """The odd texts, and many short ones with ties and with words of every frequency."""
    return texts + [(1000 - i, f"all {'half' if i % 2 else 'Rest'} w{i % 7} one-off{i // 3} É{i % 30}") for i in range(150)]


QUERIES = [(1, "HALF w3 É7 é7"), (2, "one off5, off5!"), (3, None), (4, "?"), (5, "nowhere"), (None, "all thé word5"), (2, "w1 w2 日本 line")]


def test_matches_equal_a_plain_scoring(spark, texts):
    documents = corpus(texts)
    assert matches(spark, documents, QUERIES) == expected_matches(documents, QUERIES)


def test_blocks_and_slices_change_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr("portolan.llm.lexical_search.MAX_TERMS", 5)
    documents = corpus(texts)
    assert matches(spark, documents, QUERIES) == expected_matches(documents, QUERIES)


def test_empty_tables_match_nothing(spark, texts):
    assert matches(spark, [], QUERIES) == matches(spark, texts, []) == []
