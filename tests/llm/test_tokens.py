"""Byte-level BPE and the alignment of two tokenizers, against the public libraries and brute force."""

import base64
import os
from collections import Counter, defaultdict
from random import Random

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from portolan.llm.byte_pairs import BytePairs, encode_texts
from portolan.llm.pieces import MODEL
from portolan.llm.secrets import RANKS, SPLIT
from portolan.llm.token_groups import align_tokenizers, group_labels

FOLDER = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string"


def library(name):
    with open(f"{FOLDER}/{name}", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def random_texts(count):
    """Texts made up for the test, of word parts, rare letters, digits and white space."""
    random = Random(7)
    stock = ["the", "ing", "tion", " ", " ", "  ", "\n", "\t", "'s", "'ll", "Thé", "日本", "𐍈", "é", " ", "12", "9", "--", "==", "\\", "<|endoftext|>", "a", "b", "ß", "\x00"]
    return ["".join(random.choices(stock, k=random.randrange(1, 60))) for _ in range(count)]


def test_ids_equal_the_library_for_each_vocabulary(texts):
    for name in (RANKS, "byte_bpe_multi_50k.tiktoken"):
        own, other = BytePairs(f"{FOLDER}/{name}"), library(name)
        for text in [text or "" for _, text in texts] + random_texts(400):
            ids = own.encode(text)
            assert ids == other.encode_ordinary(text)
            assert "".join(own.decode(ids)) == text


def test_small_tables_change_no_ids(texts, monkeypatch):
    monkeypatch.setattr("portolan.llm.byte_pairs.MAX_STATES", 20)
    monkeypatch.setattr("portolan.llm.byte_pairs.MAX_PIECES", 5)
    own, other = BytePairs(f"{FOLDER}/{RANKS}"), library(RANKS)
    for text in random_texts(50):
        assert own.encode(text) == other.encode_ordinary(text)


def test_decoding_waits_for_whole_characters(monkeypatch):
    monkeypatch.setattr("portolan.llm.byte_pairs.CHUNK", 1)
    own = BytePairs(f"{FOLDER}/{RANKS}")
    parts = list(own.decode(own.transducer.ranks[bytes((byte,))] for byte in "é日".encode()))
    assert parts == ["", "é", "", "", "日", ""]
    assert "".join(own.decode([own.transducer.ranks[b"\xc3"]])) == "�"


def test_encoding_keeps_rows_and_other_columns(spark, texts):
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts], "ids long, text string, tokens string")
    encoded = encode_texts(documents, f"{FOLDER}/{RANKS}")
    assert encoded.columns == ["ids", "text", "tokens"]
    other = library(RANKS)
    rows = encoded.collect()
    assert len(rows) == len(texts)
    assert all(row["tokens"]["ids"] == other.encode_ordinary(row["text"] or "") for row in rows)
    assert encode_texts(documents.limit(0), f"{FOLDER}/{RANKS}").count() == 0


def test_overlapping_tokens_share_a_group():
    a, b = group_labels(*(np.array(ends) for ends in ([2, 5, 6, 9], [1, 4, 6, 7, 9])))
    assert (a.tolist(), b.tolist()) == ([0, 0, 0, 1], [0, 0, 0, 1, 1])


def test_alignment_equals_brute_force(spark, texts):
    rows = texts + [(200 + i, text) for i, text in enumerate(random_texts(60))]
    left = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    ranks = {i: token for token, i in BytePairs(f"{FOLDER}/{RANKS}").transducer.ranks.items()}
    right = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{MODEL}")

    def spelled(i):
        piece = right.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if right.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(ids, spelling):
        at, found = 0, {}
        for i in ids:
            at += len(spelling(i))
            found[at] = i
        return found

    counts, expected = Counter(), []
    for doc, text in rows:
        a = ends(left.encode(f" {text}", add_special_tokens=False).ids, ranks.get) if text else {}
        b = ends(right.encode(text), spelled) if text else {}
        same = text and b"".join(map(ranks.get, a.values())) == b"".join(map(spelled, b.values())) == f" {text}".encode()
        links = [(a[end], b[end]) for end in a if end in b] if same else []
        counts.update(links)
        expected.append((doc, len(a) if same else 0, len(b) if same else 0, links))
    most = defaultdict(int)
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    expected = [
        (doc, n_a, n_b, len(links), len(links), sum(counts[l] == most[l[1]] for l in links), sum(counts[l] for l in links))
        for doc, n_a, n_b, links in expected
    ]
    documents = spark.createDataFrame(rows, DOCS).withColumnRenamed("doc_id", "number")
    found, dictionary = align_tokenizers(documents, f"{FOLDER}/{RANKS}", f"{FOLDER}/{MODEL}")
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    assert sorted(map(str, ((r["number"], *(r["tokens"][n] for n in names)) for r in found.collect()))) == sorted(map(str, expected))
    assert {(r["a"], r["b"]): r["links"] for r in dictionary.collect()} == counts


def test_alignment_of_an_empty_table(spark):
    found, dictionary = align_tokenizers(spark.createDataFrame([], DOCS), f"{FOLDER}/{RANKS}", f"{FOLDER}/{MODEL}")
    assert found.count() == dictionary.count() == 0
