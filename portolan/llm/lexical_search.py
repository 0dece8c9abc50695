"""Ranked lexical search of a set of queries over all documents, with integer scores."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.ranking import top_per_group
from portolan.session import store

TOP = 10
MAX_TERMS = 1_000_000
"""Query terms that are sent to all tasks at once; more queries are searched in several blocks."""
OWNERS = (100, 10, 1)
"""A term belongs to the first owner, of those given here, of whose fraction of the documents it is in no more."""
SLICE_ROWS = 5000
"""Documents that are scored together, at most."""
NO_ID = (1 << 63) - 1
"""Stands for a null id."""

_SEPARATORS = re.sub(rb"[A-Za-z0-9]", b"", bytes(range(128)))
_FOLD = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)
_POSTINGS = "slice string, term int, places array<int>, values array<long>, sizes array<long>"
_BUNDLES = "slice string, query int, places array<int>, scores array<long>"
_FOUND = "query int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z is lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column as arrays that share its memory."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    offsets = lists.offsets.to_numpy()
    return np.split(lists.values.to_numpy(zero_copy_only=False), offsets)[1:-1] if len(lists) else []


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    """Rows of one of the schemas above."""
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    fields = [field.split() for field in names.split(", ")]
    types = [pa.list_(kinds[t[6:-1]]) if t.startswith("array") else kinds[t] for _, t in fields]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [name for name, _ in fields])


def _index(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Postings of the query terms, in slices of neighbouring documents.

    Per slice and ``term``: the ``places`` of the documents that hold it, how often they do
    (``values``) and how many terms they have (``sizes``).  A row without a term lists all
    documents of the slice by id, with their ids as ``values``.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = vocabulary.value
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                ids, texts = (column.to_pylist() for column in batch.slice(start, SLICE_ROWS).columns)
                ids = [NO_ID if i is None else i for i in ids]
                order = sorted(range(len(ids)), key=ids.__getitem__)
                name, sizes, postings = uuid.uuid4().hex, [], defaultdict(lambda: ([], [], []))
                for place, row in enumerate(order):
                    terms = terms_of(texts[row])
                    sizes.append(len(terms))
                    for term, times in Counter(numbers[t] for t in terms if t in numbers).items():
                        for values, value in zip(postings[term], (place, times, len(terms))):
                            values.append(value)
                rows = [(name, None, range(len(ids)), [ids[row] for row in order], sizes)]
                yield _batch(rows + [(name, term, *found) for term, found in postings.items()], _POSTINGS)

    return documents.mapInArrow(index, _POSTINGS)


def _owner_stage(weights: Broadcast, queries: Broadcast, documents: int, total: int, last: bool):
    """What the owner of some terms does with the bundles of one slice: it adds what its terms contribute.

    A bundle holds the scores that one query has so far, for the documents with any of its
    terms.  The last owner selects the best documents of the slice instead of passing
    bundles on.
    """

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        contributions, ids = {}, np.empty(0, dtype=np.int64)
        columns = (_lists(postings[name]) for name in ("places", "values", "sizes"))
        for term, places, values, sizes in zip(postings["term"].to_pylist(), *columns):
            if term is None:
                ids = values
                continue
            length = 10 + 90 * sizes * documents // total
            contributions[term] = places, weights.value[term] * (10**9 * values // (1000 * values + 8 * length))
        carried = dict(zip(bundles["query"].to_pylist(), zip(_lists(bundles["places"]), _lists(bundles["scores"]))))
        rows = []
        for query, terms in enumerate(queries.value):
            parts = [contributions[term] for term in terms if term in contributions]
            parts += [carried[query]] if query in carried else []
            if not parts:
                continue
            scores = np.zeros(len(ids), dtype=np.int64)
            for places, values in parts:
                scores[places] += values  # no place occurs twice in one part
            places = np.flatnonzero(scores)
            if last:
                # Places follow the ids, so a stable sort leaves ties in the order of ids.
                places = places[np.argsort(-scores[places], kind="stable")[:TOP]]
                rows += zip([query] * len(places), ids[places].tolist(), scores[places].tolist())
            else:
                rows.append((postings["slice"][0].as_py(), query, places, scores[places]))
        return pa.Table.from_batches([_batch(rows, _FOUND if last else _BUNDLES)])

    return add


def _search(documents: DataFrame, queries: list[set[bytes]]) -> DataFrame:
    """The best documents for each query, by its place in the list: ``query``, ``rank``, ``doc_id`` and ``score``."""
    spark = documents.sparkSession
    share = spark.sparkContext.broadcast
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    postings = store(_index(documents, share(vocabulary)))
    sizes = postings.filter("term is null").select(F.explode("sizes").alias("n"))
    count, total = sizes.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
    frequencies = dict(
        postings.filter("term is not null").groupBy("term").agg(F.sum(F.size("places"))).collect()  # MAX_TERMS at most
    )
    weights = share({t: math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) for t, df in frequencies.items()})
    numbered = share([[vocabulary[term] for term in terms] for terms in queries])
    owners = [(t, next(i for i, part in enumerate(OWNERS) if df * part <= count)) for t, df in frequencies.items()]
    owned = postings.join(F.broadcast(spark.createDataFrame(owners, "term int, owner int")), "term", "left")

    bundles = spark.createDataFrame([], _BUNDLES)
    for owner in range(len(OWNERS)):
        last = owner == len(OWNERS) - 1
        mine = owned.filter((F.col("owner") == owner) | F.col("term").isNull())
        stage = _owner_stage(weights, numbered, count, total, last)
        bundles = bundles.groupBy("slice").cogroup(mine.groupBy("slice")).applyInArrow(stage, _FOUND if last else _BUNDLES)
    return top_per_group(bundles, ["query"], [F.col("score").desc(), F.col("doc_id").asc()], TOP)


def search(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """The ten documents that match each query best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` (an integer) and ``text``, ``queries`` has ``item_id`` and
    ``text``.  A document's score sums, over the distinct terms of the query, the weight of
    the term times a share of it that grows with its number in the document and shrinks
    with the document's length.  Documents with score 0 aren't listed; of equal scores the
    smaller id comes first.

    The terms are parted among owners, rare terms first.  In each slice of documents,
    bundles of scores go from owner to owner, and the last one selects.  Scores stay
    sparse on the way, as the most frequent terms come last.

    Null texts have no terms.  Each repeated row of either table counts by itself.
    Documents without an id come after all others and are listed with a null id.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = queries.select("item_id").limit(0).join(found.drop("item_id"), F.lit(False))

    def block(items: list, terms: list[set[bytes]]) -> DataFrame:
        names = spark.createDataFrame(list(enumerate(items)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = _search(documents.select("doc_id", "text"), terms).join(F.broadcast(names), "query")
        return best.select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score")

    items, terms, size = [], [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        own = set(terms_of(row["text"]))
        if size + len(own) > MAX_TERMS and items:
            found, items, terms, size = found.union(block(items, terms)), [], [], 0
        if own:
            items.append(row["item_id"])
            terms.append(own)
            size += len(own)
    return found.union(block(items, terms)) if items else found


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
