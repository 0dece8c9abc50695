"""Passages that repeat across documents: near copies of paragraphs, and equal runs of words anywhere."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.llm.near_duplicates import MAX_BROADCAST_IDS, TOGETHER, near_duplicates
from portolan.llm.shingles import MULTIPLIER, mix, window_hashes
from portolan.llm.texts import add_per_text
from portolan.session import broadcast_if_small, store

MIN_WORDS = 20
"""Shorter paragraphs (headings, sign-offs) repeat by chance and stay."""
SHORT_TEXT = 32
"""Permutations for paragraphs: their bands still find all pairs as surely as those of long signatures."""
ANCHOR_WORDS = 25
RUN_WORDS = 2 * ANCHOR_WORDS
"""Equal runs of so many words are found wherever they lie."""


def _paragraphs(documents: DataFrame, min_words: int) -> DataFrame:
    """``documents`` with the paragraphs of each text in ``text``; they go back to Spark a few texts at a time."""

    def paragraphs(text: str) -> tuple:
        found, short = [], []
        for number, line in enumerate([*text.split("\n"), ""]):
            words = len(line.encode().split())
            if 0 < words < min_words:
                short.append((number, words, line))
                continue
            if sum(n for _, n, _ in short) >= min_words:
                found.append({"line": short[0][0], "last": short[-1][0], "text": "\n".join(t for _, _, t in short)})
            short = []
            if words:
                found.append({"line": number, "last": number, "text": line})
        return (found,)

    return add_per_text(documents, paragraphs, "found array<struct<line:int,last:int,text:string>>", into="text")


def repeated_paragraphs(documents: DataFrame, percent: int = 80, min_words: int = MIN_WORDS) -> DataFrame:
    """Every line of a paragraph that has a near copy, and whether it is in the one that stays.

    A line of ``min_words`` or more is a paragraph; shorter neighbours without a blank line
    between them form one together.  Returns ``doc_id``, ``paragraph`` (the line, from 0),
    ``first_doc_id`` and ``first_paragraph`` (where the copy that stays begins; for the one
    that stays, the line itself), and ``removed``.
    Null texts and documents without an id have no paragraphs.  A line of a repeated
    input row is reported once per row.
    """
    found = _paragraphs(documents.filter("doc_id is not null").select("doc_id", "text"), min_words)
    paragraphs = found.select("doc_id", F.inline("text.found")).select(F.struct("doc_id", "line", "last").alias("id"), "text")
    grouped = store(near_duplicates(paragraphs, percent, SHORT_TEXT, True).select("id", "component"))
    shared = grouped.filter("id != component").select("component").distinct()
    lines = grouped.join(shared, "component", "left_semi").withColumn("line", F.explode(F.sequence("id.line", "id.last")))
    removed = F.col("id") != F.col("component")
    return lines.select(
        "id.doc_id",
        F.col("line").alias("paragraph"),
        F.col("component.doc_id").alias("first_doc_id"),
        F.when(removed, F.col("component.line")).otherwise(F.col("line")).alias("first_paragraph"),
        removed.alias("removed"),
    )


def _slide(pick: Callable[[np.ndarray, np.ndarray], np.ndarray], values: np.ndarray, width: int) -> np.ndarray:
    """Every ``width`` neighbours as one value, picked from two overlapping halves at a time."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _stretches(words: list[bytes]) -> np.ndarray:
    """A hash for every ``ANCHOR_WORDS`` words in a row."""
    if len(words) < ANCHOR_WORDS:
        return np.empty(0, dtype=np.uint64)
    return _slide(lambda a, b: mix(a * MULTIPLIER + b), window_hashes(words, 1), ANCHOR_WORDS)


def _runs(stretches: np.ndarray) -> np.ndarray:
    """A hash for every ``RUN_WORDS`` words in a row: two stretches side by side."""
    return mix(stretches[:-ANCHOR_WORDS] * MULTIPLIER + stretches[ANCHOR_WORDS:])


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """``values`` dealt out in a row, ``counts`` of them to each list."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), values)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` numbers from each start on, all in a row."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _together(texts: pa.Array) -> list[slice]:
    """Neighbouring texts of about ``TOGETHER`` bytes in all, which are hashed in one go."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // TOGETHER)) + 1).tolist(), len(texts)]
    return [slice(*ends) for ends in zip(cuts, cuts[1:])]


def _blocks_of(texts: list[str | None]) -> pa.StructArray:
    """All runs of ``RUN_WORDS`` words, in blocks of neighbours that share an anchor, and where lines start.

    The anchor of a run is the stretch of ``ANCHOR_WORDS`` words in it that has the least hash.
    So equal runs have equal anchors, and a long copied passage has the same blocks wherever it
    lies.  Gives each block's anchor, a hash of its runs, its first run and its number of runs.
    """
    words, lengths, lines = [], [], []
    for text in texts:
        split = [line.split() for line in (text or "").encode().lower().split(b"\n")]
        words += itertools.chain.from_iterable(split)
        lengths += [0, *map(len, split)]
        lines.append(len(split) + 1)
    starts, lines = np.cumsum(lengths), np.array(lines, dtype=np.int64)
    ends = starts[np.cumsum(lines) - 1]
    begins = np.concatenate([[0], ends[:-1]])
    starts -= np.repeat(begins, lines)
    anchors = blocks = places = sizes = owner = np.empty(0, dtype=np.int64)
    text_of = np.repeat(np.arange(len(texts)), ends - begins)[: max(len(words) - RUN_WORDS + 1, 0)]
    inside = np.flatnonzero(np.arange(len(text_of)) + RUN_WORDS <= ends[text_of])
    if len(inside):
        stretches = _stretches(words)
        least = np.arange(len(stretches))
        least = _slide(lambda a, b: np.where(stretches[b] < stretches[a], b, a), least, ANCHOR_WORDS + 1)[inside]
        first = np.flatnonzero(np.diff(least, prepend=-1))
        before = (least - inside).astype(np.uint64)
        blocks = mix(np.add.reduceat(mix(_runs(stretches)[inside] + before * MULTIPLIER), first)).view(np.int64)
        anchors, sizes = stretches[least[first]].view(np.int64), np.diff(first, append=len(least))
        owner = text_of[inside[first]]
        places = inside[first] - begins[owner]
    counts = np.bincount(owner, minlength=len(texts))
    ints = [pa.array(column, pa.int32()) for column in (places, sizes)]
    columns = [_lists(column, counts) for column in (pa.array(anchors), pa.array(blocks), *ints)]
    columns.append(_lists(pa.array(starts, pa.int32()), lines))
    return pa.StructArray.from_arrays(columns, ["anchors", "blocks", "places", "sizes", "starts"])


def _blocks(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_blocks_of(texts[part].to_pylist()) for part in _together(texts)])


def _runs_in(texts: pa.Array, blocks: pa.Array) -> pa.Array:
    """The hashes of all runs in the given blocks of each text."""
    found = []
    for part in _together(texts):
        split = [text.encode().lower().split() for text in texts[part].to_pylist()]
        counts = pc.list_value_length(blocks[part]).to_numpy(zero_copy_only=False)
        places, sizes = (
            pc.struct_field(blocks[part].flatten(), name).to_numpy(zero_copy_only=False).astype(np.int64)
            for name in ("place", "size")
        )
        begins = np.cumsum([0, *map(len, split)])[:-1]
        runs = _runs(_stretches(list(itertools.chain.from_iterable(split)))).view(np.int64)
        wanted = runs[_ranges(places + np.repeat(begins, counts), sizes)]
        found.append(_lists(_lists(pa.array(wanted), sizes), counts))
    return pa.concat_arrays(found)


def _on_lines(start: pa.Array, end: pa.Array, shift: pa.Array, starts: pa.Array, others: pa.Array) -> pa.Array:
    """The part of a run on each line, and the line on which its copy has the first of these words."""
    rows = np.arange(len(start)) << 32  # keeps the words of each row apart, so that all rows are searched at once

    def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        return lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(rows, counts), np.cumsum(counts) - counts

    (own, own_at), (other, other_at) = flat(starts), flat(others)
    start, end, shift = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in (start, end, shift))
    low = np.searchsorted(own, start + rows, "right") - 1
    counts = np.searchsorted(own, end + rows, "left") - low
    lines, row = _ranges(low, counts), np.repeat(np.arange(len(rows)), counts)
    full = own[lines] < own[lines + 1]
    lines, row = lines[full], row[full]
    begins, ends = np.maximum(own[lines], (start + rows)[row]), np.minimum(own[lines + 1], (end + rows)[row])
    firsts = np.searchsorted(other, begins + shift[row], "right") - 1 - other_at[row]
    parts = [pa.array(x, pa.int32()) for x in (lines - own_at[row], firsts, begins - own[lines], ends - own[lines])]
    names = ["paragraph", "first_paragraph", "begin", "end"]
    return _lists(pa.StructArray.from_arrays(parts, names), np.bincount(row, minlength=len(rows)))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Every run of ``RUN_WORDS`` or more words that occurs more than once, line by line.

    Returns the columns of ``repeated_paragraphs``, and ``begin`` and ``end``, the words of
    the line that are shared.  ``removed`` is about these words alone.  A-Z and a-z count
    as equal, and line breaks as spaces.  The first occurrence by document and place stays.

    Blocks of runs are compared first.  Only where one anchor has different blocks are
    their runs compared one by one, once for all copies of a block, so the cost grows with
    the text and not with the square of its copies.
    """
    documents = documents.filter("doc_id is not null and text is not null")
    repeated_ids = store(documents.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1"))
    # Only texts that share an id are told apart by a hash: it would fill half of every row that is shuffled.
    version = F.when(F.col("rows").isNotNull(), F.xxhash64("text")).otherwise(0).alias("version")
    keyed = documents.join(broadcast_if_small(repeated_ids, MAX_BROADCAST_IDS), "doc_id", "left").select(
        F.struct("doc_id", version).alias("key"), "text"
    )
    schema = "anchors array<long>, blocks array<long>, places array<int>, sizes array<int>, starts array<int>"
    marked = store(keyed.select("key", F.arrow_udf(_blocks, schema).asNondeterministic()("text").alias("m")).select("key", "m.*"))

    at, same = F.struct("key", "place"), Window.partitionBy("anchor")
    blocks = marked.select("key", F.inline(F.arrays_zip("anchors", "blocks", "places", "sizes")))
    shared = store(
        blocks.toDF("key", "anchor", "block", "place", "size")
        .select("*", F.min(at).over(same).alias("first"), F.max(at).over(same).alias("last"))
        .withColumn("mixed", F.min("block").over(same) != F.max("block").over(same))
        .filter("first != last")
        .select("key", "block", "place", "size", "mixed")
    )
    kinds = store(
        shared.groupBy("block", "size", "mixed").agg(F.min(at).alias("first"), (F.min(at) != F.max(at)).alias("copied"))
    )
    whole = kinds.filter("not mixed").select(
        "block", F.lit(0).alias("skip"), "size", F.col("first.key").alias("first_key"), F.col("first.place").alias("first_place")
    )
    wanted = store(
        kinds.filter("mixed")
        .groupBy("first.key")
        .agg(F.collect_list(F.struct("first.place", "size", "block", "copied")).alias("wanted"))
    )
    texts = keyed.join(broadcast_if_small(wanted.select("key"), MAX_BROADCAST_IDS), "key", "left_semi")
    runs_in = F.arrow_udf(_runs_in, "array<array<long>>").asNondeterministic()
    runs = (
        texts.join(wanted, "key")
        .select("key", F.inline(F.arrays_zip("wanted", runs_in("text", "wanted").alias("runs"))))
        .select("key", "wanted.*", F.posexplode("runs").alias("skip", "run"))
        .select("block", "copied", "skip", "run", "key", (F.col("place") + F.col("skip")).alias("place"))
    )
    same = Window.partitionBy("run")
    firsts = (
        runs.select("*", F.min(at).over(same).alias("first"), F.max(at).over(same).alias("last"))
        .filter("copied or first != last")
        .select("block", "skip", F.col("first.key").alias("first_key"), (F.col("first.place") - F.col("skip")).alias("ahead"))
    )
    by_first = Window.partitionBy("block", "first_key", "ahead").orderBy("skip")
    parts = (
        firsts.withColumn("stretch", F.col("skip") - F.dense_rank().over(by_first))
        .groupBy("block", "first_key", "ahead", "stretch")
        .agg(F.min("skip").alias("skip"), (F.max("skip") - F.min("skip") + 1).alias("size"))
        .select("block", "skip", "size", "first_key", (F.col("ahead") + F.col("skip")).alias("first_place"))
    )
    copies = (
        shared.select("key", "block", "place")
        .join(store(whole.union(parts)), "block")
        .withColumn("place", F.col("place") + F.col("skip"))
        .select("key", "first_key", (F.col("first_place") - F.col("place")).alias("shift"), "place", "size")
        .repartition("key")
        .distinct()
    )
    # Parts that follow each other without a gap lie as far ahead of the runs counted before them.
    before = F.sum("size").over(Window.partitionBy("key", "first_key", "shift").orderBy("place")) - F.col("size")
    joined = (
        copies.withColumn("stretch", F.col("place") - before)
        .groupBy("key", "first_key", "shift", "stretch")
        .agg(F.min("place").alias("start"), (F.max(F.col("place") + F.col("size")) + RUN_WORDS - 1).cast("int").alias("end"))
    )
    starts = marked.select("key", "starts").dropDuplicates(["key"])
    on_lines = F.arrow_udf(_on_lines, "array<struct<paragraph:int,first_paragraph:int,begin:int,end:int>>")
    return (
        joined.join(starts, "key")
        .join(starts.toDF("first_key", "others"), "first_key")
        .withColumn("lines", on_lines.asNondeterministic()("start", "end", "shift", "starts", "others"))
        .select("key", "first_key", "shift", F.inline("lines"))
        .select(
            "key.doc_id",
            "paragraph",
            F.col("first_key.doc_id").alias("first_doc_id"),
            "first_paragraph",
            F.expr("key != first_key or shift != 0").alias("removed"),
            "begin",
            "end",
        )
    )


def all_repeats(documents: DataFrame) -> DataFrame:
    """Near copies of whole paragraphs, and equal runs in lines that don't go as a whole.

    ``begin`` and ``end`` are null where all of the line is meant.
    """
    near = store(repeated_paragraphs(documents))
    whole = near.groupBy("doc_id", "paragraph").agg(F.max("removed").alias("gone"))
    runs = repeated_runs(documents).join(whole, ["doc_id", "paragraph"], "left").filter("gone is null or (removed and not gone)")
    return near.unionByName(runs.drop("gone"), allowMissingColumns=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated passages of all documents."""
    return all_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
