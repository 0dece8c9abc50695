"""SentencePiece ids of whole texts, with the bytes of the source that each piece covers."""

from __future__ import annotations

import functools
import hashlib
import os

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from portolan.llm.texts import add_per_text, per_text

MODEL = "piece_bpe_32k.model"


@functools.cache
def load(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


@functools.cache
def _lengths(model: str) -> np.ndarray:
    """How many characters of normalised text each piece takes up.

    The first byte piece of a character that is spelled in bytes takes up all of it.
    """
    processor = load(model)
    return np.array([
        int(not 0x80 <= int(piece[3:5], 16) < 0xC0) if processor.is_byte(i) else len(piece)
        for i, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))
    ])


def encode_with_spans(text: str, model: str) -> tuple[list[int], np.ndarray]:
    """Piece ids, and the n + 1 source byte offsets between which the n pieces lie.

    The model's character map normalises the text by longest prefix and says where
    each normalised character comes from; piece borders are carried back through it.
    """
    ids = load(model).encode(text)
    _, sources = load(model).normalize(text, with_offsets=True)
    borders = np.concatenate([[0], np.cumsum(_lengths(model)[ids])]) if ids else np.zeros(1, dtype=int)
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    widths = 1 + (code_points > 0x7F) + (code_points > 0x7FF) + (code_points > 0xFFFF)
    starts = np.concatenate([[0], np.cumsum(widths)])
    return ids, starts[np.asarray(sources)[np.minimum(borders, len(sources) - 1)]]


def encode_texts(documents: DataFrame, model: str, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add a struct ``into`` with ``ids`` and ``borders``; null texts count as empty.

    Piece ``i`` covers the bytes from ``borders[i]`` up to ``borders[i + 1]``.  An earlier
    column named ``into`` is replaced.
    """
    return add_per_text(
        documents, lambda value: encode_with_spans(value, model), "ids array<int>, borders array<long>", text, into
    )


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document: the number of pieces, and digests of the ids, of the text they decode to and of their borders.

    Ids are digested and decoded where they are made, so that only digests travel.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def digests(text: str) -> tuple:
        ids, borders = encode_with_spans(text, model)
        parts = ",".join(map(str, ids)), load(model).decode(ids), ",".join(map(str, borders.tolist()))
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string, borders_sha256 string"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return documents.select("doc_id", per_text(digests, schema)("text").alias("d")).select("doc_id", "d.*")
