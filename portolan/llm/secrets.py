"""Credentials in texts: known forms by pattern, unknown ones by how badly they tokenise."""

from __future__ import annotations

import base64
import functools
import os
import re

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.texts import per_text

RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary of ``RANKS`` splits text before it merges bytes."""

PATTERNS = {
    # kind: (pattern, group that must be long enough, its least length)
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
_KNOWN = {kind: (re.compile(pattern, re.ASCII), group, least) for kind, (pattern, group, least) in PATTERNS.items()}

RANDOM = "random"
CHARS_PER_TOKEN = 2.0
"""Words and names reach three characters a token and more; random letters and digits stay below two."""

LEAST_RUN = 20
"""Shorter runs are too often names and codes to be told apart by their tokens."""
LEAST_REST = 16
"""The same beside a known form, where a key is likelier."""
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}")
_HARMLESS = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[0-9_=+/-]+"  # numbers, dates, rules
)
_NAMES = re.compile(r"[A-Za-z]+([_/-][A-Za-z]*)*[0-9]{0,4}")
LEAST_WORD = 8
"""Shorter parts of a name cost many tokens a character even if they are words."""
FEW_LETTERS = 5
"""Runs of so few different characters are rules, fillers or sequences of bases."""
CHUNK = 256


@functools.cache
def vocabulary(ranks: str) -> tiktoken.Encoding:
    """The library's encoder for a file of ranks."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def _costly(run: str, ranks: str) -> bool:
    encoding = vocabulary(ranks)
    tokens = sum(len(encoding.encode_ordinary(run[i : i + CHUNK])) for i in range(0, len(run), CHUNK))
    return len(run) < CHARS_PER_TOKEN * tokens


def looks_random(run: str, ranks: str) -> bool:
    """Whether a run of letters and digits, or a part of it, costs too many tokens to be language or a name.

    Parts between separators are measured on their own too, so that a path can't hide a
    key.  Names made of short words are judged by their parts alone.  Digests and common
    identifiers are no secrets and never count.  Long runs are measured chunk by chunk.
    """
    if _HARMLESS.fullmatch(run):
        return False
    parts = re.split(r"[/_=-]", run)
    for part in {*parts, *re.split(r"[/=]", run)} - {run}:
        if len(part) >= LEAST_RUN and looks_random(part, ranks):
            return True
    if len(set(run.lower())) <= FEW_LETTERS:
        return False
    if len(parts) > 1 and _NAMES.fullmatch(run) and not any(len(p) >= LEAST_WORD and _costly(p, ranks) for p in parts):
        return False
    return _costly(run, ranks)


def find_secrets(text: str, ranks: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then by kind as listed.

    A run that holds spans of known forms is measured in what is left of it around them.
    """
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, least) in _KNOWN.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    taken = sorted((start, end) for _, start, end in spans)
    at = 0
    for match in _CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        rests, start, touching = [], match.start(), at
        while touching < len(taken) and taken[touching][0] < match.end():
            rests.append((start, taken[touching][0]))
            start, touching = max(start, taken[touching][1]), touching + 1
        rests.append((start, match.end()))
        for start, end in rests:
            if end - start >= LEAST_REST and looks_random(text[start:end], ranks):
                spans.append((RANDOM, start, end))
    return sorted(spans, key=lambda span: (span[1], [*PATTERNS, RANDOM].index(span[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each stretch of overlapping spans replaced by ``[secret]``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(documents: DataFrame, ranks: str, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add a struct ``into`` with ``spans`` and the ``redacted`` text; null texts count as empty."""

    def scan(value: str) -> tuple:
        spans = find_secrets(value, ranks)
        return [{"kind": k, "start": s, "end": e} for k, s, e in spans], redact(value, spans)

    schema = "spans array<struct<kind:string,start:long,end:long>>, redacted string"
    return documents.withColumn(into, per_text(scan, schema)(documents[text]))


def secret_spans(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Per document: counts of each known form, a digest of their spans, and all spans."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets.spans")

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.filter(spans, lambda s: s["kind"] == kind)

    known = F.filter(spans, lambda s: s["kind"] != RANDOM)
    return scan_secrets(documents, ranks).select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
