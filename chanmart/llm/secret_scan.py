"""Secrets in documents: known forms, and strings that compression cannot explain.

Besides passwords in assignments, access keys and long hexadecimal numbers, any longer string
that stands near a word like "secret" is a candidate, unless it is written like a plain word: without
digits, and with capitals at one place at most. Its novelty is the number
of bytes by which it makes the surrounding text longer once compressed, with a dictionary of
common identifiers at hand. Words, paths, version names and repeated strings cost little; random
keys cost nearly their whole information and are reported.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.words import text_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
UNLIKE_WORDS = re.compile(r"[0-9]|[a-z][A-Z].*[a-z][A-Z]")
SENSITIVE = re.compile(r"passw|secret|token|key|auth|credential|private|bearer|signature", re.ASCII | re.IGNORECASE)
#: Characters on each side of a candidate in which a sensitive word must stand, and that it is compressed with.
REACH = 40
AROUND = 300
#: Short random keys add a byte for each character but up to LOST; in long ones the coder finds that
#: only 64 characters occur, and they add at least a share of NOVELTY. Names made of words add less.
LOST = 5
NOVELTY = 0.75
#: Common parts of identifiers, paths and settings.
IDENTIFIERS = (
    "access account address admin api application args array auth author base64 begin bearer body boolean buffer bytes cache callback certificate "
    "class client cloud com config connection const content context cookie count credentials data database date debug default delete description "
    "development directory document domain driver email enabled encoding endpoint environment error event example export false file filter format "
    "function github google handler header hostname html http https identifier image import index input instance integer interface json key label "
    "language length library license list local localhost location login master message method model module name network null number object option "
    "order output package page parameter parser password path permission platform policy port prefix private process production profile project "
    "property protocol provider proxy public query random read record region release remote request resource response result return role root "
    "schema scope script search secret security select sequence server service session settings sha256 signature source staging state static "
    "status storage string system table target template test text timeout timestamp title token transaction true type update upload url user "
    "username utf-8 uuid value variable version view warning window world write www 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)


class Novelty:
    """Bytes that a string adds to its surroundings when compressed with them."""

    def __init__(self):
        import zstandard

        words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=6, dict_data=words, write_content_size=False).compress

    def __call__(self, text: str, start: int, end: int) -> int:
        around = (text[max(0, start - AROUND) : start] + text[end : end + AROUND]).encode()
        return len(self.compress(around + text[start:end].encode())) - len(self.compress(around))


def is_random(length: int, added: float) -> bool:
    """Whether a string of ``length`` characters that adds ``added`` bytes is as new as a random key."""
    return added >= min(length - LOST, NOVELTY * length + LOST)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms; kinds are numbered as in KINDS."""
    lower = text.lower()
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found)


def novel_strings(text: str, known: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """Incompressible strings near a sensitive word that no known form, in order of their starts, overlaps."""
    found, following, reached = [], 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while following < len(known) and known[following][0] < end:
            reached = max(reached, known[following][2])
            following += 1
        if reached > start or not UNLIKE_WORDS.search(m[0]):
            continue
        near = SENSITIVE.search(text, max(0, start - REACH), start)
        # Plain numbers are keys only behind a word that says so.
        near = near or not m[0].isdigit() and SENSITIVE.search(text, end, end + REACH)
        if near and is_random(end - start, novelty(text, start, end)):
            found.append((start, 3, end))
    return found


def _scan(batches):
    novelty = Novelty()
    for batch in text_slices(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            known = known_secrets(text or "")
            spans, every = (",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(x)) for x in (known, known + novel_strings(text or "", known, novelty)))
            rows.append((*(sum(kind == k for _, kind, _ in known) for k in range(3)), hashlib.sha256(spans.encode()).hexdigest(), every))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every document (``doc_id``, ``text``); one row per input row.

    ``n_assign``, ``n_access`` and ``n_hex`` count the known forms, ``base_sha256`` is the SHA-256 of
    their spans, and ``spans`` lists all spans with the novel ones as ``kind:start:end``, by start,
    in characters with the end left out. Null and empty texts have none.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
