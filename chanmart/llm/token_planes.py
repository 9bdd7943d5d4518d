"""Token ids of documents in compact binary files, and the way back.

A file holds a stream of token ids in blocks of BLOCK ids. Each block is transposed into its
byte planes (all lowest bytes, then all second bytes, and so on); like bytes stand together
that way, and zstandard compresses every plane on its own. After the blocks come the
documents' ids and lengths, the chunk index (place of every block and compressed size of each of
its planes) and a fixed-size tail that says where the index starts.

Layout, all numbers little-endian: ``b"TPL1"``; compressed planes; zstd of int64 document ids;
zstd of int64 lengths; zstd of the index, int64 (offset, ids, four sizes) per block; tail of
int64 (offset and size of the three parts, number of ids) and ``b"TPL1"``.
"""

from __future__ import annotations

import re
import sys
import types
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanmart.llm.storage import saved
from chanmart.llm.words import text_slices

MAGIC = b"TPL1"
BLOCK = 1 << 16
TAIL = 7 * 8 + len(MAGIC)
END_ID = 2
#: Pieces whose ids are remembered at a time.
REMEMBERED = 900_000


class Encoder:
    """Token ids of texts from a tokenizer file, as the library gives them for whole texts.

    Byte-level tokenizers never join a word to the white space that follows it, so texts are cut
    there and each different piece is encoded once; others encode whole texts, and so are
    texts that hold a special token like an end mark, as it also cuts the white space around it.
    """

    def __init__(self, path: str):
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        split = rules.get("pre_tokenizer") or {}
        self.by_piece = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not rules.get("normalizer")
        self.special = [token["content"] for token in rules.get("added_tokens", [])]
        # The tokenizer does not count the four ASCII separator characters as white space. It ends a
        # word before any mark but an apostrophe, so "word," and "word." share a piece.
        space, other = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
        word = r" ?[A-Za-zÀ-ÖØ-öø-ƺ]+(?![^\s!-&(-/:-@\[-`{-~])"
        self.pieces = re.compile(f"{word}| ?{other}+|{space}+(?!{other})|{space}+").findall
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if not self.by_piece:
            return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        whole = {i for i, text in enumerate(texts) if any(token in text for token in self.special)}
        cut = [[] if i in whole else self.pieces(text) for i, text in enumerate(texts)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        for piece, x in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = np.array(x.ids, "<u4").tobytes()
        found = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for i in whole:
            found[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4").tobytes()
        return found


def encoder(path: str) -> Encoder:
    """The encoder of this Python process for ``path``, so that later tasks find known pieces."""
    held = sys.modules.setdefault("chanmart_encoders", types.ModuleType("chanmart_encoders")).__dict__
    if path not in held:
        held[path] = Encoder(path)
    return held[path]


def file_system(uri: str):
    """The pyarrow file system of a path or URI, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


class PlaneWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, out):
        import zstandard

        self.out, self.compress = out, zstandard.ZstdCompressor(level=3).compress
        self.waiting, self.size = [], 0
        self.index, self.doc_ids, self.lengths = [], [], []
        self.at = self.put(MAGIC)

    def put(self, data: bytes) -> int:
        self.out.write(data)
        return len(data)

    def block(self, ids: bytes) -> None:
        planes = [self.compress(p.tobytes()) for p in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]
        self.index.append((self.at, len(ids) // 4, *map(len, planes)))
        self.at += self.put(b"".join(planes))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(np.iinfo(np.int64).min if doc_id is None else doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BLOCK * 4:
            data = b"".join(self.waiting)
            whole = len(data) - len(data) % (BLOCK * 4)
            for start in range(0, whole, BLOCK * 4):
                self.block(data[start : start + BLOCK * 4])
            self.waiting, self.size = [data[whole:]], len(data) - whole

    def close(self) -> int:
        """Write what is left and the index; returns the number of ids in the file."""
        if self.size:
            self.block(b"".join(self.waiting))
        tail = []
        for part in (self.doc_ids, self.lengths, self.index):
            data = self.compress(np.array(part, "<i8").tobytes())
            tail += [self.at, len(data)]
            self.at += self.put(data)
        total = sum(self.lengths)
        self.put(np.array([*tail, total], "<i8").tobytes() + MAGIC)
        return total


def read_planes(source):
    """(document id, ids as little-endian bytes) of every document of a file, in order."""
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    size = source.size()

    def part(offset: int, length: int) -> bytes:
        source.seek(offset)
        return source.read(length)

    tail = part(size - TAIL, TAIL)
    if tail[-len(MAGIC) :] != MAGIC:
        raise ValueError("not a complete token file")
    places = np.frombuffer(tail[: -len(MAGIC)], "<i8")
    doc_ids, lengths, index = (np.frombuffer(decompress(part(int(places[k]), int(places[k + 1]))), "<i8") for k in (0, 2, 4))
    blocks = iter(index.reshape(-1, 6).tolist())
    held, at = b"", 0
    for doc_id, length in zip(doc_ids.tolist(), lengths.tolist()):
        parts, missing = [], length * 4
        while missing:
            if at == len(held):
                offset, ids, *sizes = next(blocks)
                data, planes, start = part(offset, sum(sizes)), np.empty((ids, 4), np.uint8), 0
                for k, own in enumerate(sizes):
                    planes[:, k] = np.frombuffer(decompress(data[start : start + own]), np.uint8)
                    start += own
                held, at = planes.tobytes(), 0
            parts.append(held[at : at + missing])
            at += len(parts[-1])
            missing -= len(parts[-1])
        yield (None if doc_id == np.iinfo(np.int64).min else doc_id), b"".join(parts)


def _write(folder, tokenizer, end_id):
    def write(batches):
        encode, writer, sink = encoder(tokenizer).ids, None, None
        system, root = file_system(folder)
        part = TaskContext.get().partitionId()
        # A repeated attempt writes a file of its own; only the files that the manifest names count.
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.planes"
        end = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches):
            if writer is None:
                sink = system.open_output_stream(f"{root}/{name}")
                writer = PlaneWriter(sink)
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                writer.add(doc_id, ids + end)
        if writer:
            total = writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "ids": pa.array([total], pa.int64())})

    return write


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files under ``folder``, a new folder that all executors reach.

    Documents stand in ascending order of ``doc_id`` (null first, repeated ids by text); each
    ends with ``end_id``, and null texts count as empty. Returns the manifest, one row per
    file: ``part`` (files' order), ``path``, ``ids`` and ``start`` (ids in all files before it).
    """
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = saved(ordered.mapInArrow(_write(folder, tokenizer, end_id), "part int, path string, ids long"), "token-files")
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))  # one small row per file


def _read(batches):
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            system, name = file_system(path)
            with system.open_input_file(name) as source:
                rows = []
                for doc_id, ids in read_planes(source):
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(manifest: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers) of each document."""
    files = manifest.count()
    return manifest.select("part", "path", "start").repartition(max(1, files), "part").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
