"""Records of CSV and JSON files of any size, read in several parts at once.

Spark's text source cuts a file into splits at a separator: line ends in CSV, closing braces in
JSON. Where a record ends depends on all that precedes it (an open quote, open brackets), so
files are read in two steps. First every split reports what it does to that state, whichever
state it begins in; running through these reports in file order gives each split its true
beginning. Then every split puts its own records together, and only the pieces of records that
cross splits are shuffled to be joined up. How a file is divided changes nothing.

The driver receives a few numbers per split, never contents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Brackets and quotes of JSON text from which complete strings have been removed.
_STRING = re.compile(r'"(?:[^"\\]|\\.)*"', re.DOTALL)
_STRING_END = re.compile(r'(?:[^"\\]|\\.)*"', re.DOTALL)


@dataclass(frozen=True)
class CsvText:
    """Records end at line ends outside quotes; a doubled quote closes and opens again."""

    separator: str = "\n"
    level: int = 0

    def after(self, piece: str, quoted: bool) -> tuple[bool, int]:
        """Whether text is quoted after a piece, and by how much the piece and its separator deepen the nesting."""
        return quoted ^ bool(piece.count('"') & 1), 0


@dataclass(frozen=True)
class JsonText:
    """Records are the objects in a file's array, which end with a closing brace at the array's level."""

    separator: str = "}"
    level: int = 1

    def after(self, piece: str, quoted: bool) -> tuple[bool, int]:
        if quoted:
            end = _STRING_END.match(piece)
            if not end:
                return True, 0
            piece = piece[end.end() :]
        bare = _STRING.sub("", piece)
        if '"' in bare:
            bare, quoted = bare[: bare.index('"')], True
        else:
            quoted = False
        depth = bare.count("{") + bare.count("[") - bare.count("}") - bare.count("]")
        return quoted, depth - (not quoted)


def _pieces(batches):
    """(file, split, piece) from rows in order."""
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("file", "split", "value")))


def _split_effects(form):
    """For each split, the state after it if it begins outside quotes, and if it begins inside."""

    def effects(batches):
        import pyarrow as pa

        def row():
            (out_quoted, out_depth), (in_quoted, in_depth) = states
            return {"file": [at[0]], "split": [at[1]], "out_quoted": [out_quoted], "out_depth": [out_depth], "in_quoted": [in_quoted], "in_depth": [in_depth]}

        at, states = None, []
        for file, split, piece in _pieces(batches):
            if (file, split) != at:
                if at:
                    yield pa.RecordBatch.from_pydict(row())
                at, states = (file, split), [(False, 0), (True, 0)]
            after = {quoted: form.after(piece, quoted) for quoted in {state[0] for state in states}}
            states = [(after[quoted][0], depth + after[quoted][1]) for quoted, depth in states]
        if at:
            yield pa.RecordBatch.from_pydict(row())

    return effects


def _records(form, begins):
    """Complete records, and the ends and beginnings of those that cross splits."""

    def records(batches):
        import pyarrow as pa

        names, found = ("file", "split", "place", "begins", "complete", "record"), []
        at, begun, place = None, [], 0
        for file, split, piece in _pieces(batches):
            if (file, split) != at:
                if begun:
                    found.append((*at, place, fresh, False, form.separator.join(begun) + form.separator))
                at, begun, place = (file, split), [], 0
                quoted, depth, fresh = begins.value[at]
            begun.append(piece)
            quoted, change = form.after(piece, quoted)
            depth += change
            if not quoted and depth == form.level:
                found.append((*at, place, fresh, fresh, form.separator.join(begun) + form.separator))
                begun, fresh, place = [], True, place + 1
                if len(found) >= 2000:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found)))))
                    found = []
        if begun:
            found.append((*at, place, fresh, False, form.separator.join(begun) + form.separator))
        if found:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found)))))

    return records


def read_records(spark: SparkSession, path: str, form: CsvText | JsonText) -> DataFrame:
    """The records of the files at ``path`` as text: ``file``, ``split`` (first byte), ``place`` within it, ``record``.

    Every record ends with its separator. What follows a file's last record comes as one more
    record, with a separator that the file may lack.
    """
    pieces = spark.read.option("lineSep", form.separator).text(path)
    pieces = pieces.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    effects = pieces.mapInArrow(_split_effects(form), "file string, split long, out_quoted boolean, out_depth long, in_quoted boolean, in_depth long")
    begins, before = {}, None
    for row in sorted(effects.collect()):
        if row.file != before:
            before, quoted, depth = row.file, False, 0
            begins[row.file, row.split] = (False, 0, True)
        else:
            begins[row.file, row.split] = (quoted, depth, not quoted and depth == form.level)
        quoted, depth = (row.in_quoted, depth + row.in_depth) if quoted else (row.out_quoted, depth + row.out_depth)
    schema = "file string, split long, place long, begins boolean, complete boolean, record string"
    found = pieces.mapInArrow(_records(form, spark.sparkContext.broadcast(begins)), schema)
    in_file = Window.partitionBy("file").orderBy("split", "place")
    parts = found.where("not complete").withColumn("number", F.sum(F.col("begins").cast("long")).over(in_file))
    part = F.struct("split", "place", "record")
    joined = parts.groupBy("file", "number").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    joined = joined.select("file", F.col("parts")[0]["split"].alias("split"), F.col("parts")[0]["place"].alias("place"), F.array_join("parts.record", "").alias("record"))
    return found.where("complete").select("file", "split", "place", "record").unionByName(joined)
