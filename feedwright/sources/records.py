"""Records of delimited text files, whose quoted fields may hold line breaks.

A field that starts with ``"`` is quoted: it runs to the next lone ``"``, and
``""`` inside stands for ``"``.  Separators and line breaks inside are data.  Any
other ``"`` is literal.  Outside quotes a line break ends the record.

``split_records`` does this for whole files held in a column.  ``read_records``
does it for a file too large for one task.  Whether a line break ends a record
depends on all quotes before it, so each part of the file first reports how it
ends if it starts outside quotes and if it starts inside.  Chained in order,
these reports say how every part does start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.session import materialise

# A quoted text, and what a field may hold, for a separator S and other characters E that end it.
QUOTED = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?:{QUOTED}[^SE]*+|(?!")[^SE]*+)'
LINE_BREAK = r"(?:\r\n|[\r\n])"

HEAD_BYTES = 1 << 20


def _fields(separator: str, ends: str = "") -> str:
    field = FIELD.replace("S", separator).replace("E", ends)
    return rf"{field}(?:{separator}{field})*+"


def is_blank(record: Column) -> Column:
    """Whether a record is empty or holds spaces only; such lines are no records."""
    return F.trim(record) == ""


def ends_outside_quotes(content: Column, separator: str = "\t") -> Column:
    """Whether the text of a whole file ends outside quotes, as a readable one does."""
    record = rf"{_fields(separator, '\r\n')}(?:{LINE_BREAK}|\z)"
    return content.rlike(rf"\A(?:{record})*+\z")


def split_records(content: Column, separator: str = "\t") -> Column:
    """The records of a readable file's text in order, without blank lines, byte-order mark and line ends."""
    record = rf"({_fields(separator, '\r\n')})(?:{LINE_BREAK}|\z)"
    records = F.regexp_extract_all(F.regexp_replace(content, "\\A\ufeff", ""), F.lit(record), 1)
    return F.filter(records, lambda r: ~is_blank(r))


# ---------------------------------------------------------------- one large file


class Start(NamedTuple):
    """How a part of a file starts: inside quotes or not, and the part where that record began."""

    quoted: bool
    owner: int


class LineReader:
    """Follows quotes from line to line."""

    def __init__(self, separator: str):
        self.quoted_text = re.compile(QUOTED[1:-1])
        self.fields = re.compile(_fields(separator))

    def ends_quoted(self, line: str, quoted: bool) -> bool:
        """Whether a line ends inside quotes, given whether it starts inside."""
        if '"' not in line:
            return quoted
        if quoted:
            end = self.quoted_text.match(line).end()
            if end == len(line):
                return True
            # What follows the closing quote belongs to the same field and is literal.
            line = "x" + line[end + 1 :]
        return self.fields.fullmatch(line) is None


def _part_reports(separator: str):
    """For every part: where it ends if it starts outside quotes or inside, and whether a record begins in it."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, part, quoted, begins = LineReader(separator), None, [False, True], [False, False]
        for batch in batches:
            for line in batch["value"].to_pylist():
                begins = [b or not q for b, q in zip(begins, quoted)]
                quoted = [reader.ends_quoted(line, q) for q in quoted]
            part = batch["part"][0].as_py() if batch.num_rows else part
        if part is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "quoted": quoted, "begins": begins}])

    return report


def _starts(reports: list) -> tuple[dict[int, Start], bool]:
    """How every part starts, and whether the file ends inside quotes."""
    starts, quoted, owner = {}, False, -1
    for part, ends, begins in sorted(reports):
        starts[part] = Start(quoted, owner)
        owner = part if begins[quoted] else owner
        quoted = ends[quoted]
    return starts, quoted


def _assemble(separator: str, line_end: str, starts: dict[int, Start], crossing: bool):
    """Records that lie in one part, or the pieces of those that cross into another."""

    def rows(part: int, place: int, lines: list[str], begun: bool, ended: bool):
        if lines and (begun and ended) != crossing:
            owner = part if begun else starts[part].owner
            yield owner, (part << 33) + place, line_end.join(lines)

    def records(batches: Iterator[pa.RecordBatch]):
        reader, part, place, first, lines = LineReader(separator), None, 0, 0, []
        quoted = begun = None
        for batch in batches:
            for line in batch["value"].to_pylist():
                if part is None:
                    part = batch["part"][0].as_py()
                    quoted, begun = starts[part].quoted, not starts[part].quoted
                if not quoted and lines:
                    yield from rows(part, first, lines, begun, True)
                    lines, begun = [], True
                first = place if not lines else first
                lines.append(line)
                quoted = reader.ends_quoted(line, quoted)
                place += 1
        yield from rows(part, first, lines, begun, not quoted)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in records(batches):
            held.append(row)
            size += len(row[2])
            if size > 1 << 22:
                yield _batch(held)
                held, size = [], 0
        if held:
            yield _batch(held)

    return assemble


def _batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    owners, places, texts = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(owners, pa.int64()), pa.array(places, pa.int64()), pa.array(texts, pa.string())], ["owner", "_ord", "record"]
    )


def file_head(spark: SparkSession, path: str, n_bytes: int = HEAD_BYTES) -> str:
    """The first characters of a file, or of the first file of a folder, decompressed if need be."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    first = hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(spark.read.text(path).inputFiles()[0]))
    stream = first.getFileSystem(conf).open(first)
    try:
        codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(first)
        return bytes((codec.createInputStream(stream) if codec else stream).readNBytes(n_bytes)).decode("utf-8", "replace")
    finally:
        stream.close()


def read_records(spark: SparkSession, path: str, separator: str = "\t") -> tuple[str | None, DataFrame]:
    """The header record of a text file, and the others as ``_ord, record``.

    The file is read in parallel, whatever its quoted fields hold.  ``_ord`` grows
    in file order.  Blank lines are left out.  Records end at line feeds, with or
    without a carriage return before; at carriage returns alone if the header
    does.  The header is None for a file without records.  A file that ends
    inside quotes cannot be read and is an error.

    The file's lines are first copied to the shared checkpoint folder: how Spark
    cuts a file may change while executors come and go, but the reports on its
    parts must fit the parts that are read afterwards.
    """
    head = file_head(spark, path).removeprefix("\ufeff")
    record = re.compile(rf"({_fields(separator, '\r\n')})({LINE_BREAK}|\Z)")
    at = n_blank = 0
    while (found := record.match(head, at)) and not found[1].strip(" ") and found[2]:
        at, n_blank = found.end(), n_blank + 1
    line_end = "\r" if found and found[2] == "\r" else "\n"
    lines = materialise(spark.read.option("lineSep", line_end).text(path)).select(F.spark_partition_id().alias("part"), "value")
    reports = lines.mapInArrow(_part_reports(separator), "part long, quoted array<boolean>, begins array<boolean>").collect()
    starts, unfinished = _starts(reports)
    if unfinished:
        raise ValueError(f"the file ends inside quotes: {path}")
    schema = "owner long, _ord long, record string"
    records = lines.mapInArrow(_assemble(separator, line_end, starts, crossing=False), schema).select("_ord", "record")
    if any(start.quoted for start in starts.values()):
        piece = F.sort_array(F.collect_list(F.struct("_ord", "record")))["record"]
        crossing = lines.mapInArrow(_assemble(separator, line_end, starts, crossing=True), schema)
        records = records.union(crossing.groupBy("owner").agg(F.min("_ord"), F.array_join(piece, line_end)).drop("owner"))
    if line_end == "\n":
        records = records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    header = found[1] if found and found[1].strip(" ") else None
    place = (min(starts, default=0) << 33) + n_blank
    return header, records.where((F.col("_ord") != place) & ~is_blank(F.col("record")))
