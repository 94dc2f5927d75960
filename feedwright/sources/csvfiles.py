"""One CSV file for every feed, however large or empty the feed.

Rows are written as finished CSV lines, sorted by range over many tasks, so a
large feed has several writers.  Each feed's header is a line like the others
that sorts before them: it stands once, in the first part, also where no row is
left.  A feed's parts are then joined by the storage, without reading them where
it can do so.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RENAMING_THREADS = 32


def csv_line(cells: Column) -> Column:
    """An array of cells as one CSV line: quotes only where needed, doubled inside; blanks as empty fields.

    A single blank cell becomes ``""``, since readers skip empty lines.
    """
    def field(cell: Column) -> Column:
        text = F.coalesce(cell, F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    line = F.array_join(F.transform(cells, field), ",")
    return F.when((F.size(cells) == 1) & (line == ""), '""').otherwise(line)


def write_csv_files(rows: DataFrame, headers: DataFrame, path: str, group: str) -> None:
    """Write ``path/<group>=<value>/``, holding one UTF-8 CSV file, for every row of headers.

    rows:     group, ``place`` (anything that sorts, within the group) and ``cells`` (array of text)
    headers:  group and ``cells``, one row for each file to write
    """
    place = rows.schema["place"].dataType
    lines = headers.select(group, F.lit(None).cast(place).alias("place"), csv_line(F.col("cells")).alias("line")).unionByName(
        rows.select(group, "place", csv_line(F.col("cells")).alias("line"))
    )
    # Nulls sort first, so the header leads its feed's rows.
    ordered = lines.repartitionByRange(group, "place").sortWithinPartitions(group, "place")
    ordered.drop("place").write.partitionBy(group).text(path)
    join_parts(rows.sparkSession, path)


def join_parts(spark: SparkSession, path: str) -> None:
    """Make one ``.csv`` file of the text parts in each folder below path, in order of their names.

    Storage that can join files does so without moving data; on a local disk
    they are copied.  Other storage keeps the parts of a large feed, which give
    the valid file when read one after the other.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = defaultdict(list)
    for file in spark.read.text(path).inputFiles():
        folders[file.rsplit("/", 1)[0]].append(file)

    def join(files: list[str]) -> None:
        parts = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in sorted(files)]
        first, rest = parts[0], parts[1:]
        storage = first.getFileSystem(conf)
        if rest and storage.getUri().getScheme() == "file":
            first = first.suffix(".joined")
            target = storage.create(first)
            for part in parts:
                source = storage.open(part)
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, target, conf, False)
                source.close()
            target.close()
            for part in parts:
                storage.delete(part, False)
        elif rest:
            array = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(rest))
            for i, part in enumerate(rest):
                array[i] = part
            try:
                storage.concat(first, array)
            except Py4JJavaError as error:
                if "UnsupportedOperation" not in str(error.java_exception):
                    raise
                return
        name = parts[0].getName().removesuffix(".txt")
        storage.rename(first, jvm.org.apache.hadoop.fs.Path(first.getParent(), f"{name}.csv"))

    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        list(pool.map(join, folders.values()))
