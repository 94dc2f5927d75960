"""Records of files with line breaks in quotes: in a column, and in one file read by many tasks."""

from __future__ import annotations

import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from feedwright.sources.files import read_feed, read_mapping
from feedwright.sources.records import ends_outside_quotes, read_records, split_records


def plain_records(text: str, separator: str = "\t"):
    """All records, character by character, or None if the text ends inside quotes."""
    records, record, quoted, field_start, i = [], "", False, True, 0
    while i < len(text):
        c = text[i]
        if quoted:
            if text[i : i + 2] == '""':
                record, i = record + '""', i + 2
                continue
            quoted = c != '"'
            record += c
        elif c in "\r\n":
            i += text[i : i + 2] == "\r\n"
            records.append(record)
            record, field_start = "", True
            i += 1
            continue
        else:
            quoted = field_start and c == '"'
            record += c
        field_start = not quoted and c == separator
        i += 1
    return None if quoted else [r for r in [*records, record] if r.strip(" ")]


def made_file(rng, n, line_end):
    """Records made up for the test: plain, quoted, with line breaks and stray quotes."""
    cells = ["", " ", "a", '24" wide', '"q"', '"two\nlines"', '"cut\r\nhere ""so"""', '"tab\there"tail', '"\n\n"', "x" * 30, '""']
    return "".join("\t".join(rng.choice(cells) for _ in range(rng.randint(1, 4))) + line_end for _ in range(n))


def test_split_records(spark):
    rng = random.Random(4)
    texts = [made_file(rng, rng.randint(0, 6), rng.choice(["\n", "\r\n", "\r"])) + rng.choice(["", 'a\t"open', "last"]) for _ in range(300)]
    texts += ["", "\n \n", '"', "a", "\ufeffid\tx\n1\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", ends_outside_quotes(F.col("text")).alias("fine"), split_records(F.col("text")).alias("records")
    ).collect()
    for i, fine, records in rows:
        expected = plain_records(texts[i].removeprefix("\ufeff"))
        assert fine == (expected is not None), texts[i]
        assert not fine or records == expected, texts[i]


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


@pytest.fixture()
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_in_many_parts(spark, scratch_dir, small_parts, line_end):
    rng = random.Random(6)
    long_field = '"' + "several parts long\n" * 60 + '"'
    text = f"\n  {line_end}id\tname{line_end}" + made_file(rng, 150, line_end) + f"1\t{long_field}{line_end}" + made_file(rng, 150, line_end)
    path = _file(scratch_dir, "feed.tsv", text)
    assert spark.read.text(path).rdd.getNumPartitions() > 10
    header, records = read_records(spark, path)
    assert [header, *[r.record for r in records.orderBy("_ord").collect()]] == plain_records(text)


def test_large_feed_equals_reading_it_in_one_task(spark, scratch_dir, small_parts):
    rng = random.Random(7)
    text = "id\tname\tnote\n" + "".join(f'{i}\t"Name {i}\nsecond line"\t{rng.choice(["", "x", "NA"])}\n' for i in range(400))
    path = _file(scratch_dir, "feed.tsv", text)
    feed = read_feed(spark, path)
    assert feed.rdd.getNumPartitions() > 10
    whole = spark.read.csv(path, sep="\t", header=True, multiLine=True, escape='"', emptyValue="").fillna("")
    assert [tuple(r)[:3] for r in feed.orderBy("_ord").collect()] == [tuple(r) for r in whole.collect()]


def test_other_files(spark, scratch_dir):
    feed = read_feed(spark, _file(scratch_dir, "old.tsv", 'id\tnote\r1\t"a\rb"\r2\r'))
    assert [tuple(r)[:2] for r in feed.orderBy("_ord").collect()] == [("1", "a\rb"), ("2", "")]
    with gzip.open(os.path.join(scratch_dir, "packed.tsv.gz"), "wt") as f:
        f.write("id\tnote\n1\t2\n")
    assert read_feed(spark, os.path.join(scratch_dir, "packed.tsv.gz")).count() == 1
    with pytest.raises(ValueError, match="inside quotes"):
        read_feed(spark, _file(scratch_dir, "cut.tsv", 'id\tnote\n1\t"never closed\n2\tb\n'))


def test_mapping_with_a_line_break(spark, scratch_dir):
    path = _file(scratch_dir, "map.csv", 'Product_Colour,generic_colour\n"navy\nblue",blue\nred,red\n')
    assert [tuple(r)[:2] for r in read_mapping(spark, path).orderBy("line_no").collect()] == [("navy\nblue", "blue"), ("red", "red")]
