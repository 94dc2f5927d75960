"""Complete uploaded files against a plain reading of every file, and their exports read back."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from feedwright.functions.text import WHITESPACE, name_norm
from feedwright.operators.uploads import landed_mappings, opened_mapping_files
from feedwright.plans import jobs
from feedwright.plans.queries import uploaded_file_cells, uploaded_mappings
from feedwright.sources.csvfiles import write_csv_files
from feedwright.sources.tables import RECOMMENDED_FIELDS, load_table
from tests.conftest import data_dir
from tests.test_records import plain_records


def plain_fields(record, separator="\t"):
    fields, i = [], 0
    while i <= len(record):
        value = ""
        if record[i : i + 1] == '"':
            i += 1
            while i < len(record) and (record[i] != '"' or record[i : i + 2] == '""'):
                value += record[i]
                i += 2 if record[i] == '"' else 1
            i += 1
        end = record.find(separator, i)
        end = len(record) if end < 0 else end
        fields.append(value + record[i:end])
        i = end + 1
    return fields


def plain_names(fields):
    names = []
    for i, field in enumerate(fields):
        name = field or f"Unnamed: {i}"
        free = (f"{name}.{k}" for k in range(1, len(fields) + 1))
        names.append(name if name not in names else next(n for n in free if n not in names))
    return names


def plain_cells(files, filters):
    rows = []
    for file in files:
        records = plain_records(file.content.removeprefix("﻿"))
        if not records:
            continue
        names = plain_names(plain_fields(records[0]))
        by_norm = {name_norm(n): i for i, n in enumerate(names)}
        kept = sorted(by_norm[name_norm(f)] for f in RECOMMENDED_FIELDS if name_norm(f) in by_norm)
        wanted = {}
        for f in filters:
            place = by_norm.get(name_norm(f.column_name))
            if f.merchant_id == file.merchant_id and place in kept:
                wanted.setdefault(place, set()).add(f.value)
        for no, record in enumerate(records[1:], 1):
            cells = plain_fields(record)
            cells += [""] * (len(names) - len(cells))
            if len(cells) == len(names) and all(cells[p] in v for p, v in wanted.items()):
                rows += [(file.file_id, no, p, names[p], cells[p]) for p in kept]
    return rows


def plain_mappings(files):
    rows, rejected = {}, set()
    key = lambda text: text.strip(WHITESPACE).lower()
    for file in files:
        records = plain_records(file.content.removeprefix("﻿"), ",")
        fields = [plain_fields(r, ",") for r in records or []]
        header = [n.lower() for n in fields[0]] if fields else []
        if not {"product_colour", "generic_colour"} <= set(header) or any(len(f) > len(header) for f in fields):
            rejected.add(file.file_id)
            continue
        for f in fields[1:]:
            f += [""] * (len(header) - len(f))
            colour, generic = key(f[header.index("product_colour")]), key(f[header.index("generic_colour")])
            if colour and generic:
                rows.setdefault((file.file_id, colour), generic)
    return {(*k, v) for k, v in rows.items()}, rejected


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_every_uploaded_file(spark, store):
    folder = os.path.join(data_dir(), store)
    if not os.path.isdir(folder):
        pytest.skip("no such store")
    files = load_table(spark, folder, "feed_files").collect()
    expected = plain_cells(files, load_table(spark, folder, "feed_filters").collect())
    assert expected and sorted(map(tuple, uploaded_file_cells(spark, folder).collect())) == sorted(expected)
    mappings, rejected = plain_mappings(load_table(spark, folder, "mapping_files").collect())
    assert rejected and {tuple(r) for r in uploaded_mappings(spark, folder).collect()} == mappings
    assert uploaded_mappings(spark, folder).count() == len(mappings)


def test_uploaded_files_read_back(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "uploads")
    cells = jobs.export_uploaded_files(spark, sf001, out).orderBy("file_id", "record_no", "position").collect()
    expected = {}
    for c in cells:
        expected.setdefault(c.file_id, {}).setdefault(c.record_no, []).append(c.value)
    files = glob.glob(os.path.join(out, "files", "file_id=*", "*"))
    found = {}
    for file in files:
        with open(file, newline="", encoding="utf-8") as f:
            found[int(file.split("file_id=")[1].split("/")[0])] = list(csv.reader(f))[1:]
    assert len(found) == len(files)
    assert {k: v for k, v in found.items() if v} == {k: list(v.values()) for k, v in expected.items()}
    unreadable = spark.read.option("header", "true").csv(f"{out}/unreadable")
    assert unreadable.count() + len(files) == load_table(spark, sf001, "feed_files").count()
    assert {r.problem for r in unreadable.collect()} <= {"ends inside quotes", "no header", "no recommended column"}


def test_mapping_files_land_with_a_report(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "mappings")
    landed = jobs.ingest_mapping_files(spark, sf001, out)
    _, rejected = plain_mappings(load_table(spark, sf001, "mapping_files").collect())
    assert landed.count() == uploaded_mappings(spark, sf001).count()
    assert {int(r.file_id) for r in spark.read.option("header", "true").csv(f"{out}/rejected").collect()} == rejected


def test_reasons_for_rejecting_mapping_files(spark):
    # Mapping files made up for the test.
    contents = {
        "ends inside quotes": 'product_colour,generic_colour\n"navy,blue\n',
        "no header": " \n\n",
        "no column product_colour": "product colour,generic_colour\nnavy,blue\n",
        "no column generic_colour": "PRODUCT_COLOUR,generic_colour \nnavy,blue\n",
        "a record has more fields than the header": "product_colour,generic_colour\nnavy,blue,\n",
        None: '﻿Generic_Colour,note,product_colour,PRODUCT_COLOUR\r\nBlue,"x\r\n,y", Navy ,red\r\nred,,navy\r\n,,teal\r\n',
    }
    files = spark.createDataFrame([(i, 1, "f", c) for i, c in enumerate(contents.values())], "file_id int, merchant_id int, file_name string, content string")
    opened = opened_mapping_files(files)
    assert [r.reason for r in opened.orderBy("file_id").collect()] == list(contents)
    assert [tuple(r)[1:] for r in landed_mappings(opened).collect()] == [("navy", "blue")]


def test_a_large_feed_becomes_one_file(spark, scratch_dir):
    rows = spark.range(20_000).select(F.lit(7).alias("feed"), F.col("id").alias("place"), F.array(F.col("id").cast("string"), F.lit('a "b"\n,c')).alias("cells"))
    headers = spark.createDataFrame([(7, ["id", "x,y"]), (8, ["only"])], "feed int, cells array<string>")
    out = os.path.join(scratch_dir, "out")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv_files(rows, headers, out, "feed")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    (large,), (empty,) = (glob.glob(os.path.join(out, f"feed={i}", "*")) for i in (7, 8))
    with open(large, newline="") as f:
        assert list(csv.reader(f)) == [["id", "x,y"], *[[str(i), 'a "b"\n,c'] for i in range(20_000)]]
    with open(empty) as f:
        assert f.read() == "only\n"
