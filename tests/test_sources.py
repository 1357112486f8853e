"""Sources on real files: folder listing, header-aware CSV reading and stacking batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchlens.operators.periods import tag_period, union_batches
from batchlens.sources.csv_batches import load_bronze, read_csv_files
from batchlens.sources.incremental import arrived_files, arrived_lines, ingest_new_files, read_ingested
from batchlens.sources.landing import scan_folder


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_folder_keeps_lowercase_csv_names(spark, tmp_path):
    root = str(tmp_path / "landing")
    write(f"{root}/q1/a.csv", "x\n1\n")
    write(f"{root}/q1/b.csv", "")
    write(f"{root}/q1/X.CSV", "x\n2\n")
    write(f"{root}/q1/notes.txt", "hello\n")
    write(f"{root}/q1/_tmp.csv", "x\n3\n")
    got = sorted((r["path"], r["size_bytes"]) for r in scan_folder(spark, root).collect())
    # Spark's file listing leaves out empty files as well as "_" and "." names.
    assert got == [("q1/a.csv", 4)]


def test_csv_values_stay_under_their_header(spark, tmp_path):
    root = str(tmp_path / "landing")
    # Made-up rows: a quoted empty value, an unquoted empty value, padding and a quoted newline.
    write(f"{root}/p/one.csv", 'a,B\n1,"x "\n2,""\n')
    write(f"{root}/p/two.csv", 'B, A \n"y\nz",3\n,4\n')
    manifest = spark.createDataFrame(
        [("p/one.csv", ["a", "B"]), ("p/two.csv", ["B", " A "])], "path string, header array<string>"
    )
    rows = sorted(
        (r["source_file"], r["a"], r["b"]) for r in read_csv_files(spark, manifest, root).collect()
    )
    assert rows == [("p/one.csv", "1", "x "), ("p/one.csv", "2", ""), ("p/two.csv", "3", "y\nz"), ("p/two.csv", "4", None)]


def test_files_whose_headers_differ_only_in_spelling_share_a_scan(spark, tmp_path, capsys):
    root = str(tmp_path / "landing")
    headers = ["Order ID,v", "order_id, V ", " ORDER id ,v"]
    for n, header in enumerate(headers):
        write(f"{root}/p/{n}.csv", f"{header}\n{n},x\n")
    files = [(f"p/{n}.csv", header.split(",")) for n, header in enumerate(headers)]
    lines = read_csv_files(spark, spark.createDataFrame(files, "path string, header array<string>"), root)
    assert sorted(map(tuple, lines.collect())) == [(str(n), "x", f"p/{n}.csv") for n in range(3)]
    lines.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1


@pytest.mark.parametrize("other", ["2026q2/empty.csv", "elsewhere/b.csv"])
def test_load_bronze_fails_before_writing_when_it_cannot_load_everything(spark, tmp_path, other):
    root = str(tmp_path / "landing")
    write(f"{root}/2026q1/a.csv", "k\n1\n")
    write(f"{root}/{other}", "" if "empty" in other else "k\n2\n")
    with pytest.raises(ValueError):
        load_bronze(spark, root, str(tmp_path / "bronze"))
    assert not os.path.exists(tmp_path / "bronze")


def test_load_bronze_reads_headers_from_the_files_infers_types_and_archives(spark, tmp_path):
    root = str(tmp_path / "landing")
    write(f"{root}/2026q1/a.csv", "k,v,t\n1,2.5,10:30:00\n2,NaN,11:00:00\n")
    write(f"{root}/2026q1/b.csv", '\ufeff T ,"K"\n12:00:00,3\n')
    write(f"{root}/2026q1/notes.txt", "no data")
    batches = load_bronze(spark, root, str(tmp_path / "bronze"), str(tmp_path / "archive"), ("k", "v", "t"))
    assert dict(batches.frame.dtypes) == {"k": "int", "v": "double", "t": "string", "source_file": "string", "period": "string"}
    assert os.listdir(f"{root}/2026q1") == ["notes.txt"]
    assert sorted(os.listdir(tmp_path / "archive" / "2026q1")) == ["a.csv", "b.csv"]
    rows = {tuple(r) for r in batches.frame.where("k = 3").collect()}
    assert rows == {(3, None, "12:00:00", "2026q1/b.csv", "2026Q1")}


def test_union_batches_pads_and_reconciles_types(spark):
    a = tag_period(spark.createDataFrame([(1, "x")], "n int, s string"), "Q1")
    b = tag_period(spark.createDataFrame([("7", 2.0)], "n string, d double"), "Q2")
    out = union_batches([a, b])
    assert dict(out.dtypes)["n"] == "string"
    rows = sorted(tuple(r) for r in out.select("n", "s", "d", "quarter").collect())
    assert rows == [("1", "x", None, "Q1"), ("7", None, 2.0, "Q2")]
    assert out.where(F.col("quarter") == "Q2").count() == 1


def test_csv_manifest_fails_on_an_unexpected_count(spark):
    import pytest

    from batchlens.sources.landing import csv_manifest, header_collisions

    listing = spark.createDataFrame(
        [
            ("l/a.csv", "a.csv", "P1", 10, None, ["A b", "a_b", "c"]),
            ("l/b.csv", "b.csv", "P1", 0, None, None),
            ("l/B.CSV", "B.CSV", "P1", 10, None, ["x"]),
            ("l/_t.csv", "_t.csv", "P1", 10, None, ["x"]),
        ],
        "path string, file_name string, period string, size_bytes bigint, modified_at timestamp_ntz, header array<string>",
    )
    assert sorted(r["path"] for r in csv_manifest(listing).collect()) == ["l/a.csv", "l/b.csv"]
    assert csv_manifest(listing, expected=2).count() == 2
    with pytest.raises(ValueError):
        csv_manifest(listing, expected=3)
    flags = {(r["path"], r["position"]): r["collision"] for r in header_collisions(listing).collect()}
    assert flags[("l/a.csv", 1)] and flags[("l/a.csv", 2)] and not flags[("l/a.csv", 3)]


def test_a_data_file_outside_the_periods_stops_the_batch(spark, tmp_path):
    root = str(tmp_path / "landing")
    write(f"{root}/2026q1/a.csv", "x\n1\n")
    write(f"{root}/other/late.csv", "x\n2\n")
    batch = spark.createDataFrame(
        [(f"file:{root}/{p}", 4) for p in ("2026q1/a.csv", "other/late.csv")], "path string, length long"
    )
    with pytest.raises(ValueError, match="other/late.csv"):
        arrived_files(spark, batch, root)
    files = arrived_files(spark, batch.limit(1), root)
    assert [tuple(r) for r in arrived_lines(spark, files, root).collect()] == [("1", "2026q1/a.csv", "2026Q1")]


def test_small_files_share_a_micro_batch_up_to_a_size(spark, tmp_path):
    root = str(tmp_path / "landing")
    for n in range(12):
        write(f"{root}/2026q1/{n}.csv", f"id\n{n:x}\n")
    for name, size, batches in (("one", 1 << 30, 1), ("three", 20, 3)):
        table = str(tmp_path / name)
        ingest_new_files(spark, root, table, str(tmp_path / f"{name}_progress"), bytes_per_trigger=size)
        assert len([f for f in os.listdir(table) if f.startswith("batch_id=")]) == batches
        assert sorted(int(r["id"], 16) for r in read_ingested(spark, table).collect()) == list(range(12))
