"""A run over a folder of real files ends with the tables that the same cells give from landed rows."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from xml.sax.saxutils import escape

import pytest

from quarry.plans import load, runs
from quarry.plans.retail import SPECS
from quarry.plans.runs import fresh_warehouse, pending_uploads, run_loads
from quarry.sources.decode import csv_rows
from quarry.sources.folder import FileZone
from tests.test_readers import local_folder

RUN_DATE = dt.date(2025, 7, 1)


def sheet(rows: list[list[str | None]]) -> bytes:
    """A workbook with one sheet of text cells."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    body = "".join(
        f'<row r="{n}">' + "".join(
            f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
            for i, v in enumerate(row) if v is not None) + "</row>"
        for n, row in enumerate(rows, start=1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                                       '<sheet name="Export" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return out.getvalue()


def put(folder: str, name: str, content: bytes, day: int) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(content)
    stamp = dt.datetime(2025, 6, day, tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def test_csv_cells():
    content = '﻿id,name\r\n1,"a ""b"",\nc"\r\n\r\n2,\r\n3\r\n4,"",extra\r\n'.encode()
    assert list(csv_rows(content, ["name", "id", "none"])) == [
        (2, 'a "b",\nc', "1", None), (3, None, "2", None), (4, None, "3", None), (5, None, "4", None)]
    assert list(csv_rows(b"", ["id"])) == []


def test_folder_of_mixed_files_loads_and_later_files_are_picked_up(spark):
    # Made-up shop files: a corrected catalogue with its columns moved, a lock file, an orphan line.
    folder = local_folder(spark)
    orders = ["order_id", "order_num", "user_id", "order_timestamp", "total_amount", "date"]
    lines = ["id", "order_id", "product_id", "user_id", "date"]
    put(folder, "products/old/list one.csv", b"product_id,product_name,department\n7,Rye,Bakery\n8,Milk,Dairy\n9,,Dairy\n", 1)
    put(folder, "products/list+two.CSV", b"department,product_name,product_id\nBakery,Rye loaf,7\n", 2)
    put(folder, "orders/june.xlsx", sheet([orders, ["70", "1", "5", "2025-06-03 10:00:00", "12.5", "2025-06-03"],
                                           ["71", "2", "5", None, "-1", "2025-06-03"]]), 3)
    put(folder, "orders/~$june.xlsx", b"lock", 3)
    put(folder, "order_items/june.xlsx", sheet([lines, ["1", "70", "7", "5", "2025-06-03"],
                                                ["2", "71", "7", "5", "2025-06-03"]]), 3)
    zone, wh = FileZone(spark, folder), fresh_warehouse(spark, "folder")
    # june.xlsx stands in two datasets, so the two can't be archived on one day.
    run_loads(spark, zone, wh, RUN_DATE, ["products", "orders"])
    run_loads(spark, zone, wh, RUN_DATE + dt.timedelta(days=1), ["order_items"])
    assert {(r.product_id, r.product_name) for r in wh.table(SPECS["products"]).collect()} == {(7, "Rye loaf"), (8, "Milk")}
    stored = wh.table(SPECS["orders"]).collect()
    assert [(r.order_id, r.total_amount, r.date) for r in stored] == [(70, 12.5, dt.date(2025, 6, 3))]
    assert [r.id for r in wh.table(SPECS["order_items"]).collect()] == [1]
    assert {(r.dataset, r.rows_read, r.rows_rejected) for r in wh.metrics().collect()} == {
        ("products", 3, 1), ("products", 1, 0), ("orders", 2, 1), ("order_items", 2, 1)}
    assert pending_uploads(zone, wh).count() == 0

    put(folder, "products/list three.csv", b"product_id,product_name\n10,Tea\n", 4)
    assert [o.uploads for o in run_loads(spark, zone, wh, RUN_DATE)] == [1, 0, 0]
    assert wh.table(SPECS["products"]).count() == 3


def test_only_pending_files_are_opened(spark):
    folder = local_folder(spark)
    put(folder, "products/a.csv", b"product_id,product_name\n1,Tea\n", 1)
    put(folder, "products/b.csv", b"product_id,product_name\n2,Rye\n", 2)
    zone = FileZone(spark, folder)
    late = zone.uploads(SPECS).where("path LIKE '%b.csv'")
    rows = zone.rows(SPECS["products"], late)
    assert [r.product_id for r in rows.collect()] == ["2"]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(modificationTime" in plan


def test_empty_folder_has_no_uploads(spark):
    zone, wh = FileZone(spark, local_folder(spark)), fresh_warehouse(spark, "empty")
    assert [o.uploads for o in run_loads(spark, zone, wh, RUN_DATE, ["products", "orders"])] == [0, 0]


def test_files_move_to_the_archive_even_after_a_stop(spark, monkeypatch):
    # Made-up shop files.
    base = local_folder(spark)
    folder = f"{base}/raw"
    head = b"product_id,department_id,department,product_name\n"
    put(folder, "products/a.csv", head + b"1,2,Dairy,Milk\n", 1)
    put(folder, "products/north/b.csv", head + b"1,2,Dairy,Whole milk\n2,2,Dairy,\n", 2)
    put(folder, "products/~$a.csv", b"lock", 3)
    put(folder, "products/notes.txt", b"notes", 3)
    zone, wh = FileZone(spark, folder), fresh_warehouse(spark, "archive")
    whole = runs.archive_loaded
    calls = iter([whole, None])

    def stop(*args):
        step = next(calls)
        if step is None:
            raise OSError("stopped before moving")
        return step(*args)

    monkeypatch.setattr(runs, "archive_loaded", stop)
    with pytest.raises(OSError, match="stopped"):
        run_loads(spark, zone, wh, RUN_DATE, ["products"], archive=base)
    monkeypatch.undo()
    stored = wh.table(SPECS["products"]).collect()
    assert [r.product_name for r in stored] == ["Whole milk"]
    assert sorted(os.listdir(f"{folder}/products")) == ["a.csv", "north", "notes.txt", "~$a.csv"]

    outcomes = run_loads(spark, zone, wh, RUN_DATE, ["products"], archive=base)
    assert [o.uploads for o in outcomes] == [0] and wh.manifest().count() == 2
    assert wh.table(SPECS["products"]).collect() == stored
    left = sorted(f for _, _, names in os.walk(folder) for f in names if not f.endswith(".crc"))
    assert left == ["notes.txt", "~$a.csv"]
    archive = f"{base}/archived/{RUN_DATE}"
    assert sorted(f for f in os.listdir(archive) if not f.endswith(".crc")) == ["a.csv", "b.csv"]

    put(folder, "products/a.csv", head + b"3,2,Dairy,Butter\n", 4)  # the name is taken in today's archive
    run_loads(spark, zone, wh, RUN_DATE, ["products"], archive=base)
    assert wh.table(SPECS["products"]).count() == 2 and len([f for f in os.listdir(archive) if f.endswith("a.csv")]) == 2


def test_files_of_one_name_load_together_and_are_archived_apart(spark):
    folder, base = local_folder(spark), local_folder(spark)
    for day, shop in enumerate(("north", "south"), start=1):
        put(folder, f"products/{shop}/list.csv", f"product_id,product_name\n{day},{shop} tea\n".encode(), day)
    zone, wh = FileZone(spark, folder), fresh_warehouse(spark, "names")
    with pytest.raises(ValueError, match="share an archive path"):
        run_loads(spark, zone, wh, RUN_DATE, ["products"], archive=base)
    assert not wh.has_table("products")
    assert run_loads(spark, zone, wh, RUN_DATE, ["products"])[0].uploads == 2
    assert wh.table(SPECS["products"]).count() == 2
    run_loads(spark, zone, wh, RUN_DATE, ["products"], archive=base)
    archived = [f for f in os.listdir(f"{base}/archived/{RUN_DATE}") if not f.endswith(".crc")]
    assert len(archived) == 2 and "list.csv" in archived and all(f.endswith("list.csv") for f in archived)


def test_no_file_is_decoded_twice(spark, monkeypatch):
    folder, counted = local_folder(spark), []
    put(folder, "products/a.csv", b"product_id,product_name\n1,Tea\n", 1)
    whole = load.upload_metrics

    def metrics(raw, *rest):
        counted.extend(raw.inputFiles())
        return whole(raw, *rest)

    monkeypatch.setattr(load, "upload_metrics", metrics)
    wh = fresh_warehouse(spark, "once")
    run_loads(spark, FileZone(spark, folder), wh, RUN_DATE, ["products"])
    assert counted and all("/staging/products-landed" in f for f in counted)
    assert wh.metrics().first().rows_read == 1
