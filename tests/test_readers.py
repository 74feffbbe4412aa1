"""CSV and XLSX readers on files the tests write themselves."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from quarry.session import checkpoint_root
from quarry.sources.csv_text import read_csv_text
from quarry.sources.xlsx import decode_workbook, read_xlsx


def local_folder(spark) -> str:
    root = checkpoint_root(spark)
    root = root[len("file:"):] if root.startswith("file:") else root
    path = os.path.join(root, "tests", f"files-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_csv_binds_columns_by_header_name(spark):
    folder = local_folder(spark)
    a = os.path.join(folder, "a.csv")
    b = os.path.join(folder, "b.csv")
    # Made-up catalogue rows: padding, NA/null texts, quotes, commas and a line break.
    with open(a, "w", encoding="utf-8") as fh:
        fh.write('id,name,dept\n1, Tea ,NA\n2,"Oat ""Gold"", 1 l",null\n3,,Bakery \n')
    with open(b, "w", encoding="utf-8") as fh:
        fh.write('dept,id,name\nBAKERY,4,"two\nlines"\n')
    df = read_csv_text(spark, [(a, ["id", "name", "dept"]), (b, ["dept", "id", "name"])], ["id", "name", "dept", "x"])
    got = sorted((r.id, r.name, r.dept, r.x, os.path.basename(r.path)) for r in df.collect())
    assert got == [
        ("1", " Tea ", "NA", None, "a.csv"),
        ("2", 'Oat "Gold", 1 l', "null", None, "a.csv"),
        ("3", None, "Bakery ", None, "a.csv"),
        ("4", "two\nlines", "BAKERY", None, "b.csv"),
    ]


def workbook(shared: list[str], sheet_rows: str, date1904: bool = False, second_sheet: str | None = None) -> bytes:
    """A small hand-built workbook: shared strings, a date style and an optional second sheet."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheets = '<sheet name="Data" sheetId="1" r:id="rId1"/>'
    rels = '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
    if second_sheet is not None:
        sheets = '<sheet name="Notes" sheetId="2" r:id="rId2"/>' + sheets
        rels += '<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/>'
    files = {
        "xl/workbook.xml": f'<workbook {ns} {rel_ns}><workbookPr date1904="{int(date1904)}"/>'
                           f"<sheets>{sheets}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels":
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        "xl/sharedStrings.xml": f"<sst {ns}>" + "".join(
            f"<si><r><t>{s[:1]}</t></r><r><t>{s[1:]}</t></r></si>" for s in shared) + "</sst>",
        "xl/styles.xml": f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>'
                         '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
                         '<xf numFmtId="4"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>",
    }
    if second_sheet is not None:
        files["xl/worksheets/sheet2.xml"] = f"<worksheet {ns}><sheetData>{second_sheet}</sheetData></worksheet>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in files.items():
            zf.writestr(name, text)
    return buf.getvalue()


ROWS = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
    '<c r="D1" t="inlineStr"><is><t>flag</t></is></c></row>'
    '<row r="2"><c r="A2"><v>538</v></c><c r="C2" s="1"><v>45748</v></c><c r="D2" t="b"><v>1</v></c></row>'
    '<row r="4"><c r="B4" t="inlineStr"><is><t> 12.50 </t></is></c><c r="C4" s="2"><v>45748.5</v></c>'
    '<c r="D4" t="e"><v>#N/A</v></c></row>'
)


def test_decoder_handles_strings_sparse_cells_dates_and_booleans():
    content = workbook(["order_id", "amount", "date"], ROWS)
    got = decode_workbook(content, ["order_id", "amount", "date", "flag", "missing"])
    assert got == [
        (2, "538", None, "2025-04-01", "TRUE", None),
        (4, None, " 12.50 ", "2025-04-01 12:00:00", "#N/A", None),
    ]


def test_decoder_1904_dates_and_sheet_choice():
    notes = '<row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row>' \
            '<row r="2"><c r="A2" t="inlineStr"><is><t>hello</t></is></c></row>'
    content = workbook(["order_id", "amount", "date"], ROWS, date1904=True, second_sheet=notes)
    assert decode_workbook(content, ["note"])[0][1] == "hello"  # first sheet by default
    assert decode_workbook(content, ["note"], sheet=0)[0][1] == "hello"
    by_name = decode_workbook(content, ["date"], sheet="Data")
    assert by_name[0] == (2, "2029-04-02")


def test_xlsx_reader_runs_on_executors(spark):
    folder = local_folder(spark)
    for i in range(3):
        with open(os.path.join(folder, f"w{i}.xlsx"), "wb") as fh:
            fh.write(workbook(["order_id", "amount", "date"], ROWS))
    with open(os.path.join(folder, "~$w0.xlsx"), "w") as fh:
        fh.write("not a workbook")
    df = read_xlsx(spark, folder, ["order_id", "date"], sheet="Data")
    got = sorted((os.path.basename(r.path), r.sheet_row, r.order_id, r.date) for r in df.collect())
    assert len(got) == 6 and got[0] == ("w0.xlsx", 2, "538", "2025-04-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan


def test_text_of_real_workbooks():
    """Phonetic hints are no text, escaped characters are decoded, a day beyond the calendar stays a number."""
    rows = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>name</t></is></c><c r="B1" t="inlineStr"><is><t>day</t></is></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>tea</t><rPh sb="0" eb="1"><t>TEE</t></rPh></is></c>'
        '<c r="B2" s="1"><v>99999999</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>two_x000D_lines</t></is></c></row>')
    assert decode_workbook(workbook([], rows), ["name", "day"]) == [(2, "tea", "99999999.0"), (3, "two\rlines", None)]
