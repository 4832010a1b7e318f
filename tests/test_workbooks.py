"""Workbook sections from a small XLSX file with hand-written cells."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from ledgerline.plans import workbooks
from ledgerline.sources.workbook import _cells_of, workbook_cells

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xlsx(sheet: str, rows: dict[int, list[str]]) -> bytes:
    """A workbook with one sheet of inline strings; rows count from 0."""
    cells = "".join(
        f'<row r="{r + 1}">' + "".join(f'<c r="{chr(65 + c)}{r + 1}" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in enumerate(vs)) + "</row>"
        for r, vs in rows.items()
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="{sheet}" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{cells}</sheetData></worksheet>")
    return out.getvalue()


def test_sections_run_to_their_first_blank_row(spark, tmp_path):
    rows = {15: ["Report Date", "Mar-23", "Mar-24"]}
    rows |= {16 + i: [f"Account {i}", "1", str(i)] for i in range(30)}
    rows |= {46: [" ", ""], 47: ["Other", "9"], 55: ["Report Date", "Mar-24"], 56: ["Equity", "1,5"], 57: ["REPORT DATE ", "x"], 58: ["Debt"]}
    whole = xlsx("Data Sheet", rows)
    files = [("/w/ABC.xlsx", whole), ("/w/CUT.xlsx", whole[:200]), ("/w/NONE.xlsx", xlsx("Sheet1", rows)), ("/w/ABC.xlsx:Zone.Identifier", b"")]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{tmp_path}/workbooks.parquet")
    report = {(r["path"], r["section"]): tuple(r)[2:] for r in workbooks.workbook_statement_load(spark, str(tmp_path)).collect()}
    assert len(report) == 9
    assert report["/w/ABC.xlsx", "Profit & Loss"] == ("loaded", 46, 30, 60)
    assert report["/w/ABC.xlsx", "Balance Sheet"] == ("loaded", 59, 2, 1)
    assert report["/w/ABC.xlsx", "Cashflow"] == ("no_section", None, 0, 0)
    assert report["/w/CUT.xlsx", "Cashflow"] == ("unreadable", None, 0, 0)
    assert report["/w/NONE.xlsx", "Cashflow"] == ("no_sheet", None, 0, 0)
    long = workbooks.workbook_sections_long(spark, str(tmp_path)).collect()
    assert len(long) == 61 and {r["company_name"] for r in long} == {"ABC"}
    assert [(str(r["report_date"]), r["value"]) for r in long if r["parameter"] == "Equity"] == [("2024-03-31", "1,5")]


def sheet_xml(rows: str, shared: str = "") -> bytes:
    """A workbook whose sheet holds the given row elements."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(xlsx("Data Sheet", {}))) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist()[:2]:
            new.writestr(name, old.read(name))
        new.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
        new.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        new.writestr("xl/styles.xml", f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    return out.getvalue()


def test_one_odd_cell_does_not_stop_the_other_files(spark):
    good = "<c><v>5</v></c>"
    files = {
        "plain": sheet_xml(f'<row r="3"><c r="B3" t="s"><v>0</v></c>{good}</row><row>{good}<c s="1"><v>45382</v></c></row>', "<si><t>a</t><t>b</t></si>"),
        "string": sheet_xml(f'<row>{good}<c t="s"><v>7</v></c></row>'),
        "negative": sheet_xml('<row><c t="s"><v>-1</v></c></row>', "<si><t>a</t></si>"),
        "date": sheet_xml('<row><c s="1"><v>1e99</v></c></row>'),
        "reference": sheet_xml('<row><c r="??"><v>1</v></c></row>'),
    }
    cells = workbook_cells(spark.createDataFrame(list(files.items()), "path string, content binary")).collect()
    assert {(r["row"], r["col"], r["text"], r["kind"]) for r in cells if r["path"] == "plain"} == {
        (2, 1, "ab", "text"), (2, 2, "5", "number"), (3, 0, "5", "number"), (3, 1, "2024-03-31", "date")}
    assert sorted((r["path"], r["kind"]) for r in cells if r["path"] != "plain") == [
        (name, "error") for name in ("date", "negative", "reference", "string")]


def test_memory_does_not_grow_with_the_sheet():
    def peak(n_rows: int) -> int:
        content = sheet_xml("<row><c><v>1.5</v></c><c><v>2</v></c></row>" * n_rows)
        tracemalloc.start()
        assert sum(1 for _ in _cells_of("x", content, "Data Sheet")) == 2 * n_rows
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(50_000) < 1.5 * peak(5_000) + 1_000_000
