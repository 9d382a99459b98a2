"""Workbooks written as real .xlsx files decode back to the same sheet rows,
and the message load over them equals the load over the lake table."""

from __future__ import annotations

import zipfile
from collections import defaultdict
from xml.sax.saxutils import escape

from leadflow.lake import read_table
from leadflow.plans.messages import load_messages
from leadflow.sources.workbook_decode import column_index
from leadflow.sources.workbooks import read_workbook_rows
from tests.compare import spark_rows


def column_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write_xlsx(path, sheets):
    """Minimal workbook: shared strings for text, inline strings on the
    second sheet, numbers stored as numbers when they look like numbers."""
    strings, index = [], {}
    sheet_xml = []
    for n, (name, rows) in enumerate(sheets):
        out = []
        for row_no, cells in rows:
            cs = []
            for i, v in enumerate(cells):
                if v is None:
                    continue
                ref = f"{column_letters(i)}{row_no + 1}"
                if v.replace(".", "", 1).isdigit() and not v.startswith("0"):
                    cs.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif n % 2:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
                else:
                    if v not in index:
                        index[v] = len(strings)
                        strings.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            out.append(f'<row r="{row_no + 1}">{"".join(cs)}</row>')
        sheet_xml.append(
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{"".join(out)}</sheetData></worksheet>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = (f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            + "".join(f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                      for i, (name, _) in enumerate(sheets)) + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                      for i in range(len(sheets))) + "</Relationships>")
    sst = (f'<sst xmlns="{main}">' + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>'
                                            for s in strings) + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_workbooks_decode_to_lake_rows(spark, small_root, tmp_path):
    lake = read_table(spark, small_root, "message_sheet_rows")
    books = defaultdict(lambda: defaultdict(list))
    for r in lake.collect():
        books[r.file_path][r.sheet_name].append((r.row_no, list(r.cells)))
    names = {}
    for path, sheets in books.items():
        target = tmp_path / path.rsplit("/", 1)[-1]
        write_xlsx(target, [(s, sorted(rows)) for s, rows in sorted(sheets.items())])
        names[target.name] = path
    decoded = read_workbook_rows(spark, str(tmp_path))
    got = set()
    for r in decoded.collect():
        cells = list(r.cells)
        got.add((names[r.file_path.rsplit("/", 1)[-1]], r.sheet_name, r.row_no, tuple(cells)))
    want = set()
    for r in lake.collect():
        cells = list(r.cells)
        while cells and cells[-1] is None:
            cells.pop()
        want.add((r.file_path, r.sheet_name, r.row_no, tuple(cells)))
    assert got == want
    from pyspark.sql import functions as F
    renamed = decoded.withColumn("file_path", F.regexp_replace("file_path", "^.*/", "/lake/"))
    lake_named = lake.withColumn("file_path", F.regexp_replace("file_path", "^.*/", "/lake/"))
    a, b = load_messages(renamed), load_messages(lake_named)
    assert spark_rows(a, a.columns) == spark_rows(b, a.columns)
