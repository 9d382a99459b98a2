"""Decode one .xlsx workbook into sheet rows.

Runs inside Python workers, one workbook per call, so it is shipped with the
task by value. An .xlsx file is a zip of XML parts: the workbook lists sheet
names and their part ids, each worksheet lists rows of cells addressed by
column letters, and text cells usually point into a shared-strings table.
Numbers keep their text as written in the file.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile

from pyspark import cloudpickle

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

ROWS_PER_FRAME = 5000


def column_index(letters: str) -> int:
    """0-based column of spreadsheet column letters (A -> 0, AA -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Text of a string item: its own and its runs', without phonetic hints.
    Characters that XML cannot hold are written ``_xHHHH_``."""
    parts = node.findall("m:t", NS) + node.findall("m:r/m:t", NS)
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in parts))


def _elements(part, tag: str):
    """Elements ``tag`` of an XML stream, each freed once it was used."""
    for _, node in ET.iterparse(part):
        if node.tag == f"{{{NS['m']}}}{tag}":
            yield node
            node.clear()


def _sheet_parts(z: zipfile.ZipFile, names: set[str]):
    """``(sheet name, part)`` of each worksheet, in workbook order."""
    rels = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("rel:Relationship", NS):
            target = rel.get("Target")
            rels[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    for sheet in ET.fromstring(z.read("xl/workbook.xml")).findall("m:sheets/m:sheet", NS):
        part = rels.get(sheet.get(f"{{{NS['r']}}}id"))
        if part in names:
            yield sheet.get("name"), part


def _cells(row, shared: list[str]) -> list:
    """Cell texts by column; a cell without an address follows its neighbour."""
    values = {}
    col = -1
    for c in row.findall("m:c", NS):
        ref = _CELL_REF.match(c.get("r", ""))
        col = column_index(ref.group(1)) if ref else col + 1
        kind = c.get("t")
        v = c.find("m:v", NS)
        if kind == "s" and v is not None:
            values[col] = shared[int(v.text)]
        elif kind == "inlineStr":
            node = c.find("m:is", NS)
            values[col] = _text(node) if node is not None else None
        elif v is not None:
            values[col] = v.text
    return [values.get(i) for i in range(max(values) + 1 if values else 0)]


def decode_workbook(content: bytes):
    """Yield ``(sheet_name, row_no, cells)`` for every row of every sheet;
    ``row_no`` is 0-based and empty cells are None. Sheets are read as
    streams, so only the shared strings and one row's cells are held."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(item) for item in _elements(part, "si")]
        for sheet, path in _sheet_parts(z, names):
            with z.open(path) as part:
                number = 0
                for row in _elements(part, "row"):
                    number = int(row.get("r", number + 1))
                    yield sheet, number - 1, _cells(row, shared)


def decode_partition(batches):
    """mapInPandas body: workbook files in, sheet rows out, at most
    ``ROWS_PER_FRAME`` at a time."""
    import pandas as pd
    for pdf in batches:
        rows = ((path, *row) for path, content in zip(pdf["file_path"], pdf["content"])
                for row in decode_workbook(bytes(content)))
        while frame := list(itertools.islice(rows, ROWS_PER_FRAME)):
            yield pd.DataFrame(frame, columns=["file_path", "sheet_name", "row_no", "cells"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
