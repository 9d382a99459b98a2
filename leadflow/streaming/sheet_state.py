"""Per-sheet state for binding streamed workbook rows to their header.

This module runs inside Python workers. It is shipped with the task by value,
so executors need no installed copy of the package.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

HEADER_ROW = 1

BOUND_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
])

SHEET_STATE = T.StructType([
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("pending_rows", T.ArrayType(T.IntegerType())),
    T.StructField("pending_cells", T.ArrayType(T.ArrayType(T.StringType()))),
])


def bind_sheet(key, batches, state):
    """Per sheet: remember the header, hold data rows only until it is known,
    and emit every data row once with the header. Later rows leave with the
    batch they came in, so a large sheet isn't held as a whole."""
    file_path, sheet_name = key
    header, rows, cells = None, [], []
    if state.exists:
        header, pend_rows, pend_cells = state.get
        rows, cells = list(pend_rows or []), list(pend_cells or [])
    for pdf in batches:
        head = pdf[pdf["row_no"] == HEADER_ROW]
        if len(head):
            header = list(head["cells"].iloc[0])
        data = pdf[pdf["row_no"] > HEADER_ROW]
        rows.extend(int(r) for r in data["row_no"])
        cells.extend(list(c) if c is not None else None for c in data["cells"])
        if header is not None and rows:
            yield pd.DataFrame({"file_path": file_path, "sheet_name": sheet_name, "row_no": rows,
                                "cells": cells, "header": [header] * len(rows)})
            rows, cells = [], []
    state.update((header, rows, cells))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
