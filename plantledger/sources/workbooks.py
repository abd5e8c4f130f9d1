"""Spreadsheet (.xlsx) workbooks as a Spark source.

Spark has no workbook reader, so the files are listed with the ``binaryFile`` source
and decoded on executors by ``mapInPandas``: each workbook is an Office Open XML zip
whose named sheet is parsed with ``zipfile`` and ``xml.etree`` (shared and inline
strings, numbers, booleans, sparse cells and date serials). Work is parallel per file;
the header row maps cells to the declared schema by name.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % NS["m"]
EPOCH = dt.datetime(1899, 12, 30)
#: Rows of a sheet that are decoded at once.
PORTION_ROWS = 10_000
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# Executors run the decoder; ship this module with the task so that the package need
# not be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MissingSheetError(ValueError):
    pass


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(_M + "t"))


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in book.iter(_M + "sheet"):
        if s.get("name") == sheet:
            rid = s.get("{%s}id" % NS["r"])
    if rid is None:
        raise MissingSheetError(f"workbook has no sheet named {sheet!r}")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter("{%s}Relationship" % NS["rel"]):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    raise MissingSheetError(f"sheet {sheet!r} has no part in the workbook")


def read_sheet_cells(content: bytes, sheet: str):
    """Yield the rows of the named sheet as lists of raw cell values (str, float, bool or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(_M + "si")]
        part = _sheet_path(zf, sheet)
        with zf.open(part) as fh:
            parent = None
            for event, el in ET.iterparse(fh, ("start", "end")):
                if event == "start":
                    parent = el if el.tag == _M + "sheetData" else parent
                    continue
                if el.tag != _M + "row":
                    continue
                values = {}
                for c in el.iter(_M + "c"):
                    ref = _CELL_REF.match(c.get("r", ""))
                    idx = _column_index(ref.group(1)) if ref else len(values)
                    kind = c.get("t", "n")
                    v = c.find(_M + "v")
                    if kind == "inlineStr":
                        is_node = c.find(_M + "is")
                        values[idx] = _text_of(is_node) if is_node is not None else ""
                    elif v is None:
                        continue
                    elif kind == "s":
                        values[idx] = shared[int(v.text)]
                    elif kind in ("str", "d"):
                        values[idx] = v.text or ""
                    elif kind == "b":
                        values[idx] = v.text == "1"
                    elif kind == "e":
                        values[idx] = None
                    else:
                        values[idx] = float(v.text)
                width = max(values) + 1 if values else 0
                yield [values.get(i) for i in range(width)]
                parent.clear()


def _serial_to_datetime(serial: float) -> dt.datetime:
    micros = round(serial * 86_400_000_000)
    return EPOCH + dt.timedelta(microseconds=micros)


def _convert(value, kind: T.DataType):
    if value is None:
        return None
    if isinstance(kind, T.StringType):
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        return str(value)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        if isinstance(value, str):
            try:
                return float(value)
            except ValueError:
                return None
        return float(value)
    if isinstance(kind, (T.IntegerType, T.LongType)):
        if isinstance(value, str):
            try:
                return int(value.strip())
            except ValueError:
                return None
        return int(round(value))
    if isinstance(kind, T.TimestampType):
        if isinstance(value, str):
            return pd.Timestamp(value).to_pydatetime()
        return _serial_to_datetime(value)
    if isinstance(kind, T.DateType):
        if isinstance(value, str):
            return pd.Timestamp(value).date()
        return _serial_to_datetime(value).date()
    if isinstance(kind, T.BooleanType):
        return bool(value)
    return value


def _decoder(sheet: str, schema: T.StructType, file_column: str | None):
    fields = [f for f in schema.fields if f.name != file_column]

    def frame(out):
        made = pd.DataFrame(out, columns=[f.name for f in schema.fields])
        for f in schema.fields:
            if isinstance(f.dataType, (T.IntegerType, T.LongType)):
                made[f.name] = made[f.name].astype("Int64")
            elif isinstance(f.dataType, T.TimestampType):
                made[f.name] = pd.to_datetime(made[f.name])
        return made

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = read_sheet_cells(bytes(content), sheet)
                    first = next(rows, None)
                except MissingSheetError as err:
                    raise MissingSheetError(f"{path}: {err}") from None
                if first is None:
                    continue
                header = [str(h) if h is not None else None for h in first]
                position = {name: i for i, name in enumerate(header) if name is not None}
                missing = [f.name for f in fields if f.name not in position]
                if missing:
                    raise ValueError(f"{path}: sheet {sheet!r} lacks columns {missing}")
                name = posixpath.basename(path)
                while held := list(islice(rows, PORTION_ROWS)):
                    held = [row for row in held if any(v is not None for v in row)]
                    out = {f.name: [_convert(row[i] if i < len(row) else None, f.dataType) for row in held]
                           for f in fields for i in [position[f.name]]}
                    if file_column:
                        out[file_column] = [name] * len(held)
                    yield frame(out)

    return decode


def read_workbooks(spark: SparkSession, folder: str, sheet: str, schema: T.StructType,
                   file_column: str | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """All rows of the named sheet of every workbook in ``folder``, typed by ``schema``.

    ``file_column`` (if in the schema) receives each row's workbook file name. A
    workbook without the sheet fails the job with its path in the message.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(_decoder(sheet, schema, file_column), schema)
