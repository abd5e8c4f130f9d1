"""Readers of the raw formats, on small files the tests write themselves."""

import datetime as dt
import os
import zipfile
from decimal import Decimal

import pytest

from plantledger.jobs import ledger
from plantledger.sources import fs


def _workbook(sheet):
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>name</t></si><si><t>when</t></si><si><t>amount</t></si><si><t>alpha</t></si></sst>')
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>43466.5</v></c><c r="C2"><v>12.25</v></c></row>'
            '<row r="3"><c r="A3" t="inlineStr"><is><t xml:space="preserve"> beta </t></is></c>'
            '<c r="C3"><v>-1</v></c></row>')
    sheet_xml = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                 f'<sheetData>{rows}</sheetData></worksheet>')
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    return {"xl/workbook.xml": book, "xl/_rels/workbook.xml.rels": rels, "xl/sharedStrings.xml": shared,
            "xl/worksheets/sheet1.xml": sheet_xml}


def test_modification_time_sees_files_in_partition_folders(spark, scratch):
    spark.range(4).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(f"{scratch}/t")
    before = fs.modification_time(spark, f"{scratch}/t")
    inner = next(os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/t/part=0") for f in names if f.endswith(".parquet"))
    os.utime(inner, (before / 1000 + 60, before / 1000 + 60))
    assert fs.modification_time(spark, f"{scratch}/t") >= before + 59_000


def test_ledger_jobs_write_their_tables(spark, data_root, scratch):
    written = ledger.waste_costs(spark, f"{data_root}/sf0.001", f"{scratch}/waste")
    assert written.count() == spark.read.parquet(f"{scratch}/waste").count() > 0
