"""Spreadsheet text casts, including the odd spellings exports produce."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingot.functions.casts import to_date, to_decimal, to_integer


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integers(spark):
    got = _one(spark, ["5", " 5 ", "+5", "-5", "5.0", "5.00", "007", "5.5", "5e3", "", "TBD", None,
                       "99999999999", "-0.0"], to_integer)
    assert got == [5, 5, 5, -5, 5, 5, 7, None, None, None, None, None, None, 0]


def test_dates(spark):
    got = _one(spark, ["2023-05-06", "2023-05-06 00:00:00", "2023-05-06T10:11", "44927", "not a date", "",
                       "2023-02-30", "06/05/2023", None], to_date)
    d = dt.date(2023, 5, 6)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_patterns_run_once_for_each_value(spark):
    texts = spark.createDataFrame([("5", "2023-05-06")], "n string, d string")
    plan = texts.select(to_integer(F.col("n")).alias("n"), to_date(F.col("d")).alias("d"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 2


def test_decimals_round_half_up_and_fail_beyond_precision(spark):
    got = _one(spark, ["1.005", "-1.005", "18.0", "0.15000000000000002", "15", "free", "9.995", None],
               lambda c: to_decimal(c, T.DecimalType(3, 2)))
    assert got == [Decimal("1.01"), Decimal("-1.01"), None, Decimal("0.15"), None, None, None, None]


def test_workbook_decoder_reads_its_own_cells():
    import io
    import zipfile

    import pandas as pd

    from ingot.sources.workbook import decoder, read_workbook
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    # A made-up two-sheet workbook: shared, inline and numeric cells, a gap, a date-styled serial.
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="Data" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="Empty" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/a.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/b.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>OrderID</t></si><si><t>NA</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                                    '</cellXfs></styleSheet>')
        z.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{main}"><sheetData>'
                                          '<row r="1"><c r="A1" t="s"><v>0</v></c>'
                                          '<c r="B1" t="inlineStr"><is><t>OrderDate</t></is></c></row>'
                                          '<row r="3"><c r="A3"><v>3.0</v></c><c r="B3" s="1"><v>44927</v></c></row>'
                                          '<row r="4"><c r="A4" t="s"><v>1</v></c></row>'
                                          '</sheetData></worksheet>')
        z.writestr("xl/worksheets/b.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
    sheets = read_workbook(buf.getvalue())
    assert sheets[0] == ("Data", [["OrderID", "OrderDate"], [None, None], ["3.0", "2023-01-01 00:00:00"],
                                  ["NA", None]])
    assert sheets[1] == ("Empty", [])
    files = pd.DataFrame({"path": ["file:/x/a.xlsx", "file:/x/bad.xlsx"],
                          "content": [buf.getvalue(), b"not a workbook"]})
    out = pd.concat(list(decoder(frozenset({"NA"}))(iter([files]))))
    rows = out[out["kind"] == "row"]
    assert [list(c) for c in rows["cells"]] == [["3.0", "2023-01-01 00:00:00"], [None, None]]
    assert rows["row_no"].tolist() == [3, 4]
    assert out[out["kind"] == "error"]["path"].tolist() == ["file:/x/bad.xlsx"]
