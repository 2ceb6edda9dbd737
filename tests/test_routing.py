"""Recognising sheets by header and judging workbooks (made-up file and sheet inventories)."""

import datetime as dt

from ingot.operators import routing
from ingot.specs import ENTITIES, ENTITY_NAMES

T0 = dt.datetime(2024, 1, 1)


def _full_book(file_id, reorder=False):
    sheets = []
    for i, name in enumerate(ENTITY_NAMES, start=1):
        headers = list(ENTITIES[name].headers)
        if reorder:
            headers = list(reversed(headers))
        sheets.append((file_id, i, f"Sheet{i}" if reorder else name, headers))
    return sheets


def _run(spark, files, sheets):
    files_df = spark.createDataFrame(files, "file_id bigint, file_name string, folder string, landed_at timestamp, "
                                            "size_bytes bigint, content_sha string")
    sheets_df = spark.createDataFrame(sheets, "file_id bigint, sheet_no int, sheet_name string, headers array<string>")
    scanned = routing.scan_landing(files_df)
    routed = routing.route_sheets(sheets_df.join(scanned.select("file_id"), "file_id", "left_semi"),
                                  routing.header_specs(spark))
    verdicts = {r["file_id"]: (r["accepted"], r["reason"], r["missing_entities"])
                for r in routing.workbook_verdicts(scanned, routed).collect()}
    return scanned, sheets_df, routed, verdicts


def test_verdicts(spark):
    files = [(i, f"f{i}.xlsx", "landing", T0, 10, "x") for i in range(1, 7)]
    files += [(7, "f7.XLSX", "landing", T0, 10, "x"), (8, "f8.xlsx", "landing/processed", T0, 10, "x")]
    sheets = _full_book(1, reorder=True) + [(1, 9, "Notes", ["Note", "Author"])]
    ambiguous = _full_book(2)
    ambiguous[4] = (2, 5, "Orders", ambiguous[4][3] + ["CompanyName", "ShipperID"])
    duplicate = _full_book(3) + [(3, 9, "Divisions (2)", ["DivisionID", "DivisionName"])]
    missing = [s for s in _full_book(4) if s[2] != "products"] + [
        (4, 9, "Products", ["ProductID", "ProductName", "SupplierID", "CategoryID", "UnitPrice"])]
    drift = _full_book(5)
    drift[1] = (5, 2, "customers", drift[1][3] + ["Email", "Email"])
    sheets += ambiguous + duplicate + missing + drift  # file 6 has no readable sheet
    scanned, sheets_df, routed, verdicts = _run(spark, files, sheets)
    assert sorted(r["file_id"] for r in scanned.collect()) == [1, 2, 3, 4, 5, 6]
    assert verdicts[1] == (True, None, [])
    assert verdicts[2][1] == routing.AMBIGUOUS_SHEET
    assert verdicts[3][1] == routing.DUPLICATE_ENTITY
    assert verdicts[4] == (False, routing.MISSING_ENTITY, ["products"])
    assert verdicts[5] == (True, None, [])
    assert verdicts[6][1] == routing.UNREADABLE
    diag = routing.diagnose_sheets(sheets_df, routed, routing.header_specs(spark)).filter("file_id = 4").collect()
    near = {r["entity"]: r["missing"] for r in diag}
    assert near["products"] == ["UnitCost"]
    assert near["order_details"] == ["LineNo", "OrderID", "Quantity"]  # shares ProductID and UnitPrice
    drift_rows = routing.schema_drift(sheets_df, routed, routing.header_specs(spark)).collect()
    assert [(r["file_id"], r["header"]) for r in drift_rows] == [(5, "Email")]
    status = {r["file_id"]: r["run_status"] for r in
              routing.file_outcomes(routing.workbook_verdicts(scanned, routed)).collect()}
    assert set(status.values()) == {"PARTIAL_FAILURE"}
