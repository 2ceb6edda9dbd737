-- Required and known headers of the eight entities.
entity_headers AS (
    SELECT * FROM (VALUES
        ('categories', ['CategoryID', 'CategoryName'], ['Description']),
        ('customers', ['CustomerID', 'CompanyName', 'ContactName', 'City', 'Country', 'DivisionID'],
                      ['Address', 'Fax', 'Phone', 'PostalCode', 'StateProvince']),
        ('divisions', ['DivisionID', 'DivisionName'], []::VARCHAR[]),
        ('order_details', ['OrderID', 'LineNo', 'ProductID', 'Quantity', 'UnitPrice'], ['Discount']),
        ('orders', ['OrderID', 'OrderDate', 'CustomerID'], ['EmployeeID', 'ShipperID', 'Freight']),
        ('products', ['ProductID', 'ProductName', 'SupplierID', 'CategoryID', 'UnitCost', 'UnitPrice'],
                     ['QuantityPerUnit', 'UnitsInStock', 'UnitsOnOrder']),
        ('shipments', ['OrderID', 'LineNo', 'ShipperID', 'CustomerID', 'EmployeeID', 'ShipmentDate'], ['ProductID']),
        ('shippers', ['ShipperID', 'CompanyName'], []::VARCHAR[])
    ) t(entity, required, optional)
),
scanned AS (
    SELECT file_id, file_name, landed_at FROM landed_files
    WHERE folder = 'landing' AND ends_with(file_name, '.xlsx')
),
scanned_sheets AS (
    SELECT DISTINCT file_id, sheet_no, sheet_name, headers FROM sheet_layouts
    WHERE file_id IN (SELECT file_id FROM scanned)
),
routed AS (
    SELECT s.file_id, s.sheet_no, s.sheet_name, s.headers,
           list_sort(coalesce(list(e.entity) FILTER (WHERE list_has_all(s.headers, e.required)), [])) AS candidates
    FROM scanned_sheets s, entity_headers e
    GROUP BY s.file_id, s.sheet_no, s.sheet_name, s.headers
),
verdicts AS (
    SELECT f.file_id, f.file_name,
           CASE WHEN r.n IS NULL THEN 'UNREADABLE'
                WHEN r.first_amb IS NOT NULL AND (r.first_dup IS NULL OR r.first_amb <= r.first_dup) THEN 'AMBIGUOUS_SHEET'
                WHEN r.first_dup IS NOT NULL THEN 'DUPLICATE_ENTITY'
                WHEN len(list_filter(all_e, lambda x: NOT list_contains(coalesce(r.ents, []), x))) > 0 THEN 'MISSING_ENTITY'
           END AS reason,
           list_sort(list_filter(all_e, lambda x: NOT list_contains(coalesce(r.ents, []), x))) AS missing
    FROM scanned f
    CROSS JOIN (SELECT list(entity ORDER BY entity) AS all_e FROM entity_headers) a
    LEFT JOIN (
        SELECT file_id, count(*) AS n,
               min(sheet_no) FILTER (WHERE len(candidates) > 1) AS first_amb,
               min(sheet_no) FILTER (WHERE len(candidates) = 1 AND nth > 1) AS first_dup,
               list(candidates[1]) FILTER (WHERE len(candidates) = 1) AS ents
        FROM (SELECT *, CASE WHEN len(candidates) = 1 THEN
                            row_number() OVER (PARTITION BY file_id, candidates ORDER BY sheet_no) END AS nth
              FROM routed)
        GROUP BY file_id) r USING (file_id)
)
