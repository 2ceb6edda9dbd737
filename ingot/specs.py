"""Declarative description of the sales warehouse.

Every entity is described once: the workbook header it arrives under, the
cleansed column it becomes, its Spark type, whether the header must be present
for a sheet to be recognised (``header_required``), whether the value must be
present after cleansing (``value_required``) and a human comment.  The two
"required" flags differ on purpose: a customer sheet must carry a ContactName
header, but an empty contact is a legal value.

Dimensions and facts are described the same way, so table creation, the data
dictionary and the jobs all read one source of truth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
}


def parse_type(name: str) -> T.DataType:
    """Spark type for the type names used in the specs (no session needed)."""
    name = name.strip().lower()
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    if name.startswith("decimal(") and name.endswith(")"):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    if name.startswith("array<") and name.endswith(">"):
        return T.ArrayType(parse_type(name[len("array<"):-1]))
    raise ValueError(f"unknown column type {name!r}")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    nullable: bool = True
    comment: str = ""
    header: str | None = None
    header_required: bool = False
    value_required: bool = False

    @property
    def spark_type(self) -> T.DataType:
        return parse_type(self.dtype)


@dataclass(frozen=True)
class Entity:
    """One workbook entity: its Bronze table, its cleansed table and its key."""

    name: str
    description: str
    keys: tuple[str, ...]
    columns: tuple[Column, ...]

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def headers(self) -> list[str]:
        return [c.header for c in self.columns]

    @property
    def required_headers(self) -> list[str]:
        return [c.header for c in self.columns if c.header_required]

    @property
    def required_values(self) -> list[str]:
        return [c.name for c in self.columns if c.value_required]

    @property
    def key_headers(self) -> list[str]:
        by_name = {c.name: c.header for c in self.columns}
        return [by_name[k] for k in self.keys]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def silver_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, not c.value_required, {"comment": c.comment})
             for c in self.columns])


def _c(header, name, dtype, hv="", comment=""):
    """Shorthand: ``hv`` holds 'H' when the header is required, 'V' when the value is."""
    return Column(name=name, dtype=dtype, nullable="V" not in hv, comment=comment, header=header,
                  header_required="H" in hv, value_required="V" in hv)


ENTITIES: dict[str, Entity] = {e.name: e for e in [
    Entity("categories", "Product categories (product lines)", ("category_id",), (
        _c("CategoryID", "category_id", "int", "HV", "Category identifier"),
        _c("CategoryName", "category_name", "string", "HV", "Category name"),
        _c("Description", "description", "string", "", "Free-text description"),
    )),
    Entity("customers", "Customer master data", ("customer_id",), (
        _c("CustomerID", "customer_id", "int", "HV", "Customer identifier"),
        _c("CompanyName", "company_name", "string", "HV", "Company name"),
        _c("ContactName", "contact_name", "string", "H", "Contact person"),
        _c("City", "city", "string", "H", "City"),
        _c("Country", "country", "string", "HV", "Country"),
        _c("DivisionID", "division_id", "int", "HV", "Division (sales region) of the customer"),
        _c("Address", "address", "string", "", "Street address"),
        _c("Fax", "fax", "string", "", "Fax number"),
        _c("Phone", "phone", "string", "", "Phone number"),
        _c("PostalCode", "postal_code", "string", "", "Postal code"),
        _c("StateProvince", "state_province", "string", "", "State or province"),
    )),
    Entity("divisions", "Sales divisions (regions)", ("division_id",), (
        _c("DivisionID", "division_id", "int", "HV", "Division identifier"),
        _c("DivisionName", "division_name", "string", "HV", "Division (region) name"),
    )),
    Entity("order_details", "Order lines", ("order_id", "line_no"), (
        _c("OrderID", "order_id", "int", "HV", "Order the line belongs to"),
        _c("LineNo", "line_no", "int", "HV", "Line number within the order"),
        _c("ProductID", "product_id", "int", "HV", "Product sold"),
        _c("Quantity", "quantity", "int", "HV", "Quantity sold"),
        _c("UnitPrice", "unit_price", "decimal(10,4)", "HV", "Unit price at order time"),
        _c("Discount", "discount", "decimal(3,2)", "", "Discount fraction, 0 to 1"),
    )),
    Entity("orders", "Order headers", ("order_id",), (
        _c("OrderID", "order_id", "int", "HV", "Order identifier"),
        _c("OrderDate", "order_date", "date", "HV", "Order date"),
        _c("CustomerID", "customer_id", "int", "HV", "Ordering customer"),
        _c("EmployeeID", "employee_id", "int", "V", "Employee who took the order"),
        _c("ShipperID", "shipper_id", "int", "V", "Shipper of the order"),
        _c("Freight", "freight", "decimal(10,2)", "", "Freight charged for the order"),
    )),
    Entity("products", "Product master data", ("product_id",), (
        _c("ProductID", "product_id", "int", "HV", "Product identifier"),
        _c("ProductName", "product_name", "string", "HV", "Product name"),
        _c("SupplierID", "supplier_id", "int", "H", "Supplier identifier"),
        _c("CategoryID", "category_id", "int", "HV", "Category (product line)"),
        _c("QuantityPerUnit", "quantity_per_unit", "int", "", "Items per packaging unit"),
        _c("UnitCost", "unit_cost", "decimal(10,4)", "HV", "Unit cost"),
        _c("UnitPrice", "unit_price", "decimal(10,4)", "HV", "List unit price"),
        _c("UnitsInStock", "units_in_stock", "int", "", "Units in stock"),
        _c("UnitsOnOrder", "units_on_order", "int", "", "Units on order"),
    )),
    Entity("shipments", "Shipped order lines", ("order_id", "line_no"), (
        _c("OrderID", "order_id", "int", "HV", "Order shipped"),
        _c("LineNo", "line_no", "int", "HV", "Line shipped"),
        _c("ShipperID", "shipper_id", "int", "HV", "Shipper carrying the line"),
        _c("CustomerID", "customer_id", "int", "HV", "Receiving customer"),
        _c("ProductID", "product_id", "int", "V", "Product shipped"),
        _c("EmployeeID", "employee_id", "int", "HV", "Employee responsible"),
        _c("ShipmentDate", "shipment_date", "date", "HV", "Date the line shipped"),
    )),
    Entity("shippers", "Shipping companies", ("shipper_id",), (
        _c("ShipperID", "shipper_id", "int", "HV", "Shipper identifier"),
        _c("CompanyName", "company_name", "string", "HV", "Shipper company name"),
    )),
]}

ENTITY_NAMES: list[str] = sorted(ENTITIES)

# Bronze audit columns stamped on every ingested row.
AUDIT_COLUMNS = (
    Column("_source_file", "string", False, "Base name of the workbook the row came from"),
    Column("_row_no", "bigint", False, "Row number in the sheet; the header is row 1"),
    Column("_ingested_at", "timestamp", False, "When the batch was ingested (UTC)"),
    Column("_batch_id", "string", False, "Identifier of the ingestion batch (one per workbook)"),
)
AUDIT_NAMES = [c.name for c in AUDIT_COLUMNS]


@dataclass(frozen=True)
class Dimension:
    """A Gold dimension.  ``tracked`` non-empty means type-2 history."""

    name: str
    description: str
    natural_key: str
    source_entity: str | None
    columns: tuple[Column, ...]
    surrogate_key: str | None = None
    tracked: tuple[str, ...] = ()

    @property
    def is_scd2(self) -> bool:
        return bool(self.tracked)

    @property
    def attributes(self) -> list[str]:
        return [c.name for c in self.columns if c.name not in (self.natural_key, self.surrogate_key)
                and c.name not in SCD2_NAMES]


SCD2_COLUMNS = (
    Column("valid_from", "timestamp", False, "Load time at which this version became valid"),
    Column("valid_to", "timestamp", True, "Load time at which the next version replaced it; NULL while current"),
    Column("is_current", "boolean", False, "True for the version in force now"),
)
SCD2_NAMES = [c.name for c in SCD2_COLUMNS]


def _d(name, dtype, nullable=True, comment=""):
    return Column(name=name, dtype=dtype, nullable=nullable, comment=comment)


DIMENSIONS: dict[str, Dimension] = {d.name: d for d in [
    Dimension("dim_customers", "Customer history (type 2), with division", "customer_id", "customers", (
        _d("customer_sk", "bigint", False, "Surrogate key of the customer version"),
        _d("customer_id", "int", False, "Customer natural key"),
        _d("company_name", "string", False, "Company name"),
        _d("contact_name", "string", True, "Contact person"),
        _d("division_id", "int", False, "Division (region)"),
        _d("city", "string", True, "City"),
        _d("country", "string", False, "Country"),
    ) + SCD2_COLUMNS, "customer_sk", ("company_name", "contact_name", "division_id", "city", "country")),
    Dimension("dim_products", "Product history (type 2), with category", "product_id", "products", (
        _d("product_sk", "bigint", False, "Surrogate key of the product version"),
        _d("product_id", "int", False, "Product natural key"),
        _d("product_name", "string", False, "Product name"),
        _d("category_id", "int", False, "Category (product line)"),
        _d("quantity_per_unit", "int", True, "Items per packaging unit"),
    ) + SCD2_COLUMNS, "product_sk", ("product_name", "category_id", "quantity_per_unit")),
    Dimension("dim_shippers", "Shipper history (type 2) with an Unknown member", "shipper_id", "shippers", (
        _d("shipper_sk", "bigint", False, "Surrogate key of the shipper version"),
        _d("shipper_id", "int", False, "Shipper natural key; -1 is the Unknown member"),
        _d("company_name", "string", False, "Shipper company name"),
    ) + SCD2_COLUMNS, "shipper_sk", ("company_name",)),
    Dimension("dim_category", "Product categories, overwritten in place", "category_id", "categories", (
        _d("category_id", "int", False, "Category identifier"),
        _d("category_name", "string", False, "Latest category name"),
    )),
    Dimension("dim_division", "Divisions (regions), overwritten in place", "division_id", "divisions", (
        _d("division_id", "int", False, "Division identifier"),
        _d("division_name", "string", False, "Latest division name"),
    )),
    Dimension("dim_date", "Calendar over the order history", "date_id", None, (
        _d("date_id", "int", False, "Date as yyyyMMdd"),
        _d("full_date", "date", False, "The date"),
        _d("year", "int", False, "Calendar year"),
        _d("quarter", "int", False, "Quarter, 1 to 4"),
        _d("month", "int", False, "Month, 1 to 12"),
        _d("month_name", "string", False, "English month name"),
        _d("week", "int", False, "ISO-8601 week number"),
        _d("day_of_week", "string", False, "English day name"),
        _d("day", "int", False, "Day of month"),
        _d("is_weekend", "boolean", False, "Saturday or Sunday"),
        _d("is_first_day_of_month", "boolean", False, "First day of its month"),
        _d("is_last_day_of_month", "boolean", False, "Last day of its month"),
    )),
]}

# The Unknown member of the shipper dimension: orders whose shipper is not defined point here.
UNKNOWN_SHIPPER_ID = -1
UNKNOWN_SHIPPER_NAME = "Unknown Shipper"


@dataclass(frozen=True)
class Fact:
    name: str
    description: str
    grain: tuple[str, ...]
    columns: tuple[Column, ...]


FACTS: dict[str, Fact] = {f.name: f for f in [
    Fact("fact_orders", "One row per order with customer, shipper and date keys and freight", ("order_id",), (
        _d("order_id", "int", False, "Order identifier"),
        _d("customer_sk", "bigint", True, "Current customer version; NULL if the customer is unknown"),
        _d("shipper_sk", "bigint", True, "Current shipper version, or the Unknown member"),
        _d("date_id", "int", False, "Order date as yyyyMMdd"),
        _d("order_date", "date", False, "Order date"),
        _d("freight", "decimal(10,2)", True, "Freight charged"),
    )),
    Fact("fact_order_lines", "One row per order line with revenue, cost and margin", ("order_id", "line_no"), (
        _d("order_id", "int", False, "Order identifier"),
        _d("line_no", "int", False, "Line number"),
        _d("product_sk", "bigint", True, "Current product version; NULL if unknown"),
        _d("quantity", "int", False, "Quantity"),
        _d("unit_price", "decimal(10,4)", True, "Unit price at order time"),
        _d("unit_cost", "decimal(10,4)", True, "Current unit cost of the product"),
        _d("discount", "decimal(3,2)", True, "Discount fraction"),
        _d("revenue", "decimal(12,2)", True, "quantity x unit_price x (1 - discount)"),
        _d("cost", "decimal(12,2)", True, "quantity x unit_cost"),
        _d("margin", "decimal(12,2)", True, "Unrounded revenue minus unrounded cost"),
    )),
    Fact("fact_shipments", "One row per shipped line with shipper and shipment date keys", ("order_id", "line_no"), (
        _d("order_id", "int", False, "Order identifier"),
        _d("line_no", "int", False, "Line number"),
        _d("shipper_sk", "bigint", True, "Current shipper version; NULL if the shipper is unknown"),
        _d("shipment_date_id", "int", False, "Shipment date as yyyyMMdd"),
        _d("shipment_date", "date", False, "Shipment date"),
    )),
]}


# Control tables of the cleansing layer.
LEDGER_COLUMNS = (
    _d("table_name", "string", False, "Entity the batch was cleansed for"),
    _d("batch_id", "string", False, "Bronze batch"),
    _d("ingested_at", "timestamp", True, "Ingestion time of the batch"),
    _d("processed_at", "timestamp", True, "When the cleansing run processed it"),
    _d("rows_merged", "bigint", True, "Keys whose winning cleansed row came from this batch"),
    _d("status", "string", False, "SUCCESS once the batch is merged"),
)
QUARANTINE_COLUMNS = (
    _d("table_name", "string", False, "Entity of the rejected row"),
    _d("batch_id", "string", True, "Bronze batch of the row"),
    _d("row_no", "bigint", True, "Sheet row number of the row"),
    _d("error_type", "string", False, "MISSING_VALUE or CAST_FAILURE"),
    _d("missing_columns", "array<string>", True, "Required columns that were NULL"),
    _d("raw_data", "string", True, "The row's raw cells and source file as JSON"),
    _d("rejected_at", "timestamp", True, "When the row was rejected"),
)
FILE_LEDGER_COLUMNS = (
    _d("file_id", "bigint", False, "Landed file"),
    _d("file_name", "string", False, "Base name"),
    _d("outcome", "string", False, "processed or failed"),
    _d("reason", "string", True, "Why the file failed"),
    _d("batch_id", "string", True, "Batch the file became"),
    _d("recorded_at", "timestamp", True, "When the outcome was recorded"),
)


def schema_of(columns) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.spark_type, c.nullable, {"comment": c.comment})
                         for c in columns])



MARTS: dict[str, tuple[str, tuple[Column, ...]]] = {
    "sales_by_month": ("Monthly sales per customer version, division and category", (
        _d("date_id", "int", False, "First day of the month as yyyyMMdd"),
        _d("customer_sk", "bigint", False, "Current customer version"),
        _d("division_id", "int", False, "Division of the customer"),
        _d("category_id", "int", False, "Category of the product"),
        _d("total_revenue", "decimal(14,2)", True, "Summed line revenue"),
        _d("total_cost", "decimal(14,2)", True, "Summed line cost"),
        _d("total_margin", "decimal(14,2)", True, "Summed line margin"),
    )),
    "customer_growth_by_month": ("Monthly new, active and year-to-date new customers", (
        _d("date_id", "int", False, "First day of the month as yyyyMMdd"),
        _d("new_customers", "bigint", False, "Customers whose first month with sales this is"),
        _d("active_customers", "bigint", False, "Distinct customers with sales this month"),
        _d("ytd_customers", "bigint", False, "Running sum of new customers within the year"),
    )),
}
