"""The data dictionary: every warehouse table and column with type, nullability and comments.

Descriptions and comments come from the specifications; column lists and
types come from the tables as stored, so columns that arrived with new
workbook headers (schema drift) appear too, and every table carries its row
count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import Store
from ..specs import (AUDIT_COLUMNS, DIMENSIONS, ENTITIES, ENTITY_NAMES, FACTS, FILE_LEDGER_COLUMNS,
                     LEDGER_COLUMNS, MARTS, QUARANTINE_COLUMNS, Column, schema_of)
from .silver import LEDGER, LINEAGE, QUARANTINE, read_quarantine


@dataclass(frozen=True)
class TableEntry:
    layer: str
    table: str
    description: str
    columns: tuple[Column, ...]
    store_name: str
    versioned: bool

    @property
    def schema(self):
        return schema_of(self.columns)


def catalog() -> list[TableEntry]:
    """Every table the warehouse holds, with where the store keeps it."""
    out = []
    for name in ENTITY_NAMES:
        e = ENTITIES[name]
        cols = tuple(Column(c.header, "string", True, f"Raw text of {c.name}: {c.comment}")
                     for c in e.columns) + AUDIT_COLUMNS
        out.append(TableEntry("bronze", e.bronze_table, f"Raw {e.description.lower()} as sent, one row per sheet row",
                              cols, f"bronze/{e.bronze_table}", False))
    for name in ENTITY_NAMES:
        e = ENTITIES[name]
        lineage = tuple(Column(f.name, f.dataType.simpleString(), True, "Lineage of the winning Bronze row")
                        for f in LINEAGE)
        out.append(TableEntry("silver", e.silver_table, f"Cleansed {e.description.lower()}, latest row per key",
                              e.columns + lineage, e.silver_table, True))
    out.append(TableEntry("silver", "_silver_ledger", "Bronze batches cleansed per entity", LEDGER_COLUMNS,
                          LEDGER, False))
    out.append(TableEntry("silver", "_quarantine", "Rejected Bronze rows with reason", QUARANTINE_COLUMNS,
                          QUARANTINE, False))
    out.append(TableEntry("landing", "_file_ledger", "Outcome of every scanned workbook", FILE_LEDGER_COLUMNS,
                          "_file_ledger", False))
    for d in DIMENSIONS.values():
        out.append(TableEntry("gold", d.name, d.description, d.columns, d.name, True))
    for f in FACTS.values():
        out.append(TableEntry("gold", f.name, f.description, f.columns, f.name, True))
    for name, (desc, cols) in MARTS.items():
        out.append(TableEntry("gold", name, desc, cols, name, True))
    return out


def stored_table(store: Store, entry: TableEntry, bronze: dict[str, DataFrame] | None = None) -> DataFrame:
    """The table as stored (Bronze from the given frames when provided); empty with its schema if absent."""
    if entry.layer == "bronze" and bronze is not None:
        name = next(n for n, e in ENTITIES.items() if e.bronze_table == entry.table)
        return bronze[name]
    if entry.store_name == QUARANTINE:
        return read_quarantine(store)
    if entry.versioned:
        return store.read(entry.store_name, entry.schema)
    if entry.layer == "bronze":
        path = store.path(entry.store_name)
        if store._exists(path):
            return store.spark.read.option("mergeSchema", "true").parquet(path)
        return store.spark.createDataFrame([], entry.schema)
    return store.read_log(entry.store_name, entry.schema)


def data_dictionary(spark: SparkSession, store: Store, bronze: dict[str, DataFrame] | None = None) -> DataFrame:
    rows, counts = [], []
    for entry in catalog():
        table = stored_table(store, entry, bronze)
        declared = {c.name: c for c in entry.columns}
        for pos, f in enumerate(table.schema.fields, start=1):
            c = declared.get(f.name)
            rows.append((entry.layer, entry.table, entry.description, pos, f.name, f.dataType.simpleString(),
                         c.nullable if c else True, c.comment if c else "Not in the specification (schema drift)"))
        counts.append(table.agg(F.count(F.lit(1)).cast("bigint").alias("table_rows")).select(
            F.lit(entry.layer).alias("layer"), F.lit(entry.table).alias("table_name"), "table_rows"))
    meta = spark.createDataFrame(rows, "layer string, table_name string, table_description string, position int, "
                                       "column_name string, data_type string, nullable boolean, comment string")
    sizes = counts[0]
    for c in counts[1:]:
        sizes = sizes.unionByName(c)
    return meta.join(sizes, ["layer", "table_name"], "left").orderBy("layer", "table_name", "position")
