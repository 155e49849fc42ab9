"""Several small tables published as one set: readers find all old ones or all new ones.

The tables are views over one catalog table, which points at the folder of the current set.
A new set is written to a folder of its own, one table after the other or side by side;
pointing the catalog table at it is a single step at the end.  A stop before that step leaves
the old set as it was, and the unfinished folder is never read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from blotter.sinks.folders import write_parquet
from blotter.sinks.tables import ensure_database, new_version

SET_TABLE = "published_set"
_MEMBER = "set_member"


def _set_schema(tables: dict[str, DataFrame]) -> StructType:
    """All columns of the tables, and which table a row belongs to."""
    columns = {field.name: StructField(field.name, field.dataType) for df in tables.values() for field in df.schema}
    return StructType([StructField(_MEMBER, StringType()), *columns.values()])


def publish_set(spark: SparkSession, tables: dict[str, DataFrame], database: str, tables_base: str, at_once: int = 5) -> None:
    """Make ``database.<name>`` show the rows of each of ``tables``, all from the same moment on.

    Columns that share a name must share a type.  ``at_once`` tables are written side by
    side.  Tables computed from the current set may be passed.  A set whose tables or
    columns differ from the current one's cannot take its place under the same database.
    """
    schema = _set_schema(tables)
    folder = new_version(tables_base, SET_TABLE)

    def write(name: str) -> None:
        own = tables[name]
        write_parquet(own.select(F.lit(name).alias(_MEMBER), *[
            F.col(f.name) if f.name in own.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema[1:]]),
            f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        written = [pool.submit(inheritable_thread_target(spark)(write), name) for name in tables]
        try:
            for one in written:
                one.result()
        finally:
            for one in written:
                one.cancel()

    ensure_database(spark, database)
    current = f"`{database}`.`{SET_TABLE}`"
    if spark.catalog.tableExists(current):
        if [f.simpleString() for f in spark.table(current).schema] != [f.simpleString() for f in schema]:
            raise ValueError(f"the tables differ from those published in {database}")
        spark.sql(f"ALTER TABLE {current} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(current)
    else:
        spark.catalog.createTable(current, path=folder, source="parquet", schema=schema, recursiveFileLookup="true")
    for name, df in tables.items():
        if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
            columns = ", ".join(f"`{c}`" for c in df.columns)
            spark.sql(f"CREATE VIEW `{database}`.`{name}` AS SELECT {columns} FROM {current} WHERE {_MEMBER} = '{name}'")
