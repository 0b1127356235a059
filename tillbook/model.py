"""The data model: tables for all stores, accessed by name and conformed to their declared schemas."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators.frames import union_all
from tillbook.schema import COLUMNS, LOOKUP_TABLES, REMOVED_ROWS, ROW_KEY, STORE_TABLES
from tillbook.session import apply_default_conf

# A new installation may not have these yet. Any other missing table is an error.
_OPTIONAL_TABLES = (*STORE_TABLES, REMOVED_ROWS, "app_users", "user_stores")


class MissingTableError(LookupError):
    """Raised when a required table is not found."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase and trim column names, which store databases return padded and in uppercase."""
    names = [name.strip().lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast `df` to the schema of `table`, adding missing columns as null and keeping extra ones."""
    missing_cols = COLUMNS[table].keys() - set(df.columns)
    if cols_to_rename := [
        name for name in df.columns if name.strip().lower() in missing_cols
    ]:
        df = df.withColumnsRenamed(
            {name: name.strip().lower() for name in cols_to_rename}
        )
    actual_types = dict(df.dtypes)
    casts = {
        name: (col(name) if name in actual_types else lit(None)).cast(data_type)
        for name, data_type in COLUMNS[table].items()
        if actual_types.get(name) != data_type
    }
    return df.withColumns(casts) if casts else df


class Model:
    """A catalog of tables. A missing store table reads as empty, and a missing column as null.

    `loader(table, whole)` returns the raw table, or None if it does not exist; it may omit
    undeclared columns unless `whole` is true. Tables load lazily, so a job opens only those it reads.
    """

    def __init__(
        self, spark: SparkSession, loader: Callable[[str, bool], DataFrame | None]
    ):
        self.spark = spark
        self._find = cache(loader)

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> "Model":
        """Create a model from a mapping of table names to DataFrames."""
        return cls(apply_default_conf(spark), lambda *_: None).with_tables(tables)

    def __contains__(self, table: str) -> bool:
        return self._find(table, False) is not None

    def __getitem__(self, table: str) -> DataFrame:
        """Return only the declared columns, so store-specific columns cannot collide in a join."""
        df = self._conformed(table, whole=False)
        return (
            df if df.columns == list(COLUMNS[table]) else df.selectExpr(*COLUMNS[table])
        )

    def whole(self, table: str) -> DataFrame:
        """Return both declared and undeclared columns, for jobs that write the table back."""
        return self._conformed(table, whole=True)

    def _conformed(self, table: str, whole: bool) -> DataFrame:
        df = self._find(table, whole)
        if df is None and table not in _OPTIONAL_TABLES:
            raise MissingTableError(f"The table {table!r} was not found")
        return conform_to_schema(
            self.spark.range(0).drop("id") if df is None else df, table
        )

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Model":
        """Return a new model with the given tables overridden."""

        def load_table(table: str, whole: bool) -> DataFrame | None:
            if table == "lookups" and tables.keys() & LOOKUP_TABLES:
                return None
            return tables[table] if table in tables else self._find(table, whole)

        return Model(self.spark, load_table)

    def row_keys(self) -> DataFrame:
        """Return the table name and key of every store table row, scanning a shared `lookups` once."""
        shared_tables = (
            LOOKUP_TABLES if "lookups" in self and LOOKUP_TABLES[0] in self else ()
        )
        dfs = (
            [self["lookups"].filter(col("table_name").isin(*shared_tables))]
            if shared_tables
            else []
        )
        standalone_tables = (
            table for table in STORE_TABLES if table not in shared_tables
        )
        dfs += [
            self[table].withColumn("table_name", lit(table))
            for table in standalone_tables
        ]
        return union_all(df.select("table_name", *ROW_KEY) for df in dfs)

    def active_stores(self) -> DataFrame:
        """Return the `tenant_id` of each active store."""
        return self["stores"].filter("active").select("tenant_id")

    def only_active(self, df: DataFrame) -> DataFrame:
        """Filter `df` to active stores.

        Apply this after aggregating. If the store list is small enough to broadcast, Spark pushes
        the filter down to the scan; otherwise, only the aggregates are shuffled by store.
        """
        return df.join(self.active_stores(), "tenant_id", "left_semi")

    def of_store(self, tenant_id: str) -> dict[str, DataFrame]:
        """Return the twelve store tables, filtered to one tenant."""
        tenant_filter = col("tenant_id") == tenant_id
        return {
            table: self.whole(table).filter(tenant_filter) for table in STORE_TABLES
        }

    def gaps(self) -> list[str]:
        """List missing store tables and columns, as `table` or `table.column`."""
        missing = []
        for table in STORE_TABLES:
            if table in self:
                actual_cols = normalize_column_names(self._find(table, True)).columns
                missing += [
                    f"{table}.{name}"
                    for name in COLUMNS[table]
                    if name not in actual_cols
                ]
            else:
                missing.append(table)
        return missing
