"""Register stored tables and views in the catalog so that analysts can query them with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.quoting import quote_identifier, quote_literal
from ordermart.operators.sets import union_all
from ordermart.sources.tables import PartitionedTable, StoredTable

_LAYER_PROPERTY = "quality"


class Namespace:
    """A schema in the session catalog, named ``schema`` or ``catalog.schema``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = ".".join(quote_identifier(part) for part in name.split("."))

    def qualified(self, dataset: str) -> str:
        return f"{self.name}.{quote_identifier(dataset)}"

    def create(self, location: str) -> None:
        """Create the schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {quote_literal(location)}"
        )

    def publish_table(self, table: StoredTable, layer: str, comment: str) -> None:
        """Create or update the catalog entry for this table version. The table stays queryable throughout."""
        name = self.qualified(table.name)
        schema = table.schema().toNullable()
        path = quote_literal(table.data_path())
        is_partitioned = isinstance(table, PartitionedTable)
        if self.spark.catalog.tableExists(name):
            existing_columns = self.spark.table(name).columns
            if new_fields := [
                field for field in schema if field.name not in existing_columns
            ]:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
                )
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {path}")
        else:
            storage_clause = "OPTIONS (recursiveFileLookup true)"
            if is_partitioned:
                storage_clause = f"PARTITIONED BY ({table.partitioning.name} int)"
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {storage_clause} LOCATION {path} "
                f"COMMENT {quote_literal(comment)} TBLPROPERTIES ({_LAYER_PROPERTY} = {quote_literal(layer)})"
            )
        if is_partitioned:
            self._publish_partitions(name, table)

    def _publish_partitions(self, name: str, table: PartitionedTable) -> None:
        existing_specs = {
            row.partition for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        paths = {
            f"{table.partitioning.name}={value}": quote_literal(
                f"{table.root.path}/{folder}"
            )
            for value, folder in table.partitions().items()
        }
        if add_clause := " ".join(
            f"PARTITION ({spec}) LOCATION {paths[spec]}"
            for spec in paths.keys() - existing_specs
        ):
            self.spark.sql(f"ALTER TABLE {name} ADD {add_clause}")
        for spec in existing_specs & paths.keys():
            self.spark.sql(
                f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {paths[spec]}"
            )
        # The table is external, so dropping a partition does not delete its files.
        if drop_clause := ", ".join(
            f"PARTITION ({spec})" for spec in existing_specs - paths.keys()
        ):
            self.spark.sql(f"ALTER TABLE {name} DROP {drop_clause}")

    def publish_view(self, view: str, query: str, comment: str) -> None:
        """Create or replace a view defined by ``query``."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} COMMENT {quote_literal(comment)} AS {query}"
        )

    def inventory(self) -> DataFrame:
        """List the schema's tables and views with dataset_name, kind, quality, description and row_count."""
        summary_dfs = []
        for entry in self.spark.catalog.listTables(self.name):
            if entry.isTemporary:
                continue
            name = self.qualified(entry.name)
            properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            metadata = {
                "dataset_name": entry.name,
                "kind": "view" if entry.tableType == "VIEW" else "table",
                "quality": properties.get(_LAYER_PROPERTY),
                "description": entry.description,
            }
            columns = [
                F.lit(value).cast("string").alias(column)
                for column, value in metadata.items()
            ]
            summary_dfs.append(
                self.spark.table(name).select(*columns, F.count("*").alias("row_count"))
            )
        return union_all(summary_dfs)
