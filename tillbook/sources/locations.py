"""Factories that open the application source and the warehouse from user-supplied locations."""

import os
from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from tillbook.sources.application import (
    Application,
    DatabaseApplication,
    FrameApplication,
)
from tillbook.sources.database import JDBC_CLASSES, Database
from tillbook.sources.layout import STANDARD_LAYOUT, Layout
from tillbook.sources.tables import read_with_merged_schema
from tillbook.sources.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    FolderWarehouse,
    Warehouse,
)


def open_database(
    spark: SparkSession, url: str, role: str, connections: int
) -> Database:
    """Open the database at a JDBC URL.

    Credentials come from the ``TILLBOOK_<ROLE>_USER`` and ``TILLBOOK_<ROLE>_PASSWORD``
    environment variables, not the command line.
    """
    dialect = url.split(":")[1]
    if dialect not in JDBC_CLASSES:
        raise ValueError(
            f"unsupported database {dialect!r}; use one of {', '.join(JDBC_CLASSES)}"
        )
    env_vars = {
        name: f"TILLBOOK_{role}_{name}".upper() for name in ("user", "password")
    }
    credentials = {
        name: os.environ[key] for name, key in env_vars.items() if key in os.environ
    }
    return Database(spark, url, JDBC_CLASSES[dialect], credentials, connections)


def open_application(
    spark: SparkSession, location: str, connections: int
) -> Application:
    """Open the source of bills at a JDBC URL or a Parquet path."""
    if location.startswith("jdbc:"):
        return DatabaseApplication(
            open_database(spark, location, "application", connections)
        )
    return FrameApplication(read_with_merged_schema(spark, location))


def open_warehouse(
    spark: SparkSession,
    location: str,
    connections: int,
    role: str = "warehouse",
    layout: Layout = STANDARD_LAYOUT,
) -> Warehouse:
    """Open the warehouse at a JDBC URL, in a catalog namespace or in a folder.

    Partitioning and options in a catalog location's query string extend those of ``layout``.
    """
    if location.startswith("jdbc:"):
        return DatabaseWarehouse(
            open_database(spark, location, role, connections), layout
        )
    if location.startswith("catalog:"):
        base_uri, _, query = location.partition("?")
        catalog_args = base_uri.split(":")[1:]
        options = dict(parse_qsl(query))
        partition_by = [
            *layout.partition_by,
            *filter(None, options.pop("partition_by", "").split(",")),
        ]
        layout = Layout(layout.table_names, partition_by, {**layout.options, **options})
        return CatalogWarehouse(spark, *catalog_args, layout=layout)
    return FolderWarehouse(spark, location, layout=layout)
