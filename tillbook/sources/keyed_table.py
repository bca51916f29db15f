"""A merge-on-read Parquet table with atomic upserts and deletes by key.

Plain Parquet has no ``MERGE``, so each change is committed as a numbered folder that adds a
*layer* to the affected partitions. Reads resolve each key to the latest layer that contains it.
Changes are atomic, have a cost proportional to their size, and never modify existing files. A
partition with one layer is read with a plain scan; one with too many is compacted into one layer.
"""

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import BooleanType, IntegerType, StructType

from tillbook.operators.skew import join_per_key
from tillbook.schemas import build_schema
from tillbook.sources.folders import (
    drafting,
    list_entries,
    read_file,
    read_parquet,
    write_file,
)

IDS_PER_PARTITION = 2**22

# Each commit folder has a manifest of every partition's layers as of that commit, oldest first.
_LAYERS_FILE = "_layers.json"
_Layers = dict[str, list[str]]


def partition_by_id_range(column: str) -> str:
    """Return a SQL expression that partitions by id range, labeling each with one of its ids."""
    return f"{column} DIV {IDS_PER_PARTITION} * {IDS_PER_PARTITION}"


def partition_by_month(column: str) -> str:
    """Return a SQL expression that partitions by month, mapping dates outside 2000-2099 to 0."""
    return f"if(year({column}) DIV 100 = 20, year({column}) * 100 + month({column}), 0)"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table under ``path`` with any number of rows per non-null ``key``.

    ``part`` is the partition expression: SQL that derives an integer from key columns. It must
    never change for an existing table.

    ``lists_keys`` requires every change to list all of its keys in ``clear``, including those of
    the rows it writes. Reads then take the changed keys from these tombstones and scan the data
    rows only once.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    part: str = "0"
    max_layers: int = 8
    lists_keys: bool = False

    def read(
        self, matching: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later changes.

        ``near`` prunes the scan to the partitions that its rows map to. ``matching`` filters the
        rows with a semi join on all of its columns, immediately after the scan.
        """
        layers = self._layers()
        if near is not None and len(layers) > 1:
            partitions = {
                f"part={value}"
                for (value,) in near.selectExpr(self.part).distinct().collect()
            }
            layers = {
                partition: layers[partition] for partition in partitions & layers.keys()
            }
        return self._merged(layers, matching)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._folders()

    def has_change(self, change_id: int | str) -> bool:
        """Return whether the change has already been applied."""
        return bool(self._folders_of(change_id))

    def replace(
        self, df: DataFrame, change_id: int | str, clear: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows whose keys appear in ``df`` or ``clear``.

        Idempotent per ``change_id``: reapplying a change is a no-op. Always returns the rows that
        the change stored, so a downstream table can be derived from them across restarts.
        """
        if self.lists_keys and clear is None:
            raise ValueError(
                f"a change to {self.path} must name all of its keys in `clear`"
            )
        if not self.has_change(change_id):
            layers = self._add_folder(f"change-{change_id}", df, self._layers(), clear)
            self._rewrite(
                [
                    partition
                    for partition, folders in layers.items()
                    if len(folders) > self.max_layers
                ]
            )
        return self._rows(self._scan(self._folders_of(change_id)))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self._add_folder("snapshot", df, {})

    def compact(self) -> None:
        """Compact partitions with multiple layers, so that reading the table is a plain scan."""
        self._rewrite(
            [
                partition
                for partition, folders in self._layers().items()
                if len(folders) > 1
            ]
        )

    def superseded_folders(self) -> list[str]:
        """Return the paths that reads no longer need, for a retention policy to expire."""
        live_paths, superseded = set(_get_layer_paths(self._layers())), []
        for folder in self._folders()[:-1]:
            paths = {
                f"{folder}/{partition}"
                for partition in list_entries(self.spark, f"{self.path}/{folder}")
            }
            superseded += sorted(paths - live_paths) if paths & live_paths else [folder]
        return [f"{self.path}/{name}" for name in superseded]

    def _folders(self) -> list[str]:
        return list_entries(self.spark, self.path)

    def _folders_of(self, change_id: int | str) -> list[str]:
        return [
            name
            for name in self._folders()
            if name.partition("-")[2] == f"change-{change_id}"
        ]

    def _layers(self) -> _Layers:
        if folders := self._folders():
            return json.loads(
                read_file(self.spark, f"{self.path}/{folders[-1]}/{_LAYERS_FILE}")
            )
        return {}

    def _merged(self, layers: _Layers, matching: DataFrame | None = None) -> DataFrame:
        def filter_matching(df: DataFrame) -> DataFrame:
            if matching is None or not set(matching.columns) <= set(df.columns):
                return df
            return join_per_key(df, matching.distinct(), matching.columns, "left_semi")

        uncompacted = {
            partition: folders
            for partition, folders in layers.items()
            if len(folders) > 1
        }
        compacted = {
            partition: folders
            for partition, folders in layers.items()
            if len(folders) == 1
        }
        compacted_df = self._rows(
            filter_matching(self._scan(_get_layer_paths(compacted)))
        )
        if not uncompacted:
            return compacted_df
        changes = self._scan(
            _get_layer_paths(
                {partition: folders[1:] for partition, folders in uncompacted.items()}
            )
        )
        if self.lists_keys:
            changes = changes.filter("NOT _is_row")
        changes_by_key = filter_matching(changes.select(*self.key, "_number")).groupBy(
            *self.key
        )
        latest_versions = changes_by_key.agg(F.max("_number").alias("_latest"))
        joined = join_per_key(
            filter_matching(self._scan(_get_layer_paths(uncompacted))),
            latest_versions,
            self.key,
            "left",
        )
        return compacted_df.union(
            self._rows(joined.filter("_latest IS NULL OR _latest = _number"))
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        storage_schema = build_schema(
            self.schema, _is_row=BooleanType(), _number=IntegerType()
        )
        return read_parquet(
            self.spark, storage_schema, *[f"{self.path}/{path}" for path in paths]
        )

    def _rows(self, layer_df: DataFrame) -> DataFrame:
        return layer_df.filter("_is_row").select(*self.schema.names)

    def _rewrite(self, partitions: Collection[str]) -> None:
        if partitions:
            layers = self._layers()
            merged_df = self._merged(
                {partition: layers.pop(partition) for partition in partitions}
            )
            self._add_folder("compaction", merged_df, layers)

    def _add_folder(
        self,
        label: str,
        df: DataFrame,
        base_layers: _Layers,
        clear: DataFrame | None = None,
    ) -> _Layers:
        """Commit a new layer on top of ``base_layers`` and return the updated manifest."""
        folders = self._folders()
        version = int(folders[-1].partition("-")[0]) + 1 if folders else 0
        layer_df = df.select(*self.schema.names, lit(True).alias("_is_row"))
        if clear is not None:
            tombstones = clear.select(*self.key, lit(False).alias("_is_row"))
            layer_df = layer_df.unionByName(tombstones, allowMissingColumns=True)
        layer_df = layer_df.withColumns(
            {"_number": lit(version), "part": expr(self.part)}
        )
        folder = f"{version:09d}-{label}"
        with drafting(self.spark, f"{self.path}/{folder}") as staging_path:
            layer_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                staging_path
            )
            updated_layers = {
                partition: [*base_layers.get(partition, []), folder]
                for partition in list_entries(self.spark, staging_path)
            }
            write_file(
                self.spark,
                f"{staging_path}/{_LAYERS_FILE}",
                json.dumps(base_layers | updated_layers).encode(),
            )
        return base_layers | updated_layers


def _get_layer_paths(layers: _Layers) -> list[str]:
    return [
        f"{folder}/{partition}"
        for partition, folders in layers.items()
        for folder in folders
    ]
