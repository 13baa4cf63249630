"""Parquet tables with atomic, manifest-based commits.

Overwriting a directory deletes the old rows before the new ones exist, and a dynamic partition
overwrite cannot empty a partition. Each load therefore writes its files to a new directory and then
publishes a small manifest that lists the active directories::

    <warehouse>/<table>/loads/<id>/rows      the rows of one load, partitioned by season for most tables
    <warehouse>/<table>/loads/<id>/slices    the keys of the slices (logical partitions) that it replaces
    <warehouse>/<table>/manifests/0000000007.json

Files are never deleted or modified in place. Concurrent writers to a table are not supported.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    raise_error,
)
from pyspark.sql.types import StructType

from hoopworth.operators.relational import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    skew_aware_join,
    union_all,
)
from hoopworth.scratch import materialize_and_count, new_scratch_path, write_and_count
from hoopworth.session import run_in_parallel
from hoopworth.storage import Folder

log = logging.getLogger(__name__)

# Recent loads are compacted once readers would have to merge more than this many.
MAX_LOADS = 16
# Up to this many requested slices are also pushed down as scan filters, to enable file skipping.
MAX_PUSHDOWN_SLICES = 1_000
# Estimated size of one slice's keys, used to decide whether to broadcast a list of slices.
SLICE_BYTES = 64


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns (excluding ``updated_at``), and the slice keys by which rows are replaced.

    With ``by_season``, the table is partitioned by season, clustered by league, then sorted by ``sorted_by``.
    """

    name: str
    columns: str
    slice_keys: tuple[str, ...] = ()
    required: str | None = None
    by_season: bool = False
    sorted_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The full table schema, including ``updated_at``."""
        return StructType.fromDDL(f"{self.columns}, updated_at timestamp")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Validate column types, add ``updated_at`` if missing, and enforce that the ``required`` column is not null."""
        if "updated_at" not in rows.columns:
            rows = rows.withColumn("updated_at", current_timestamp())
        schema = self.schema
        actual_types = dict(rows.dtypes)
        for field in schema:
            if actual_types.get(field.name) != (
                expected_type := field.dataType.simpleString()
            ):
                raise TypeError(
                    f"{self.name}.{field.name} must be {expected_type}, not {actual_types.get(field.name, 'absent')}"
                )
        if name := self.required:
            rows = rows.withColumn(
                name,
                coalesce(name, raise_error(f"{self.name}.{name} must not be null")),
            )
        return rows.selectExpr(*schema.names)


class Warehouse:
    """A directory of tables. Defaults to a shared scratch directory that is deleted when Spark exits.

    The ``before_publish`` hook is called with a table's name and its newly written rows. It can raise
    to block the commit of a load that fails validation.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        before_publish: Callable[[str, DataFrame], None] | None = None,
    ):
        self.spark = spark
        self.location = location or new_scratch_path(spark)
        self.before_publish = before_publish

    def __getitem__(self, spec: TableSpec) -> "Table":
        return Table(self, spec)


class Table:
    """A single warehouse table.

    Every write returns the number of rows written. A write with the same ``run_id`` as the latest
    commit is a no-op, which makes it idempotent for a restarted job or replayed batch.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._spark = warehouse.spark
        self._before_publish = warehouse.before_publish
        self._spec = spec
        self._schema = spec.schema
        self._location = f"{warehouse.location}/{spec.name}"
        self._manifests = Folder(self._spark, f"{self._location}/manifests")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest()["version"] > 0

    def is_whole(self) -> bool:
        """Return whether the table has ever had a full overwrite. If not, it only covers the slices it has loaded."""
        manifest = self._manifest()
        return manifest.get("whole", manifest["version"] > 0)

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._manifest()["version"]

    def read(
        self, predicate: Column | None = None, over: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame.

        ``predicate`` is a filter on slice keys, pushed down to every scan. ``over`` provides base rows for the
        slices that no load has replaced.
        """
        loads = self._manifest()["loads"]
        if over is None and not loads:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self._schema
            )
            return self._spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return self._combined(loads, predicate, over)

    def read_slices(self, slices: DataFrame, exact: bool = True) -> DataFrame:
        """Read the table semi-joined to ``slices`` on all of its columns, which must be slice keys.

        Callers that join on these keys anyway can pass ``exact=False`` to avoid a shuffle. In that case,
        all rows are returned if ``slices`` is too large to broadcast.
        """
        slices, predicate = slices.distinct(), lit(True)
        if not exact:
            slices, n_slices = materialize_and_count(slices)
            if n_slices * SLICE_BYTES > BROADCAST_THRESHOLD_BYTES:
                return self.read()
            slices = broadcast(slices)
        if (
            len(slice_rows := slices.limit(MAX_PUSHDOWN_SLICES + 1).collect())
            <= MAX_PUSHDOWN_SLICES
        ):
            for name in slices.columns:
                values = {row[name] for row in slice_rows}
                predicate &= col(name).isin(*values - {None}) | col(
                    name
                ).isNull() & lit(None in values)
        return skew_aware_join(
            self.read(predicate), slices, slices.columns, "left_semi"
        )

    def overwrite(self, rows: DataFrame, run_id: str | None = None) -> int:
        """Overwrite the entire table."""
        return self._load(rows, None, run_id, keep_earlier=False)

    def replace(
        self, slices: DataFrame, rows: DataFrame, run_id: str | None = None
    ) -> int:
        """Overwrite the given slices, emptying any that are absent from ``rows``. Other slices are unchanged."""
        return self._load(rows, slices, run_id)

    def upsert(self, rows: DataFrame, run_id: str | None = None) -> int:
        """Overwrite only the slices present in ``rows``."""
        return self._load(rows, rows, run_id)

    def append(self, rows: DataFrame, run_id: str | None = None) -> int:
        """Append rows to the table."""
        return self._load(rows, None, run_id)

    def _load(
        self,
        rows: DataFrame,
        slices: DataFrame | None,
        run_id: str | None,
        keep_earlier: bool = True,
    ) -> int:
        manifest = self._manifest()
        if run_id is not None and manifest["run_id"] == run_id:
            log.info("%s: already published by run %s", self._spec.name, run_id)
            return manifest["rows_written"]
        previous_loads, is_complete = (
            (manifest["loads"], self.is_whole()) if keep_earlier else ([], True)
        )
        load = self._write(rows, slices)
        if self._before_publish:
            self._before_publish(self._spec.name, self._scan(load["rows"]))
        updates = {
            "run_id": run_id,
            "rows_written": load["n_rows"],
            "loads": [*previous_loads, load],
            "whole": is_complete,
        }
        self._publish(manifest | updates)
        log.info("%s: %d rows written", self._spec.name, load["n_rows"])
        if len(previous_loads) >= MAX_LOADS:
            self._merge_recent_loads()
        return load["n_rows"]

    def _merge_recent_loads(self) -> None:
        """Compact the most recent loads into one, stopping at an older load that is larger than their combined size."""
        manifest = self._manifest()
        older_loads = manifest["loads"][:-2]
        recent_loads = manifest["loads"][-2:]
        while older_loads and older_loads[-1]["n_rows"] <= sum(
            load["n_rows"] for load in recent_loads
        ):
            recent_loads.insert(0, older_loads.pop())
        slices = [self._scan(load["slices"]) for load in recent_loads if load["slices"]]
        may_have_base_rows = older_loads or not self.is_whole()
        compacted_load = self._write(
            self._combined(recent_loads),
            union_all(slices) if slices and may_have_base_rows else None,
        )
        self._publish({**manifest, "loads": [*older_loads, compacted_load]})

    def _write(self, rows: DataFrame, slices: DataFrame | None) -> dict:
        load_dir = f"loads/{uuid4().hex}"
        load = {"rows": f"{load_dir}/rows", "slices": None}
        location, conformed_df, partition_cols = (
            f"{self._location}/{load_dir}",
            self._spec.conform(rows),
            [],
        )
        if self._spec.by_season:
            partition_cols, cluster_cols = ["season"], ["season", "league_id"]
            conformed_df = conformed_df.hint(
                "rebalance", *cluster_cols
            ).sortWithinPartitions(*cluster_cols, *self._spec.sorted_by)
        writes = [
            lambda: write_and_count(conformed_df, f"{location}/rows", partition_cols)
        ]
        if slices is rows:
            load["slices"] = load["rows"]
        elif slices is not None:
            load["slices"] = f"{load_dir}/slices"
            writes.append(
                lambda: write_and_count(
                    slices.select(*self._spec.slice_keys).distinct(),
                    f"{location}/slices",
                )
            )
        return load | dict(
            zip(["n_rows", "n_slices"], run_in_parallel(self._spark, *writes))
        )

    def _combined(
        self,
        loads: list[dict],
        predicate: Column | None = None,
        over: DataFrame | None = None,
    ) -> DataFrame:
        """Union ``over`` and the loads, excluding rows in slices that a later load replaces."""
        layers = [
            (self._scan(load["rows"]), load["slices"] and self._scan(load["slices"]))
            for load in loads
        ]
        if over is not None:
            layers.insert(0, (over.select(*self._schema.names), None))
        if predicate is not None:
            layers = [
                (rows.filter(predicate), slices and slices.filter(predicate))
                for rows, slices in layers
            ]
        if not any(slices for _, slices in layers[1:]):
            return union_all(rows for rows, _ in layers)
        slice_key = f"struct({', '.join(self._spec.slice_keys)})"
        older_df = union_all(
            rows.selectExpr("*", f"{index} AS _load")
            for index, (rows, _) in enumerate(layers[:-1])
        )
        replaced_slices_df = union_all(
            slices.selectExpr(f"{slice_key} AS _slice", f"{index} AS _replaced_by")
            for index, (_, slices) in enumerate(layers[1:], 1)
            if slices
        )
        slice_counts = [
            load.get("n_slices") for load in loads[1 - len(layers) :] if load["slices"]
        ]
        if None not in slice_counts:
            replaced_slices_df = broadcast_if_small(
                replaced_slices_df, sum(slice_counts), SLICE_BYTES
            )
        active_df = older_df.join(
            replaced_slices_df,
            expr(f"{slice_key} = _slice AND _load < _replaced_by"),
            "left_anti",
        )
        return layers[-1][0].unionByName(active_df.drop("_load"))

    def _scan(self, relative_path: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(f"{self._location}/{relative_path}")
            .select(*self._schema.names)
        )

    def _manifest(self) -> dict:
        text = self._manifests.read_last("*.json")
        return (
            json.loads(text)
            if text
            else {"version": 0, "run_id": None, "rows_written": 0, "loads": []}
        )

    def _publish(self, manifest: dict) -> None:
        version = manifest["version"] + 1
        self._manifests.publish(
            f"{version:010d}.json", json.dumps({**manifest, "version": version})
        )
