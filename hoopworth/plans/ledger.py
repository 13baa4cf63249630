"""Incremental state for the nightly job, so that each run scales with the new pages rather than the full archive."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from hoopworth.operators.relational import broadcast_if_small
from hoopworth.scratch import materialize, materialize_and_count
from hoopworth.sources.pages import (
    PARSED_PAGE_SCHEMA,
    parse_pages,
    repartition_pages,
    filter_valid_pages,
    drop_superseded_pages,
)
from hoopworth.sources.tables import make_current_pages_spec
from hoopworth.sources.warehouse import TableSpec, Warehouse
from hoopworth.storage import Folder

SEEN_PAGES = TableSpec("seen_pages", "page_id bigint")
CURRENT_PAGES = make_current_pages_spec("current_pages")
ARRIVED_PAGES = TableSpec("arrived_pages", PARSED_PAGE_SCHEMA)


class IngestState:
    """Track the processed page ids, the latest valid parsed page per URL, and the last run's checkpoint.

    The checkpoint records the ``options`` and the version of each of the ``tables``. It becomes stale when
    another job writes to one of those tables or a run stops partway through.
    """

    def __init__(
        self, warehouse: Warehouse, tables: Sequence[TableSpec], **options: bool
    ):
        self._seen = warehouse[SEEN_PAGES]
        self._held = warehouse[CURRENT_PAGES]
        self._arrived = warehouse[ARRIVED_PAGES]
        self._tables = {
            table.name: warehouse[table]
            for table in [*tables, SEEN_PAGES, CURRENT_PAGES]
        }
        self._options = options
        self._entries = Folder(
            warehouse.spark, f"{warehouse.location}/_checkpoints/refresh"
        )
        self._last = json.loads(
            self._entries.read_last("*.json") or '{"number": 0, "state": null}'
        )

    def is_in_step(self) -> bool:
        """Return whether the options and table versions match the last completed run's checkpoint."""
        return self._last["state"] == self._state()

    def unseen(self, fetched_pages: DataFrame) -> tuple[DataFrame, int]:
        """Return the ids of fetched pages that have not been processed yet, and their count."""
        return materialize_and_count(
            fetched_pages.select("page_id").subtract(
                self._seen.read().select("page_id")
            )
        )

    def run_id(self, new_ids: DataFrame) -> str:
        """Return a deterministic id for the run that ingests these pages. A restart derives the same id from storage."""
        return f"refresh-{self._last['number'] + 1}-{new_ids.agg(bit_xor(xxhash64('page_id'))).first()[0]}"

    def parse(
        self, fetched_pages: DataFrame, new_ids: DataFrame, n_new_ids: int, run_id: str
    ) -> DataFrame:
        """Parse only the new pages, keeping the latest valid page per URL and all invalid pages.

        The result is committed under ``run_id``, so a restart with the same new pages does not reread the HTML.
        """
        if self._seen.exists():
            # New ids are usually the highest, so filtering on their minimum lets the scan skip older files.
            recent_pages = fetched_pages.filter(
                col("page_id") >= new_ids.agg(F.min("page_id")).first()[0]
            )
            fetched_pages = recent_pages.join(
                broadcast_if_small(new_ids, n_new_ids, row_bytes=32),
                "page_id",
                "left_semi",
            )
        self._arrived.overwrite(
            drop_superseded_pages(parse_pages(repartition_pages(fetched_pages))), run_id
        )
        return self._arrived.read().drop("updated_at")

    def current(self, new_pages: DataFrame, slices: DataFrame | None) -> DataFrame:
        """Merge new pages with the stored pages of the given league-seasons (all if None), dropping superseded ones."""
        if not self._held.exists():
            return new_pages
        stored_pages = (
            self._held.read() if slices is None else self._held.read_slices(slices)
        )
        return materialize(
            drop_superseded_pages(
                new_pages.unionByName(stored_pages.drop("updated_at"))
            )
        )

    def keep(self, current_pages: DataFrame, new_ids: DataFrame) -> None:
        """Upsert the valid pages, and only then mark the new ids as processed."""
        self._held.upsert(filter_valid_pages(current_pages))
        self._seen.append(new_ids)

    def close_run(self) -> None:
        """Commit a checkpoint recording that all tables are up to date with the processed pages."""
        run_number = self._last["number"] + 1
        self._entries.publish(
            f"{run_number:010d}.json",
            json.dumps({"number": run_number, "state": self._state()}),
        )

    def _state(self) -> dict:
        return self._options | {
            name: table.version() for name, table in self._tables.items()
        }
