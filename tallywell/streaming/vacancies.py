"""Streaming job that parses crawled pages into vacancy records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywell.operators.ranking import latest_rows
from tallywell.plans.web.pages import FETCH_ORDER, parse_latest_pages
from tallywell.plans.web.vacancies import FIELDS, VACANCY_PREFIX, parse_vacancies
from tallywell.sources.tables import PartitionedTable
from tallywell.streaming.keyed import KeyedUpsertStream

_SCHEMA = {
    "url": "string",
    **dict.fromkeys(FIELDS, "string"),
    "page_id": "bigint",
    "fetched_at": "timestamp",
    "bucket": "int",
}


class VacancyStream(KeyedUpsertStream):
    """Keeps the most recently fetched record for each vacancy, regardless of arrival order."""

    name = "live_vacancies"
    key = "url"

    @property
    def table(self) -> PartitionedTable:
        return self.store.table(self.name, _SCHEMA, "bucket")

    def source(self) -> DataFrame:
        return self.inputs.stream("stored_pages")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.upsert(
            parse_latest_pages(batch_df, VACANCY_PREFIX, parse_vacancies), batch_id
        )

    def combine(self, versions_df: DataFrame) -> DataFrame:
        return latest_rows(versions_df, [self.key], FETCH_ORDER)

    def read(self) -> DataFrame:
        return self.current()
