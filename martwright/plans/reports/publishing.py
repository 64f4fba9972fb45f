"""Publish the eleven reports as CSV, at paths that are stable across runs.

    <output>/current/<report>/part-*.csv

Each run writes all reports to a hidden staging folder, then renames it to ``current``. The previous
results move to ``<output>/.superseded``, hidden from readers but available to a retention job.
"""

import json
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from martwright.concurrency import run_concurrently
from martwright.operators.frames import union_all
from martwright.plans.load.job import load_export
from martwright.plans.reports.sales import Reports
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.dataset import read_mart
from martwright.sources.files import Folder
from martwright.sources.scratch import new_scratch_path, scratch_scope
from martwright.sources.store import StoreError

CURRENT = "current"
# Maps each report to its schema, since CSV does not store column types.
MANIFEST = "_reports.json"
# Measure columns summed for control totals; every report has exactly one of them.
MEASURES = ("total", "country_total", "max_days_without_order")


class Publication:
    """The currently published reports in an output folder."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{output}/{CURRENT}")
        self._schemas: dict[str, str] = json.loads(self._folder.read_text(MANIFEST))

    @property
    def names(self) -> list[str]:
        return list(self._schemas)

    def locate(self, name: str) -> str:
        return self._folder / name

    def read(self, name: str) -> DataFrame:
        return read_csv(self._spark, self.locate(name), self._schemas[name])


def publish(
    spark: SparkSession, mart_location: str, output: str | None, customer_name: str
) -> Publication:
    """Write one CSV folder per report, with headers, and replace all previous reports together.

    Reading part files in filename order preserves the report's sort order. A failed run leaves
    the previous results intact.
    """
    folder = Folder(spark, output or new_scratch_path(spark))
    if folder.has(CURRENT) and not folder.has(f"{CURRENT}/{MANIFEST}"):
        raise StoreError(
            f"{folder / CURRENT} holds something other than published reports"
        )
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_dir = f".draft-{run_id}"
    archive_dir = f".superseded/{run_id}"
    with scratch_scope():
        reports = Reports.sharing_one_scan(read_mart(spark, mart_location)).all(
            customer_name
        )
        write_tasks = (
            partial(write_csv, reports[name], folder / f"{staging_dir}/{name}")
            for name in reports
        )
        run_concurrently(spark, *write_tasks)
    schemas = {name: df.schema.toDDL() for name, df in reports.items()}
    folder.write_text(f"{staging_dir}/{MANIFEST}", json.dumps(schemas, indent=1))

    archived_previous = folder.has(CURRENT) and folder.rename(CURRENT, archive_dir)
    try:
        if not folder.rename(staging_dir, CURRENT):
            raise StoreError(f"{folder / staging_dir} could not be made current")
    finally:
        if archived_previous and not folder.has(CURRENT):
            folder.rename(archive_dir, CURRENT)
    return Publication(spark, folder.path)


def load_and_publish(
    spark: SparkSession, export_location: str, output: str, customer_name: str
) -> Publication:
    """Load the export into ``output/mart`` and publish the reports to ``output/reports``."""
    mart_location = f"{output}/mart"
    load_export(spark, export_location, mart_location)
    return publish(spark, mart_location, f"{output}/reports", customer_name)


def compute_control_totals(df: DataFrame, /, **labels: str) -> DataFrame:
    """Return one row with ``labels`` and the report's ``row_count`` and exact ``measure_sum``."""
    (measure_column,) = set(MEASURES) & set(df.columns)
    exact_sum = F.sum(col(measure_column).cast("decimal(38,2)"))
    return df.agg(
        *(lit(label).alias(name) for name, label in labels.items()),
        count("*").alias("row_count"),
        coalesce(exact_sum, lit(0)).cast("double").alias("measure_sum"),
    )


def summarize_published(publication: Publication) -> DataFrame:
    """Compute each report's control totals from its published files."""
    return union_all(
        compute_control_totals(publication.read(name), report=name)
        for name in publication.names
    )
