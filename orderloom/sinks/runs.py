"""Job run artifacts: quarantined records, reports, exports and metrics."""

from __future__ import annotations

import json
import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from orderloom.filesystem import generate_unique_id
from orderloom.schemas.spec import TableSpec
from orderloom.sinks.catalog import Database
from orderloom.sinks.csv_export import write_csv

_log = logging.getLogger(__name__)


class JobRun:
    """A single job run, with its own output folder under the database's ``runs`` folder.

    Counts and scores are logged and written to ``summary.json`` in that folder on every update.
    """

    def __init__(self, database: Database, job: str):
        self.database = database
        self.job = job
        self.folder = database.folder / "runs" / job / generate_unique_id()
        self.counts: Counter[str] = Counter()
        self.scores: dict[str, float | None] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, job: str) -> JobRun:
        """Create a run in a new database under the session's checkpoint directory."""
        return cls(Database.scratch(spark), job)

    @property
    def export_folder(self) -> str:
        return (self.folder / "export").path

    def count(self, **counts: int) -> None:
        """Increment the run's counters."""
        self.counts.update(counts)
        self._record(counts)

    def score(self, **scores: float | None) -> None:
        """Record model evaluation metrics."""
        self.scores.update(scores)
        self._record(scores)

    def summary(self) -> str:
        """Return the current counts and scores as single-line JSON."""
        metrics = {**self.counts, **self.scores}
        return json.dumps({"job": self.job, "folder": self.folder.path, **metrics})

    def quarantine(
        self,
        kind: str,
        rows: DataFrame,
        is_invalid: Column | None = None,
        **counts: Column,
    ) -> None:
        """Quarantine the rows matching ``is_invalid`` (default: all) and count them as ``kind``.

        The aggregates in ``counts`` are computed over all of ``rows`` in the same pass.
        """
        is_invalid = lit(True) if is_invalid is None else is_invalid
        observation = Observation()
        counts = {**counts, kind: count_if(is_invalid)}
        observed_df = rows.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )
        observed_df.filter(is_invalid).write.mode("append").parquet(
            (self.folder / "quarantine" / kind).path
        )
        self.count(**{name: value or 0 for name, value in observation.get.items()})

    def quarantined(self, kind: str) -> DataFrame:
        return self.database.spark.read.parquet(
            (self.folder / "quarantine" / kind).path
        )

    def report(self, name: str, rows: DataFrame) -> None:
        (self.folder / "reports" / name).write(rows)

    def reported(self, name: str) -> DataFrame:
        return self.database.spark.read.parquet((self.folder / "reports" / name).path)

    def export(self, rows: DataFrame, spec: TableSpec) -> None:
        """Write ``rows`` as labelled CSV files to :attr:`export_folder`."""
        write_csv(rows, spec, self.export_folder)

    def _record(self, metrics: dict) -> None:
        _log.info("%s: %s", self.job, metrics)
        self.folder.write_text("summary.json", self.summary())
