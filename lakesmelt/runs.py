"""Run IDs and the audit trail that stores each run's documents."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from lakesmelt import storage

# A run ID is the run's UTC start time, to the second.
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


@dataclass(frozen=True)
class Run:
    """One execution of a job. All of its output is tagged with its ``id``."""

    id: str
    started_at: datetime

    @classmethod
    def starting(cls, started_at: datetime | None = None) -> Run:
        """Create a run that starts at ``started_at``, or now by default. Naive datetimes are treated as UTC."""
        timestamp = started_at or datetime.now(UTC)
        timestamp = (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
        return cls(timestamp.strftime(RUN_ID_FORMAT), timestamp)


@dataclass(frozen=True)
class AuditTrail:
    """A dataset's JSON audit documents, stored in one subfolder per run."""

    spark: SparkSession
    folder: str

    def begin(
        self, parameters: dict[str, Any], started_at: datetime | None = None
    ) -> Run:
        """Record the start of a run. On an ID collision, append a counter so that the new ID sorts later."""
        base_run = Run.starting(started_at)
        candidate_ids = itertools.chain(
            [base_run.id],
            (f"{base_run.id}-{suffix:03d}" for suffix in itertools.count(2)),
        )
        unused_id = next(
            run_id
            for run_id in candidate_ids
            if not storage.exists(self.spark, f"{self.folder}/{run_id}")
        )
        run = Run(unused_id, base_run.started_at)
        self.save(run.id, "parameters", parameters)
        return run

    def save(self, run_id: str, name: str, document: Any) -> None:
        """Write ``document`` to ``<name>.json`` in the run's folder."""
        storage.write_json(self.spark, self._path(run_id, name), document)

    def has(self, run_id: str, name: str) -> bool:
        """Return whether the named document exists for the run."""
        return storage.exists(self.spark, self._path(run_id, name))

    def load(self, run_id: str, name: str) -> Any:
        """Read a saved document."""
        return storage.read_json(self.spark, self._path(run_id, name))

    def _path(self, run_id: str, name: str) -> str:
        return f"{self.folder}/{run_id}/{name}.json"
