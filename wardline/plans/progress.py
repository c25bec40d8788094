"""Stage-level checkpointing, so that a retried refresh resumes where the previous attempt stopped."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardline.errors import StageOrderError
from wardline.plans.refresh import STAGES, Refresh
from wardline.storage import read_text_file, write_note

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    run_id: str
    stage: str
    finished_in_attempt: int
    n_rows: int


class StagedRefresh:
    """A resumable refresh run identified by ``run_id``, such as its scheduled date.

    Each stage has one checkpoint, written after its outputs are complete. Starting a stage first invalidates its own
    checkpoint and those of downstream stages, so partial or stale output is never marked as finished.
    """

    def __init__(self, refresh: Refresh, run_id: str):
        self._refresh = refresh
        self._run_id = run_id
        self._folder = refresh.layout.path("progress")

    def resume(self, stop_after: str | None = None) -> None:
        """Start a new attempt and run all unfinished stages, up to and including ``stop_after``."""
        attempt = self._begin_attempt()
        for stage in STAGES:
            if self.is_finished(stage):
                log.info("Stage %s is already finished", stage)
            else:
                self._run(stage, attempt)
            if stage == stop_after:
                return

    def run_stage(self, stage: str) -> None:
        """Run a single stage as a new attempt, even if it has already finished."""
        unfinished = [
            upstream
            for upstream in _prerequisites(stage)
            if not self.is_finished(upstream)
        ]
        if unfinished:
            raise StageOrderError(
                f"{stage} needs {', '.join(unfinished)} to finish first"
            )
        self._run(stage, self._begin_attempt())

    def is_finished(self, stage: str) -> bool:
        return self._read(f"stages/{stage}") is not None

    def finished_stages(self) -> DataFrame:
        """Return this run's checkpoints, with columns ``stage``, ``finished_in_attempt`` and ``n_rows``."""
        schema = "run_id string, stage string, finished_in_attempt int, n_rows bigint"
        checkpoints = self._refresh.spark.read.json(f"{self._folder}/stages", schema)
        return checkpoints.filter(checkpoints.run_id == self._run_id).drop("run_id")

    def _run(self, stage: str, attempt: int) -> None:
        for candidate in reversed(STAGES):
            if candidate == stage or stage in _prerequisites(candidate):
                self._write(f"stages/{candidate}", {})
        n_rows = STAGES[stage](self._refresh)
        self._write(
            f"stages/{stage}",
            StageResult(self._run_id, stage, attempt, n_rows)._asdict(),
        )
        log.info("Stage %s finished with %d rows in attempt %d", stage, n_rows, attempt)

    def _begin_attempt(self) -> int:
        latest = self._read("attempt")
        attempt = latest["attempt"] + 1 if latest else 1
        self._write("attempt", {"run_id": self._run_id, "attempt": attempt})
        return attempt

    def _write(self, name: str, record: dict) -> None:
        write_note(
            self._refresh.spark, f"{self._folder}/{name}.json", json.dumps(record)
        )

    def _read(self, name: str) -> dict | None:
        """Read a progress record, returning None if it is missing, truncated by a crash or not from this run."""
        try:
            record = json.loads(
                read_text_file(self._refresh.spark, f"{self._folder}/{name}.json")
                or "{}"
            )
        except json.JSONDecodeError:
            return None
        return record if record.get("run_id") == self._run_id else None


def _prerequisites(stage: str) -> list[str]:
    """Return a stage's upstream dependencies: none for the two ingestion stages, otherwise all preceding stages."""
    stage_order = list(STAGES)
    return [] if stage in stage_order[:2] else stage_order[: stage_order.index(stage)]
