"""Stage-level checkpointing, so that a restarted pipeline can skip completed stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import Journal

logger = logging.getLogger(__name__)


class RunCheckpoint:
    """Run state that resumes from the last run in ``folder`` if that run is incomplete and its settings match."""

    def __init__(self, spark: SparkSession, folder: str, settings: Mapping[str, Any]):
        self._journal = Journal(spark, f"{folder}/_progress")
        self._settings = {
            name: _serialize_setting(value) for name, value in settings.items()
        }
        last_entry = self._journal.latest
        should_resume = last_entry.get(
            "settings"
        ) == self._settings and not last_entry.get("complete")
        self.results: dict[str, Any] = (
            dict(last_entry["results"]) if should_resume else {}
        )

    def stage(self, name: str, stage_fn: Callable[[], Any]) -> Any:
        """Run the stage unless it is already checkpointed, and return its result, which must be JSON-serializable.

        Exceptions propagate, and the failed stage is retried on restart.
        """
        if name not in self.results:
            self.results[name] = stage_fn()
            self._record(complete=False)
            logger.info("Finished %s %s", name, self.results[name] or "")
        return self.results[name]

    def finish(self) -> None:
        """Mark the run complete, so that the next one starts from the first stage."""
        self._record(complete=True)

    def _record(self, complete: bool) -> None:
        self._journal.append(
            {"settings": self._settings, "results": self.results, "complete": complete}
        )


def _serialize_setting(setting: Any) -> str:
    """Serialize a setting. DataFrames use a hash of their input file paths, so different input starts a new run."""
    if isinstance(setting, DataFrame):
        return hashlib.sha256(
            "\n".join(sorted(setting.inputFiles())).encode()
        ).hexdigest()
    return str(setting)
