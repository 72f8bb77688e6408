"""Track which refresh steps have completed, and for which input version."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from flowlens.sources.filesystem import exists, read_text, write_text


@dataclass(frozen=True)
class ProgressTracker:
    """Keeps a marker file per step under ``_progress``, containing ``started`` or the completed input version."""

    spark: SparkSession
    folder: str
    inputs_version: str

    def is_finished(self, step: str, outputs: Sequence[str]) -> bool:
        """Return whether ``step`` finished for the current inputs and its ``outputs`` are still complete."""
        outputs_complete = all(
            exists(self.spark, f"{self.folder}/{name}/_SUCCESS") for name in outputs
        )
        return (
            outputs_complete
            and read_text(self.spark, self._path(step)) == self._finished
        )

    def run(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action``, marking ``step`` as started before its first write and as finished after its last."""
        write_text(self.spark, self._path(step), "started\n")
        action()
        write_text(self.spark, self._path(step), self._finished)

    @property
    def _finished(self) -> str:
        return f"finished on inputs {self.inputs_version}\n"

    def _path(self, step: str) -> str:
        return f"{self.folder}/_progress/{step}"
