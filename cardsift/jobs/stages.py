"""Track completed stages so that a long-running job can be resumed."""

from __future__ import annotations

import logging
from collections.abc import Callable

from cardsift.sources.files import HadoopPath

_log = logging.getLogger(__name__)


class StageRunner:
    """Runs every stage unconditionally."""

    def run(
        self,
        name: str,
        stage_fn: Callable[[], object],
        output_exists: Callable[[], bool],
    ) -> None:
        _log.info("Running stage %s.", name)
        stage_fn()

    def invalidate(self, name: str) -> None:
        """Mark a stage for rerun because an upstream dependency is about to change."""


class ResumableStageRunner(StageRunner):
    """Skips a stage that already completed for the same input and whose output still exists.

    ``fingerprint`` identifies the input and parameters. It is written to a marker file when a stage completes.
    """

    def __init__(self, marker_dir: HadoopPath, fingerprint: str) -> None:
        self._folder = marker_dir
        self._fingerprint = fingerprint

    def run(
        self,
        name: str,
        stage_fn: Callable[[], object],
        output_exists: Callable[[], bool],
    ) -> None:
        marker = self._folder / name
        if marker.read_text() == self._fingerprint and output_exists():
            _log.info("Stage %s is finished already.", name)
            return
        marker.write_text("running")
        super().run(name, stage_fn, output_exists)
        marker.write_text(self._fingerprint)

    def invalidate(self, name: str) -> None:
        (self._folder / name).write_text("outdated")
