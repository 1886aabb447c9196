"""Versioned outputs with atomic publishing.

Each run writes to its own directory under the output location, then commits by creating an empty
marker file. Readers resolve versions through the markers, so they never see partial output from
an interrupted run, and no deletes or renames are needed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfcast.sources.files import list_names, write_text

MARKERS = "_published"


@dataclass(frozen=True)
class Versions:
    """Publishes and looks up the versions of one output location."""

    spark: SparkSession
    location: str

    def _numbers(self) -> list[int]:
        return [
            int(name) for name in list_names(self.spark, f"{self.location}/{MARKERS}")
        ]

    def find(self, version: int) -> str | None:
        """Return the version's directory, or None if unpublished. The cost is independent of the version count."""
        markers = list_names(self.spark, f"{self.location}/{MARKERS}/{version:010d}")
        return f"{self.location}/{markers[-1]}" if markers else None

    def published(self) -> dict[int, str]:
        """Map each published version to its directory, in ascending version order."""
        return {
            version: version_dir
            for version in self._numbers()
            if (version_dir := self.find(version))
        }

    def latest(self) -> str:
        """Return the directory of the latest published version."""
        version_dir = next(
            filter(None, map(self.find, reversed(self._numbers()))), None
        )
        if version_dir is None:
            raise FileNotFoundError(f"Nothing has been published at {self.location}")
        return version_dir

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory to write to, and publish it if the block succeeds."""
        if version is None:
            version = max(self._numbers(), default=-1) + 1
        dir_name = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.location}/{dir_name}"
        write_text(
            self.spark, f"{self.location}/{MARKERS}/{version:010d}/{dir_name}", ""
        )
