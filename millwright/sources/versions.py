"""Atomic file commits using versioned manifests.

Overwriting in place loses data if a job fails midway. Instead, every write goes to a new batch folder and becomes
visible only once a small JSON manifest references it:

    <path>/batch=00000002-1f3a9c0e/stored_day=2026-03-08/...
    <path>/_manifests/00000002.json

A failed write leaves readers on the previous version, and nothing is ever deleted. Concurrent writers to the same
path are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from millwright.sources.files import SharedPath

BATCH_COLUMN = "batch"
DAY_COLUMN = "stored_day"


class Folder(NamedTuple):
    """A batch folder, or one of its day partitions (by ISO date). For a copy, `origin` is the source batch."""

    batch: str
    day: str | None = None
    origin: str | None = None


@dataclass(frozen=True)
class Manifest:
    """The folders that make up one version, and the commit metadata (`notes`) saved with them."""

    version: int = 0
    folders: tuple[Folder, ...] = ()
    schema: dict | None = None
    notes: dict = field(default_factory=dict)
    last_batch: str | None = None

    def next_batch(self) -> str:
        """Generate a batch name that sorts by version. The random suffix avoids collisions with failed attempts."""
        return f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def added_after(self, version: int) -> list[Folder]:
        """Return the folders added after `version`."""
        return [
            folder
            for folder in self.folders
            if int(folder.batch.partition("-")[0]) > version
        ]


@dataclass(frozen=True)
class VersionedPath:
    """A path whose contents are defined by its latest manifest."""

    spark: SparkSession
    path: str

    def manifest(self) -> Manifest:
        version = self._newest_version()
        if not version:
            return Manifest()
        content = json.loads(
            SharedPath(self.spark, f"{self.path}/{_manifest_file(version)}").read_text()
        )
        return Manifest(
            **{
                **content,
                "folders": tuple(Folder(*folder) for folder in content["folders"]),
            }
        )

    def exists(self) -> bool:
        return SharedPath(self.spark, self.path).has(_manifest_file(1))

    def notes(self) -> dict:
        """Return the metadata committed atomically with the files, such as progress markers and settings."""
        return self.manifest().notes

    def folders(self) -> list[str]:
        """Return the current version's folder paths for external readers. A retention job may remove other data."""
        return sorted(map(self._location, self.manifest().folders))

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        root, upper = SharedPath(self.spark, self.path), 1
        while root.has(_manifest_file(upper)):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda version: not root.has(_manifest_file(version))
        )

    def _location(self, folder: Folder) -> str:
        batch_path = f"{self.path}/{BATCH_COLUMN}={folder.batch}"
        return f"{batch_path}/{DAY_COLUMN}={folder.day}" if folder.day else batch_path

    def _commit(self, manifest: Manifest) -> None:
        temp_file = SharedPath(
            self.spark, f"{self.path}/_manifests/{uuid.uuid4().hex}.draft"
        )
        temp_file.create(json.dumps(asdict(manifest)))
        temp_file.move_to(
            SharedPath(self.spark, f"{self.path}/{_manifest_file(manifest.version)}")
        )


class Artifact(VersionedPath):
    """Files of any layout that are replaced as a whole, such as an export or a saved model."""

    def publish(self, write_fn: Callable[[str], None], **notes) -> None:
        """Call `write_fn` with a new folder path, then commit that folder as the current version."""
        manifest = self.manifest()
        folder = Folder(manifest.next_batch())
        write_fn(self._location(folder))
        self._commit(Manifest(manifest.version + 1, (folder,), notes=notes))

    def folder(self) -> str:
        """Return the current version's folder path."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return self.folders()[0]


def _manifest_file(version: int) -> str:
    return f"_manifests/{version:08d}.json"
