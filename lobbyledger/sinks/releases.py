"""Versioned sets of outputs that are published atomically.

Each release is written to a new, immutable directory under ``releases``. It is committed by
renaming a small manifest file into place under ``manifests``, and the highest-numbered manifest
is the current one. A run that fails at any point therefore leaves the previous release intact
and current, and readers never see a mix of related outputs from different runs.

This module never deletes releases; `ReleaseStore.unused` lists those a retention job may remove.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from lobbyledger.folders import list_names, read_file, write_file_atomically


@dataclass(frozen=True)
class Release:
    """A manifest that maps output names to paths relative to the store's root ``folder``."""

    folder: str
    number: int
    outputs: Mapping[str, str]

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.outputs[name]}"

    def written_by(self, run: str) -> dict[str, str]:
        """Return the paths of the outputs written by the named ``run``, keyed by output name."""
        release_dirs = {name: path.split("/")[1] for name, path in self.outputs.items()}
        return {
            n: self.path(n)
            for n, release_dir in release_dirs.items()
            if release_dir.partition("-")[2] == run
        }


@dataclass(frozen=True)
class ReleaseStore:
    """A store of releases under ``folder``, with version numbers starting at 1."""

    spark: SparkSession
    folder: str

    def numbers(self) -> list[int]:
        file_names = list_names(self.spark, f"{self.folder}/manifests")
        return sorted(
            int(match[1])
            for n in file_names
            if (match := re.fullmatch(r"(\d+)\.json", n))
        )

    def read(self, version: int) -> Release:
        manifest = json.loads(read_file(self.spark, self._manifest(version)))
        return Release(self.folder, version, manifest["outputs"])

    def current(self) -> Release:
        """Return the latest release, or an empty version 0 if none has been published."""
        versions = self.numbers()
        return self.read(versions[-1]) if versions else Release(self.folder, 0, {})

    @contextmanager
    def publishing(
        self, keep_others: bool = True, run: str | None = None
    ) -> Iterator[str]:
        """Yield an output directory and publish its contents if the block exits without error.

        With ``keep_others``, current outputs that are not rewritten carry over to the new release.

        A job restarted with the same ``run`` name reuses its directory and existing output, unless
        another release was published in between. Only one job may use a run name at a time.

        Raises:
            FileExistsError: If another run has published in the meantime.
        """
        previous = self.current()
        release_dir = (
            f"releases/{previous.number + 1:06d}-{run or uuid.uuid4().hex[:8]}"
        )
        yield f"{self.folder}/{release_dir}"
        new_outputs = {
            n: f"{release_dir}/{n}"
            for n in list_names(self.spark, f"{self.folder}/{release_dir}")
        }
        self._switch(
            previous.number + 1,
            {**(previous.outputs if keep_others else {}), **new_outputs},
        )

    def restore(self, version: int) -> Release:
        """Roll back to an earlier release by republishing its outputs as a new version."""
        return self._switch(self.current().number + 1, self.read(version).outputs)

    def unused(self, n_kept: int = 1) -> list[str]:
        """List directories of old or failed runs not referenced by the last ``n_kept`` releases."""
        retained_versions = self.numbers()[-n_kept:]
        referenced_dirs = {
            path.split("/")[1]
            for n in retained_versions
            for path in self.read(n).outputs.values()
        }
        unreferenced_dirs = sorted(
            set(list_names(self.spark, f"{self.folder}/releases")) - referenced_dirs
        )
        # A directory with a higher version may belong to a run that is still in progress.
        expired_dirs = [
            name
            for name in unreferenced_dirs
            if name.partition("-")[0] <= f"{max(retained_versions, default=0):06d}"
        ]
        return [f"{self.folder}/releases/{name}" for name in expired_dirs]

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:06d}.json"

    def _switch(self, version: int, outputs: Mapping[str, str]) -> Release:
        manifest = {
            "release": version,
            "published_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "outputs": dict(sorted(outputs.items())),
        }
        write_file_atomically(
            self.spark, self._manifest(version), json.dumps(manifest, indent=2)
        )
        return Release(self.folder, version, manifest["outputs"])
