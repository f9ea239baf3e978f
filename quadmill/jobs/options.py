"""Load job options, validated before the job starts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from quadmill.functions.paths import FORMAT_ENDINGS, split_comma_separated
from quadmill.sources.delivery import RdfSource
from quadmill.sources.folders import FolderDelivery

FULLTEXT_MODES = ("incremental", "initial")


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading the files matched by ``source``, a comma-separated string of globs, into ``location``.

    With ``strict``, a syntax error fails the load before anything is written; otherwise malformed input is quarantined.
    See `RdfSource` for ``shared_labels`` and ``base_iri``. Files on a file system with an unrecognised extension are
    read as ``default_format``, or skipped if it is not set.
    """

    source: str
    location: str
    strict: bool = False
    shared_labels: bool = False
    base_iri: str | None = None
    default_format: str | None = None

    def __post_init__(self) -> None:
        if not split_comma_separated(self.source or ""):
            raise ValueError("source must name at least one file or glob")
        if not (self.location or "").strip(" /") or any(
            wildcard in self.location for wildcard in "*?[{"
        ):
            raise ValueError(
                f"location must be the plain path of a folder, not {self.location!r}"
            )
        if self.base_iri is not None and not urlsplit(self.base_iri).scheme:
            raise ValueError(f"base_iri must be absolute, not {self.base_iri!r}")
        if self.default_format not in (None, *FORMAT_ENDINGS):
            raise ValueError(
                f"default_format must be one of {', '.join(FORMAT_ENDINGS)}, not {self.default_format!r}"
            )

    def find_files(
        self, spark: SparkSession, unpacked: RdfSource | None = None
    ) -> RdfSource:
        """Return the files matching ``source``, from ``unpacked`` if given and from the file system otherwise."""
        if unpacked is None:
            source_files = FolderDelivery.find(spark, self.source, self.default_format)
        else:
            source_files = unpacked.matching(self.source)
        return replace(
            source_files, shared_labels=self.shared_labels, base_iri=self.base_iri
        )


@dataclass(frozen=True)
class FullTextOptions(LoadOptions):
    """Options for a full-text load.

    ``properties`` holds the predicates to index, as a sequence or a comma-separated string. If empty, all are indexed.
    """

    mode: str = "incremental"
    properties: Sequence[str] | str = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.mode not in FULLTEXT_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(FULLTEXT_MODES)}, not {self.mode!r}"
            )
        predicates = (
            split_comma_separated(self.properties)
            if isinstance(self.properties, str)
            else self.properties or ()
        )
        object.__setattr__(
            self,
            "properties",
            tuple(name.strip() for name in predicates if name and name.strip()),
        )
