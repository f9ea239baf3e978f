"""Read RDF files directly from a file system."""

from __future__ import annotations

import logging
import re
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    shiftrightunsigned,
    url_decode,
    when,
    xxhash64,
)

from quadmill.filesystem import FileEntry, FileSystem
from quadmill.functions.paths import (
    FORMAT_ENDINGS,
    LINE_FORMATS,
    glob_to_regex,
    split_comma_separated,
)
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import salted_join
from quadmill.plans.staging import (
    create_empty_df,
    new_scratch_path,
    create_local_df,
    stage,
)
from quadmill.sources.delivery import RdfSource, blank_node_scope

log = logging.getLogger(__name__)

_LISTING_SCHEMA = "file_path string, is_directory boolean, length bigint, format string"
# Spark's file readers skip file names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
# Matches the path of a hidden file's readable copy and captures the original file ID.
_COPY_PATH = r"/unhidden-[0-9a-f]{16}/([0-9]+)-[^/]*\z"


class FolderDelivery(RdfSource):
    """An RDF source read in place. Uncompressed N-Triples and N-Quads files of any size are split across tasks."""

    @classmethod
    def find(
        cls, spark: SparkSession, patterns: str, default_format: str | None = None
    ) -> FolderDelivery:
        """Create a source from the files matching comma-separated glob patterns. Unmatched patterns are not errors.

        Matching directories are listed but not traversed; ``**`` matches at any depth. Files with an unrecognised
        extension are read as ``default_format``, if given, except for marker files such as ``_SUCCESS``.
        """
        entries = sorted(
            {
                entry
                for glob in split_comma_separated(patterns)
                for entry in _expand_glob(spark, glob)
            }
        )
        if not entries:
            log.warning("No file matches %s", patterns)
        formats = {entry: _detect_format(entry, default_format) for entry in entries}
        entries_df = create_local_df(
            spark, [(*entry, fmt) for entry, fmt in formats.items()], _LISTING_SCHEMA
        )
        listing = stage(entries_df.withColumn("file_id", _file_id("file_path")))

        copy_paths = _copy_hidden_files(
            spark,
            [entry.path for entry, fmt in formats.items() if fmt in FORMAT_ENDINGS],
        )

        def get_paths(*target_formats: str) -> list[str]:
            return [
                _escape_glob(copy_paths.get(entry.path, entry.path))
                for entry, fmt in formats.items()
                if fmt in target_formats
            ]

        files = listing.select(
            "file_id", "file_path", "format", blank_node_scope().alias("scope")
        )
        return cls(
            files,
            _read_lines(spark, get_paths(*LINE_FORMATS)),
            _read_contents(listing, get_paths("turtle")),
        )

    def _numbered(self, staged_records: DataFrame | None) -> DataFrame:
        """Convert per-task row IDs to file line numbers using cumulative line counts over each file's splits."""
        records = stage(self.records()) if staged_records is None else staged_records
        split_key = ["file_id", "split_start"]
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_id").orderBy("split_start")
        )
        offsets = (
            records.groupBy(*split_key)
            .agg(count("*").alias("lines"), F.max("line_no").alias("last"))
            .select(*split_key, (cumulative_lines - col("last")).alias("shift"))
        )
        return salted_join(records, offsets, split_key).withColumn(
            "line_no", expr("line_no + shift")
        )


def _expand_glob(spark: SparkSession, glob: str) -> list[FileEntry]:
    """Return the entries matching a glob. For ``**``, traverse breadth-first and list each level concurrently."""
    fs = FileSystem(spark)
    if "**" not in glob:
        return fs.glob(re.sub(r"[\\\[\]{}]", r"\\\g<0>", glob))
    path_regex = re.compile(glob_to_regex(fs.qualify(glob)))
    level, matches = _expand_glob(spark, glob[: glob.index("**") + 1]), []
    while level:
        matches += [
            entry
            for entry in level
            if not entry.is_directory and path_regex.match(entry.path)
        ]
        listing_tasks = [
            partial(fs.glob, f"{_escape_glob(entry.path)}/*")
            for entry in level
            if entry.is_directory
        ]
        level = list(chain.from_iterable(run_concurrently(spark, listing_tasks)))
    return matches


def _copy_hidden_files(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Copy hidden files to the shared scratch directory under names that Spark does not skip."""
    hidden_paths = [
        (path,)
        for path in paths
        if path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
    ]
    if not hidden_paths:
        return {}
    scratch_dir = new_scratch_path(spark, "unhidden")
    fs = FileSystem(spark)
    paths_with_ids = (
        create_local_df(spark, hidden_paths, "path string")
        .select("path", _file_id("path"))
        .collect()
    )
    copy_paths = {
        path: f"{scratch_dir}/{file_id}-{path.rpartition('/')[2]}"
        for path, file_id in paths_with_ids
    }
    run_concurrently(spark, [partial(fs.copy, *pair) for pair in copy_paths.items()])
    return copy_paths


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark and Hadoop treat every path as a glob."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _detect_format(entry: FileEntry, default: str | None) -> str:
    name = entry.path.rpartition("/")[2].lower()
    if entry.is_directory:
        return "directory"
    fallback = (
        default if default and not name.startswith(_HIDDEN_PREFIXES) else "unknown"
    )
    return next(
        (
            fmt
            for fmt, extensions in FORMAT_ENDINGS.items()
            if name.endswith(extensions)
        ),
        fallback,
    )


def _file_id(path: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(regexp_replace(path, "^file:/+", "/")), 1)


def _input_file_id() -> Column:
    """Return the ID of each row's input file. Spark reports the file path as a percent-encoded URI."""
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return when(
        path.rlike(_COPY_PATH), regexp_extract(path, _COPY_PATH, 1).cast("long")
    ).otherwise(_file_id(path))


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return create_empty_df(
            spark,
            "file_id bigint, split_start bigint, line_no bigint, line_text string",
        )
    return (
        FileSystem(spark)
        .scan(spark.read.format("text").options(recursiveFileLookup=True), paths)
        .select(
            _input_file_id().alias("file_id"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("line_no"),
            col("value").alias("line_text"),
        )
    )


def _read_contents(listing: DataFrame, paths: list[str]) -> DataFrame:
    """Read the given files as binary. ``file_bytes`` is null for unreadable files."""
    spark = listing.sparkSession
    if not paths:
        return create_empty_df(spark, "file_id bigint, file_bytes binary")
    reader = spark.read.format("binaryFile")
    reader = reader.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    scan = (
        FileSystem(spark)
        .scan(reader, paths)
        .select(_input_file_id().alias("file_id"), "content")
    )
    content = when(col("length") == 0, lit(b"")).otherwise(col("content"))
    return listing.join(scan, "file_id", "left").select(
        "file_id", content.alias("file_bytes")
    )
