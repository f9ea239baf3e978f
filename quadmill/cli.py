"""Command-line interface: ``python -m quadmill <command>``. Pass cluster settings through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quadmill.functions.paths import FORMAT_ENDINGS, split_comma_separated
from quadmill.jobs import loads
from quadmill.jobs.options import FULLTEXT_MODES, FullTextOptions, LoadOptions
from quadmill.operators.changes import apply_changes
from quadmill.operators.query_string import search_documents
from quadmill.operators.query_syntax import parse_query
from quadmill.plans.staging import scratch_scope, create_local_df, write_table
from quadmill.queries import (
    documents,
    graph,
    loading,
    places,
    profiling,
    reading,
    store,
    streams,
    text_search,
)
from quadmill.schemas import TABLE_SCHEMAS
from quadmill.session import build_session
from quadmill.sources.delivery import BadSyntaxError
from quadmill.sources.folders import FolderDelivery
from quadmill.storage.exports import write_json_documents, write_nquads
from quadmill.storage.layers import Batch, LayeredTables
from quadmill.storage.quad_store import QuadStore
from quadmill.storage.search_index import SearchIndex

QUERY_MODULES = (
    loading,
    reading,
    store,
    documents,
    text_search,
    places,
    profiling,
    streams,
    graph,
)


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `quadmill.queries`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quadmill").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except ValueError as error:
        print(f"quadmill: {error}", file=sys.stderr)
        return 1
    return 0


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _require_existing(tables: LayeredTables) -> LayeredTables:
    if not tables.exists():
        raise ValueError(f"nothing has been written to {tables.location}")
    return tables


def _build_options(
    options_cls: type[LoadOptions], arguments: argparse.Namespace
) -> LoadOptions:
    return options_cls(
        **{field.name: getattr(arguments, field.name) for field in fields(options_cls)}
    )


def _bulk_load(arguments: argparse.Namespace) -> None:
    """Load RDF files into a quad store."""
    options = _build_options(LoadOptions, arguments)
    loads.bulk_load(_get_session(), options)


def _fulltext_load(arguments: argparse.Namespace) -> None:
    """Load the literals from RDF files into a search index."""
    options = _build_options(FullTextOptions, arguments)
    loads.fulltext_load(_get_session(), options)


def _load(arguments: argparse.Namespace) -> None:
    """Load RDF files into a quad store, a search index and an inverted index under one location."""
    options = _build_options(FullTextOptions, arguments)
    loads.load_warehouse(_get_session(), options)


def _validate(arguments: argparse.Namespace) -> None:
    """Write a validation report for RDF files, and fail if any file has errors."""
    report = write_table(
        FolderDelivery.find(_get_session(), arguments.source).report(), arguments.output
    )
    if failed_count := report.where("NOT passed").count():
        raise BadSyntaxError(
            f"{failed_count} files have errors; see {arguments.output}"
        )


def _search(arguments: argparse.Namespace) -> None:
    """Search a warehouse written by `load` and print the top hits for a query string."""
    parse_query(arguments.query)
    spark = _get_session()
    request_row = (
        0,
        arguments.query,
        arguments.property,
        arguments.subject,
        arguments.limit,
        arguments.highlight,
    )
    request_df = create_local_df(spark, [request_row], TABLE_SCHEMAS["query_requests"])
    warehouse = loads.Warehouse.at(spark, arguments.location)
    with scratch_scope(spark):
        hits = search_documents(
            _require_existing(warehouse.postings),
            warehouse.index.documents(),
            request_df,
        ).hits
        for hit in hits.orderBy("rank", "property", "literal").toLocalIterator():
            highlight_fields = (
                [hit.property, repr(hit.highlighted)] if hit.highlighted else []
            )
            print(
                f"{hit.score:.4f}",
                hit.uri,
                hit.context or "",
                *highlight_fields,
                sep="\t",
            )


def _apply_changes(arguments: argparse.Namespace) -> None:
    """Apply a Parquet table of write requests to a search index, skipping files that were already applied."""
    spark = _get_session()
    index = SearchIndex(spark, arguments.location)
    requests = spark.read.schema(TABLE_SCHEMAS["doc_changes"]).parquet(
        arguments.changes
    )
    snapshot = index.snapshot()
    batches = {
        path: batch
        for path in requests.inputFiles()
        if not snapshot.includes(batch := Batch.of_files([path]))
    }
    if batches:
        requests = spark.read.schema(requests.schema).parquet(*map(unquote, batches))
        with scratch_scope(spark):
            index.record(
                apply_changes(index.documents(), requests), notes=dict(batches.values())
            )


def _clear_contexts(arguments: argparse.Namespace) -> None:
    """Delete the documents of the given graphs from a search index; an empty name means the default graph."""
    _require_existing(SearchIndex(_get_session(), arguments.location)).clear_contexts(
        name or None for name in arguments.graphs
    )


def _refresh(arguments: argparse.Namespace) -> None:
    """Sync the inverted index written by `load` after its documents were modified outside of `load`."""
    warehouse = loads.Warehouse.at(_get_session(), arguments.location)
    warehouse.postings.follow(_require_existing(warehouse.index))


def _compact(arguments: argparse.Namespace) -> None:
    """Compact the layers of a quad store and print the directories that are no longer needed."""
    quad_store = _require_existing(QuadStore(_get_session(), arguments.location))
    quad_store.compact()
    print(*quad_store.unused_layers(), sep="\n")


def _drop_graphs(arguments: argparse.Namespace) -> None:
    """Drop named graphs from a quad store."""
    _require_existing(QuadStore(_get_session(), arguments.location)).drop_graphs(
        arguments.graphs
    )


def _export_nquads(arguments: argparse.Namespace) -> None:
    """Export a quad store as N-Quads files."""
    write_nquads(
        _require_existing(QuadStore(_get_session(), arguments.location)).statements(),
        arguments.output,
    )


def _export_documents(arguments: argparse.Namespace) -> None:
    """Export a search index as JSON files."""
    index = _require_existing(SearchIndex(_get_session(), arguments.location))
    write_json_documents(
        index.documents(),
        arguments.output,
        arguments.batch_size,
        split_comma_separated(arguments.wkt_properties),
    )


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in get_available_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a directory of Parquet tables and write its result to OUTPUT/result."""
    job = get_available_jobs()[arguments.job]
    output_kwargs = (
        {"output": arguments.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    job(_get_session(), arguments.data, **output_kwargs).write.parquet(
        f"{arguments.output}/result"
    )


def _build_parser() -> argparse.ArgumentParser:
    option_specs = {
        "--source": {
            "required": True,
            "help": "comma-separated globs of RDF files; ** matches at any depth",
        },
        "--location": {"required": True, "help": "folder of the store or index"},
        "--output": {"required": True, "help": "new folder to write to"},
        "--data": {"required": True, "help": "folder of the Parquet tables"},
        "--changes": {"required": True, "help": "Parquet table of write requests"},
        "--strict": {
            "action": "store_true",
            "help": "fail on bad syntax instead of quarantining it",
        },
        "--shared-labels": {
            "action": "store_true",
            "help": "a blank node label means the same node in all files",
        },
        "--base-iri": {
            "help": "base for the relative IRIs of Turtle files that declare none"
        },
        "--default-format": {
            "choices": list(FORMAT_ENDINGS),
            "help": "format of files with an unknown ending",
        },
        "--mode": {"choices": FULLTEXT_MODES, "default": FULLTEXT_MODES[0]},
        "--properties": {
            "default": "",
            "help": "comma-separated predicates to index; all by default",
        },
        "--wkt-properties": {
            "default": "",
            "help": "comma-separated predicates that also get point and shape fields",
        },
        "--batch-size": {
            "type": int,
            "default": 1000,
            "help": "most documents per file",
        },
        "--property": {"help": "predicate to search; all literals by default"},
        "--subject": {"help": "search only the documents of this resource"},
        "--limit": {
            "type": int,
            "default": 10,
            "help": "most hits to print; 0 for all",
        },
        "--highlight": {
            "action": "store_true",
            "help": "print the matching values with the matches marked",
        },
        "query": {},
        "graphs": {"nargs": "+"},
        "job": {"choices": sorted(get_available_jobs()), "metavar": "job"},
    }
    load_options = (
        "--source --location --strict --shared-labels --base-iri --default-format"
    )
    commands = {
        "bulk-load": (_bulk_load, load_options),
        "fulltext-load": (_fulltext_load, f"{load_options} --mode --properties"),
        "load": (_load, f"{load_options} --mode --properties"),
        "validate": (_validate, "--source --output"),
        "search": (
            _search,
            "query --location --property --subject --limit --highlight",
        ),
        "apply-changes": (_apply_changes, "--changes --location"),
        "clear-contexts": (_clear_contexts, "graphs --location"),
        "refresh": (_refresh, "--location"),
        "compact": (_compact, "--location"),
        "drop-graphs": (_drop_graphs, "graphs --location"),
        "export-nquads": (_export_nquads, "--location --output"),
        "export-documents": (
            _export_documents,
            "--location --output --batch-size --wkt-properties",
        ),
        "jobs": (_list_jobs, ""),
        "run": (_run, "job --data --output"),
    }
    parser = argparse.ArgumentParser(
        prog="quadmill", description="Load, index and search RDF data with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in option_names.split():
            subparser.add_argument(option, **option_specs[option])
    return parser
