"""The first step of the jobs: take in a feed or files, and set aside what cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from orderloom.schemas.spec import TableSpec
from orderloom.scratch import Scratch
from orderloom.sinks.runs import JobRun
from orderloom.sources.exports import EXPORT_ROW_CAP, Exports, read_exports
from orderloom.sources.paging import audit_fetches, pages_read
from orderloom.sources.responses import Feed, is_valid_response, unwrap_pages


class IncompleteInputError(RuntimeError):
    """A fetch broke off or a file is unusable, so publishing would lose the rows it held."""


def ingest_feed(
    responses: DataFrame, feed: Feed, run: JobRun, scratch: Scratch, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Parse each response once; return the unwrapped pages and which of them were read.

    Failed responses and fetches that broke off go to the quarantine. If ``strict``, such a fetch
    then stops the job.
    """
    pages = scratch.materialize(unwrap_pages(responses, feed))
    run.quarantine(
        "failed_responses",
        pages.drop("records"),
        ~is_valid_response(),
        responses=count("*"),
    )
    read = scratch.materialize(pages_read(pages, feed))
    run.quarantine(
        "broken_fetches",
        audit_fetches(pages, read),
        ~col("complete"),
        fetches=count("*"),
        records=F.sum("records_read"),
    )
    if strict and run.counts["broken_fetches"]:
        raise IncompleteInputError(
            f"{run.counts['broken_fetches']} of {run.counts['fetches']} fetches broke off;"
            f" they are listed under {run.folder.path}"
        )
    return pages, read


def ingest_files(
    files: DataFrame,
    spec: TableSpec,
    run: JobRun,
    scratch: Scratch,
    strict: bool,
    row_cap: int = EXPORT_ROW_CAP,
) -> Exports:
    """Decode each file once and check it against ``spec``.

    The quarantine's ``suspect_files`` lists the files that are unreadable or unrecognised, and
    those that are loaded although their labels differ, cells lie under a blank or repeated label,
    or they reach ``row_cap`` and so may be cut short. If ``strict``, an unreadable or unrecognised
    file then stops the job.
    """
    exports = read_exports(files, spec, scratch)
    findings = {
        "unreadable": col("problem").isNotNull(),
        "unrecognised": col("unrecognised"),
        "with_ignored_cells": col("ignored_cells") > 0,
        "labels_differ": expr(
            "size(concat(missing_labels, extra_labels)) > 0"
        ).eqNullSafe(True),
        "at_row_cap": col("record_count") >= row_cap,
    }
    run.quarantine(
        "suspect_files",
        exports.files.withColumns(findings),
        expr(" OR ".join(findings)),
        files=count("*"),
        records=F.sum("record_count"),
        **{f"files_{name}": count_if(name) for name in findings},
    )
    unusable = run.counts["files_unreadable"] + run.counts["files_unrecognised"]
    if strict and unusable:
        raise IncompleteInputError(
            f"{unusable} of {run.counts['files']} files are unreadable or lack needed labels;"
            f" they are listed under {run.folder.path}"
        )
    return exports
