"""Checksum verification, parsing and dataset versioning for raw census files.

The operators take one row per file: ``file_name``, ``role``, ``pinned_sha256`` and ``content``.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import MISSING_LEVEL
from sparkmon.functions import text
from sparkmon.functions.sql import literal, struct
from sparkmon.income import INCOME, INCOME_CONTRACT
from sparkmon.operators.grouping import extend, summarize
from sparkmon.operators.ordered import add_row_index
from sparkmon.sources.tables import list_input_files, uri_segment

# Version of the parsing rules below. Bump it whenever they change so that the dataset ID changes too.
LOGIC_VERSION = "ingest-2"

# The fields of a raw line, in order.
RAW_FIELDS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "income",
)
DROPPED_FIELDS = tuple(
    name for name in RAW_FIELDS if name not in INCOME_CONTRACT.columns
)

# Fields in which '?' marks a missing response.
OPTIONAL_FIELDS = ("workclass", "occupation", "native_country")

# Output columns of parsed rows, keyed by destination.
COLUMNS = {
    **dict.fromkeys(
        ("development", "test"),
        ("file_name", "role", "line_no", *INCOME_CONTRACT.columns),
    ),
    "malformed_lines": ("file_name", "line_no", "n_fields", "line"),
    "files": (
        "file_name",
        "role",
        "pinned_sha256",
        "observed_sha256",
        "n_bytes",
        "n_lines",
        "status",
    ),
}

_MAX_REPORTED_FILES = 20
# Test files start with a header line.
_FIRST_DATA_LINE = "IF(role = 'test', 1, 0)"
_HAS_FIRST_FIELD = "line RLIKE " + literal(r"\A\s*+[^,]")
# Replace the common ', ' delimiter first so that the slower regex has little whitespace left to strip.
_PADDING_PATTERN = literal(r"\s(?:(?<![^,]\s)\s*+|(?<!\s\s)\s*+(?![^,]))")
_FIELDS = (
    f"split(regexp_replace(replace(line, ', ', ','), {_PADDING_PATTERN}, ''), ',')"
)


class RawDataError(RuntimeError):
    """A raw file is missing or does not match its pinned checksum."""


def read_folder(spark: SparkSession, folder: str, manifest_df: DataFrame) -> DataFrame:
    """Read the files listed in ``manifest_df`` (``file_name``, ``role``, ``pinned_sha256``) from a directory.

    Missing files have null content, and files that are not in the manifest are ignored.
    """
    binary_df = spark.read.format("binaryFile").load(folder)
    contents_df = binary_df.selectExpr(
        f"{uri_segment('_metadata.file_path')} AS file_name", "content"
    )
    listing_df = list_input_files(binary_df).selectExpr(
        f"{uri_segment('uri')} AS file_name", "X'' AS content"
    )
    unmatched_df = manifest_df.join(contents_df, "file_name", "left_anti").join(
        listing_df, "file_name", "left"
    )
    return contents_df.join(manifest_df, "file_name").unionByName(unmatched_df)


def _inspect_with_lines(files_df: DataFrame) -> DataFrame:
    """Return the :func:`inspect` columns plus ``lines``, hashing and splitting each file only once."""
    hashed_df = files_df.selectExpr(
        *(
            "file_name",
            "role",
            "pinned_sha256",
            "sha2(content, 256) AS observed_sha256",
        ),
        "bigint(octet_length(content)) AS n_bytes",
        r"split(string(content), '\n') AS lines",
    )
    return extend(
        hashed_df,
        n_lines=f"bigint(array_size(filter(lines, (line, i) -> i >= {_FIRST_DATA_LINE} AND {_HAS_FIRST_FIELD})))",
        status="IF(n_bytes IS NULL, 'missing', IF(observed_sha256 = pinned_sha256, 'ok', 'mismatch'))",
    )


def inspect(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` (ok, missing or mismatch), checksum, size and data line count."""
    return _inspect_with_lines(files_df).drop("lines")


def verify_integrity(file_status_df: DataFrame) -> None:
    """Raise :class:`RawDataError` listing the failed files if any are missing or have a checksum mismatch."""
    failures = (
        file_status_df.filter("status != 'ok'")
        .select("file_name", "status")
        .orderBy("file_name")
        .take(_MAX_REPORTED_FILES)
    )
    if failures:
        raise RawDataError(
            "refused raw files: "
            + ", ".join(f"{name} ({status})" for name, status in failures)
        )


def _clean_field(name: str) -> str:
    field_expr = f"get(fields, {RAW_FIELDS.index(name)})"
    if name == INCOME.name:
        return f"TRIM(TRAILING '.' FROM {field_expr})"
    if name in OPTIONAL_FIELDS:
        return f"IF({field_expr} = '?', {literal(MISSING_LEVEL)}, {field_expr})"
    return (
        text.as_integer(field_expr)
        if INCOME_CONTRACT.select(name)[0].is_numeric
        else field_expr
    )


def parse(files_df: DataFrame) -> DataFrame:
    """Parse files into all ingest outputs in one pass. ``destination`` is each row's key in :data:`COLUMNS`.

    Each file produces one metadata row. Each data line of a verified file becomes a typed row routed to the file's
    role, or goes to ``malformed_lines`` if its field count is wrong. Invalid values are left for validation to detect.
    """
    metadata_expr = struct({name: name for name in COLUMNS["files"][2:]})
    lines_expr = "posexplode(concat(array(NULL), IF(status = 'ok', lines, array()))) AS (line_no, line)"
    df = _inspect_with_lines(files_df).selectExpr(
        "file_name", "role", f"{metadata_expr} AS about", lines_expr
    )
    df = df.filter(
        f"line_no = 0 OR (line_no > {_FIRST_DATA_LINE} AND {_HAS_FIRST_FIELD})"
    )
    is_well_formed = f"size(fields) = {len(RAW_FIELDS)}"
    df = extend(
        df.selectExpr("*", f"explode(array({_FIELDS})) AS fields"),
        destination=f"CASE WHEN line_no = 0 THEN 'files' WHEN {is_well_formed} THEN role ELSE 'malformed_lines' END",
        about="IF(line_no = 0, about, NULL)",
        line=f"IF({is_well_formed}, NULL, line)",
        n_fields="size(fields)",
        **{name: _clean_field(name) for name in INCOME_CONTRACT.columns},
    )
    return df.select("*", "about.*").drop("about", "fields")


def dataset_id(file_status_df: DataFrame, files_per_chunk: int = 50_000) -> str:
    """Compute a dataset ID that changes whenever the file contents or parsing rules change.

    The ID hashes a JSON listing of the file checksums. SHA-256 is sequential, so the executors build the
    listing in chunks of a few megabytes, which are streamed to the driver and hashed in order.
    """
    rules = {
        "dropped": DROPPED_FIELDS,
        "files": {},
        "logic": LOGIC_VERSION,
        "missing_category": MISSING_LEVEL,
    }
    json_prefix, json_suffix = json.dumps(rules).split("{}")
    entry_expr = """concat(btrim(to_json(array(file_name)), '[]'), ': "', observed_sha256, '"') AS entry"""
    listing_df = add_row_index(
        file_status_df.filter("status != 'missing'").selectExpr(
            "file_name", entry_expr
        ),
        [],
        "file_name",
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(place, entry))).entry, ', ')"
    )
    chunks_df = summarize(
        extend(listing_df, chunk=f"place DIV {files_per_chunk}"),
        ["chunk"],
        entries=concat_expr,
    )
    digest = hashlib.sha256(f"{json_prefix}{{".encode())
    for chunk_index, entries in chunks_df.orderBy("chunk").toLocalIterator():
        digest.update(f"{', ' if chunk_index else ''}{entries}".encode())
    digest.update(f"}}{json_suffix}".encode())
    return f"{LOGIC_VERSION}-{digest.hexdigest()[:12]}"


def build_version_record(file_status_df: DataFrame) -> DataFrame:
    """Return one row with the dataset ID, parser version, and file and line counts, excluding missing files."""
    return summarize(
        file_status_df,
        [],
        dataset_id=literal(dataset_id(file_status_df)),
        logic_version=literal(LOGIC_VERSION),
        n_files="count(n_bytes)",
        n_development="coalesce(sum(IF(role = 'development', n_lines, 0)), 0)",
        n_test="coalesce(sum(IF(role = 'test', n_lines, 0)), 0)",
    )
