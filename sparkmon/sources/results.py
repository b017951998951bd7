"""Read study result files, which are JSON and CSV with varying schemas, without failing on malformed ones.

The parsers take one row per file: ``path``, ``study``, ``kind`` and ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions import text
from sparkmon.functions.documents import with_json_object
from sparkmon.functions.sql import literal, alias_expressions, is_in
from sparkmon.sources.tables import list_input_files, uri_segment

# File name regex for each kind of result file.
_FILE_KIND_PATTERNS = {
    "training": r".*training(?<!retraining).*\.json",
    "retraining": r".*retraining.*\.json",
    "drift": r".*drift.*\.json",
    "rollback": r".*rollback.*\.json",
    "smoke": r".*smoke.*\.json",
    "load_test": r"load_test.*\.csv",
    "drift_trials": r"drift_trials.*\.csv",
    "drift_latency": r"drift.*latency.*\.csv",
    "notes": r".*\.md",
}


def read_study(spark: SparkSession, folder: str) -> DataFrame:
    """Read the result files in a study folder, or in all study folders that match a glob pattern.

    A Spark-written dataset, ``name/part-*.json``, is classified like a file named ``name.json``.
    """
    scan_df = spark.read.format("binaryFile").load(
        f"{folder}/{{*.json,*.csv,*.md,*/part-*.json,*/part-*.csv}}"
    )
    contents_df = scan_df.selectExpr(
        "_metadata.file_path AS path", "string(content) AS content"
    )
    is_part_file = f"startswith({uri_segment('path')}, 'part-')"
    # Normalize local file URIs: the listing has more slashes after the scheme than the scan does.
    listed_df = list_input_files(scan_df).selectExpr(
        "regexp_replace(uri, '^file:/+', 'file:/') AS path", "'' AS content"
    )
    files_df = contents_df.unionByName(
        listed_df.filter(f"NOT {is_part_file}").join(
            contents_df.select("path"), "path", "left_anti"
        )
    )
    name_expr = f"IF({is_part_file}, concat({uri_segment('path', -2)}, '.', substring_index(path, '.', -1)), {uri_segment('path')})"
    kind_cases = " ".join(
        f"WHEN {text.matches(name_expr, pattern)} THEN {literal(kind)}"
        for kind, pattern in _FILE_KIND_PATTERNS.items()
    )
    study_expr = uri_segment("path", f"IF({is_part_file}, -3, -2)")
    classified_df = files_df.selectExpr(
        "path", f"{study_expr} AS study", f"CASE {kind_cases} END AS kind", "content"
    )
    return classified_df.filter("kind IS NOT NULL")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the result files from a folder that has one subfolder per study."""
    return read_study(spark, f"{folder}/*")


def parse_json_files(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Parse files of the given kinds into a ``members`` column, which is null for a malformed file."""
    return with_json_object(
        files_df.filter(is_in("kind", kinds)), "content", "members"
    ).drop("content")


def find_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files from :func:`parse_json_files` that do not contain a complete JSON object."""
    return parsed_df.filter("members IS NULL").select("path", "study", "kind")


def parse_csv_files(
    files_df: DataFrame, kind: str, column_types: dict[str, str]
) -> DataFrame:
    """Parse all CSV files of a kind to the schema ``{column: type}``, using each file's own header.

    Spark's CSV reader matches columns across files by position. Here they are matched by name, in
    any order. Missing columns, empty cells and values of the wrong type become null.
    """
    split_df = files_df.filter(is_in("kind", [kind])).selectExpr(
        "path", "study", r"split(content, '\n') AS lines"
    )
    indices_expr = f"transform({literal(list(column_types))}, name -> int(array_position(split(lines[0], ','), name)) - 1)"
    indexed_df = split_df.selectExpr(
        "path", "study", f"{indices_expr} AS places", "lines"
    )
    lines_df = indexed_df.selectExpr(
        "path", "study", "places", "explode(slice(lines, 2, size(lines))) AS line"
    )
    cells_df = lines_df.filter("line != ''").selectExpr(
        "path", "study", "places", "split(line, ',') AS cells"
    )
    casts = {
        name: text.as_type(f"get(cells, places[{i}])", sql_type)
        for i, (name, sql_type) in enumerate(column_types.items())
    }
    return cells_df.selectExpr("path", "study", *alias_expressions(casts))
