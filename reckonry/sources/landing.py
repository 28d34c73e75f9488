"""Readers for landing zone files. Each returns rows for the corresponding raw table.

The paths below are relative to the folder passed to each reader. Timestamps in directory names
are UTC, formatted as ``YYYYMMDDTHHMMSS`` with optional microseconds::

    events    <unit>/topic=T/ingest_date=D/ingest_hour=H/*.parquet
    partners  data/snapshot_date=D/vendor=V/sent_at=TIME/*.csv.gz
              control/snapshot_date=D/vendor=V/sent_at=TIME/*.csv
    gateway   ingest_date=D/pulled_at=TIME/<one JSON page per file>
    fee sheet snapshot_ts=TIME/pulled_at=TIME/*.csv
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reckonry.functions.expressions import literal, named_columns, is_in
from reckonry.functions.parsing import extract_partition_value
from reckonry.sources import schemas
from reckonry.storage.folders import Folder
from reckonry.storage.scratch import broadcast_if_small, materialize

FOLDER_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"
# RFC 4180. Only an unquoted empty field is null; a quoted empty field is an empty string.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\0"}
CONTROL_COLUMNS = {
    "data_file": "string",
    "trailer_rows": "bigint",
    "trailer_paise": "bigint",
}

_HAS_PARQUET_MAGIC = (
    "substring(content, 1, 4) || substring(content, -4) = binary('PAR1PAR1')"
)
_FAILED_FILE_PATTERN = re.compile(
    r"FAILED_READ_FILE\S* Encountered error while reading file (\S+)\.\s"
)


@dataclass(frozen=True)
class VendorFormat:
    """A vendor's CSV layout: ordered columns and SQL expressions for missing standard columns."""

    columns: tuple[str, ...] = schemas.PARTNER_FILE_COLUMNS
    mapping: Mapping[str, str] = field(default_factory=dict)
    delimiter: str = ","


class DailyPartnerFiles(NamedTuple):
    """All vendor deliveries for one day. ``damaged`` lists the corrupt files, if any."""

    day: date
    lines: DataFrame
    controls: DataFrame
    damaged: DataFrame | None = None


def _read_files(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    columns: Mapping[str, str],
    *extra_exprs: str,
    **options: str,
) -> DataFrame:
    """Read the given files and directories and add a ``_path`` column. ``paths`` may be empty."""
    reader = spark.read.format(file_format).schema(schemas.to_ddl(columns))
    df = reader.load(paths, recursiveFileLookup="true", **options)
    return df.selectExpr(
        "*", f"{_url_decode_expr('_metadata.file_path')} AS _path", *extra_exprs
    )


def _read_csv(
    spark: SparkSession, paths: list[str], columns: Iterable[str], **options: str
) -> DataFrame:
    """Eagerly read CSVs as strings, raising on read errors and numbering each file's rows from 1.

    In multi-line mode a single task reads each file sequentially, so numbering needs no shuffle.
    """
    read_order_expr = "monotonically_increasing_id() AS _read_order"
    string_columns = dict.fromkeys(columns, "string")
    df = materialize(
        _read_files(
            spark,
            paths,
            "csv",
            string_columns,
            read_order_expr,
            **CSV_OPTIONS,
            **options,
        )
    )
    file_offsets_df = broadcast_if_small(
        df.groupBy("_path").agg(*named_columns(_top="min(_read_order)"))
    )
    return df.join(file_offsets_df, "_path").selectExpr(
        "*", "_read_order - _top + 1 AS _file_row"
    )


def _read_skipping_corrupt_files(
    read: Callable[[list[str]], DataFrame], paths: list[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Retry an eager reader until it succeeds, excluding each path that contains a corrupt file.

    Returns the rows from the remaining paths and the error message for each corrupt file.
    """

    def normalize_path(path: str) -> str:
        return re.sub(r"^\w+:(//[^/]*)?", "", path) + "/"

    errors = {}
    while True:
        try:
            return read(paths), errors
        except (Py4JJavaError, PySparkException) as error:
            message = str(error)
            failed_file = (
                unquote(match[1])
                if (match := _FAILED_FILE_PATTERN.search(message))
                else ""
            )
            remaining_paths = [
                path
                for path in paths
                if not normalize_path(failed_file).startswith(normalize_path(path))
            ]
            if len(remaining_paths) == len(paths):
                raise
            paths, errors[failed_file] = (
                remaining_paths,
                [match[0], *re.findall("Caused by: (.*)", message)][-1],
            )


def create_string_df(spark: SparkSession, **columns: Iterable[str]) -> DataFrame:
    """Create a DataFrame with one string column per keyword argument, such as a list of paths."""
    arrays = {
        name: pa.array(list(values), pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def _url_decode_expr(expr: str) -> str:
    return f"if(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"


def _partition_value_expr(name: str) -> str:
    return _url_decode_expr(extract_partition_value("_path", f"/{name}"))


def _partition_timestamp_expr(name: str) -> str:
    return f"to_timestamp_ntz({extract_partition_value('_path', f'/{name}')}, {literal(FOLDER_TIME_FORMAT)})"


def list_event_files(
    spark: SparkSession, folder: str, unit: str, days: list[date]
) -> DataFrame:
    """List a unit's event file paths for the given ingest dates without scanning other dates."""
    landing_dir = Folder(spark, f"{folder}/{unit}")
    pattern = f"*/ingest_date={{{','.join(map(str, days))}}}/*/*.parquet"
    paths_df = create_string_df(spark, path=landing_dir.matches(pattern))
    if not landing_dir.has("_spark_metadata"):
        return paths_df
    # A streaming sink may contain orphan files from failed tasks; its commit log excludes them.
    sink_df = spark.read.schema("event_id string, ingest_date date").parquet(
        landing_dir.path
    )
    committed_df = (
        sink_df.filter(is_in("ingest_date", days))
        .select("_metadata.file_name")
        .distinct()
    )
    file_names_df = paths_df.selectExpr(
        "path", "substring_index(path, '/', -1) AS file_name"
    )
    return file_names_df.join(committed_df, "file_name", "left_semi").select("path")


def read_event_files(
    spark: SparkSession, paths: list[str], loaded_at: datetime
) -> DataFrame:
    """Read event files and add the load timestamp.

    Compacted files store each record's original file name and row number, which take precedence.
    """
    columns = schemas.ENVELOPE | {"_file_name": "string", "_file_row": "bigint"}
    df = _read_files(
        spark, paths, "parquet", columns, "_metadata.row_index + 1 AS _place"
    )
    return df.selectExpr(
        f"coalesce(topic, {_partition_value_expr('topic')}) AS topic",
        *(column for column in schemas.ENVELOPE if column != "topic"),
        "coalesce(_file_name, _path) AS _file_name",
        "coalesce(_file_row, _place) AS _file_row",
        f"{literal(loaded_at)} AS _loaded_at",
    )


def read_valid_event_files(
    spark: SparkSession, paths: list[str], loaded_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the events from valid files, and the ``file_name`` and ``error`` of corrupt ones.

    A single magic-byte check finds all truncated or non-Parquet files. Only corruption inside a
    file requires a retry.
    """
    binary_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup="true")
    parquet_paths = {
        path
        for (path,) in binary_df.filter(_HAS_PARQUET_MAGIC).select("path").collect()
    }
    events_df, errors = _read_skipping_corrupt_files(
        lambda remaining_paths: materialize(
            read_event_files(spark, remaining_paths, loaded_at)
        ),
        sorted(parquet_paths),
    )
    errors |= dict.fromkeys(
        set(paths) - parquet_paths, "the file does not begin and end as Parquet"
    )
    return events_df, create_string_df(spark, file_name=errors, error=errors.values())


def list_partner_snapshot_dates(spark: SparkSession, folder: str) -> list[date]:
    """List the snapshot dates that have data files from any vendor, oldest first."""
    partition_paths = Folder(spark, folder).matches("data/snapshot_date=????-??-??")
    return [date.fromisoformat(path.rsplit("=", 1)[1]) for path in partition_paths]


def read_partner_day(
    spark: SparkSession,
    folder: str,
    day: date,
    formats: Mapping[str, VendorFormat] | None = None,
) -> DailyPartnerFiles:
    """Read a day's vendor deliveries as strings. ``formats`` maps vendors to non-standard layouts.

    A delivery that contains a corrupt file is skipped entirely, without affecting the others.
    """
    formats, landing_dir = formats or {}, Folder(
        spark, f"{folder}/data/snapshot_date={day}"
    )
    custom_paths = {
        vendor: landing_dir.matches(f"vendor={vendor}/sent_at=*") for vendor in formats
    }
    standard_paths = sorted(
        set(landing_dir.matches("vendor=*/sent_at=*")).difference(
            *custom_paths.values()
        )
    )
    dfs, errors = [], {}
    for layout, delivery_paths in [
        (VendorFormat(), standard_paths),
        *zip(formats.values(), custom_paths.values()),
    ]:
        lines_df, read_errors = _read_skipping_corrupt_files(
            partial(_read_partner_lines, spark, day, layout), delivery_paths
        )
        dfs.append(lines_df)
        errors |= read_errors
    controls_df = read_partner_controls(spark, folder, day)
    corrupt_files_df = _build_corrupt_files_df(spark, day, errors) if errors else None
    return DailyPartnerFiles(
        day, reduce(DataFrame.union, dfs), controls_df, corrupt_files_df
    )


def _read_partner_lines(
    spark: SparkSession, day: date, layout: VendorFormat, paths: list[str]
) -> DataFrame:
    return _read_csv(spark, paths, layout.columns, sep=layout.delimiter).selectExpr(
        f"{_partition_value_expr('vendor')} AS vendor",
        f"'{day}' AS snapshot_date",
        *(
            f"string({layout.mapping.get(c, c)}) AS {c}"
            for c in schemas.PARTNER_FILE_COLUMNS
        ),
        "_path AS _file_name",
        "_file_row",
        f"{_partition_timestamp_expr('sent_at')} AS _loaded_at",
        f"{_partition_timestamp_expr('sent_at')} AS _file_loaded_at",
    )


def _build_corrupt_files_df(
    spark: SparkSession, day: date, errors: Mapping[str, str]
) -> DataFrame:
    return create_string_df(spark, _path=errors, error=errors.values()).selectExpr(
        f"{_partition_value_expr('vendor')} AS vendor",
        f"{literal(day)} AS snapshot_date",
        f"{_partition_timestamp_expr('sent_at')} AS file_loaded_at",
        "_path AS file_name",
        "error",
    )


def read_partner_controls(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Read the control totals of all deliveries for a day, one row per data file."""
    paths = Folder(spark, folder).matches(f"control/snapshot_date={day}")
    return _read_files(spark, paths, "csv", CONTROL_COLUMNS, **CSV_OPTIONS).selectExpr(
        f"{_partition_value_expr('vendor')} AS vendor",
        f"'{day}' AS snapshot_date",
        "trailer_rows",
        "trailer_paise",
        "data_file AS _file_name",
        f"{_partition_timestamp_expr('sent_at')} AS _file_loaded_at",
    )


def read_gateway_pages(
    spark: SparkSession, folder: str, pull_date: date | None
) -> DataFrame:
    """Read unparsed gateway pages, one per row, for ``pull_date`` or for all dates if None."""
    paths = Folder(spark, folder).matches(f"ingest_date={pull_date or '*'}")
    return _read_files(
        spark, paths, "text", {"value": "string"}, wholetext="true"
    ).selectExpr(
        "value AS raw",
        "_path AS _file_name",
        f"{_partition_timestamp_expr('pulled_at')} AS _loaded_at",
    )


def read_fee_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read all fee sheet snapshots as strings."""
    paths = Folder(spark, folder).matches("snapshot_ts=*")
    return _read_csv(spark, paths, schemas.FEE_SHEET_COLUMNS).selectExpr(
        *schemas.FEE_SHEET_COLUMNS,
        f"{_partition_value_expr('snapshot_ts')} AS snapshot_ts",
        "_path AS _file_name",
        "_file_row",
        f"{_partition_timestamp_expr('pulled_at')} AS _loaded_at",
    )
