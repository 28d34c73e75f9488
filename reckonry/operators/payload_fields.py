"""Extract optional payload fields that were mapped to columns after the tables were populated.

Fields are specified as ``{"state.co_lending_share_bps": "integer"}``. Each column is named after
its field.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from reckonry.functions.parsing import integer, iso_date, utc_time

FieldTypes = Mapping[str, str]

TYPE_PARSERS = {"text": str, "integer": integer, "date": iso_date, "time": utc_time}


def resolve_column_names(fields: FieldTypes) -> list[str]:
    """Return each field's column name, raising ValueError for an unsupported path or type."""
    for path, field_type in fields.items():
        if (
            not re.fullmatch(r"(data|state)\.[a-z][a-z0-9_]*", path)
            or field_type not in TYPE_PARSERS
        ):
            raise ValueError(
                f"{path}={field_type} is not data.NAME or state.NAME as one of {[*TYPE_PARSERS]}"
            )
    return [path.split(".")[1] for path in fields]


def with_fields(history: DataFrame, fields: FieldTypes) -> DataFrame:
    """Add the fields as columns to the loan history by parsing each row's stored JSON."""
    columns = []
    for name, (path, field_type) in zip(resolve_column_names(fields), fields.items()):
        extract_expr = f"from_json({path.split('.')[0]}_json, '{name} string').{name}"
        columns.append(f"{TYPE_PARSERS[field_type](extract_expr)} AS {name}")
    return history.selectExpr("*", *columns)
