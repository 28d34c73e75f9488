"""Report data quality findings as on-call warnings or as errors that fail the run.

Warnings go to the ``reckonry.alerts`` logger; attach a handler to route them to a pager.
"""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame

from reckonry.errors import CheckFailed
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import get_checkpoint_dir

log = logging.getLogger(__name__)

_MAX_EXAMPLES = 20


def _format_examples(findings: DataFrame) -> str:
    rows = findings.selectExpr("to_json(struct(*))").take(_MAX_EXAMPLES + 1)
    examples = [row_json for (row_json,) in rows[:_MAX_EXAMPLES]]
    return "\n".join(examples + ["... and more"] * (len(rows) > _MAX_EXAMPLES))


def alert_on(findings: DataFrame, message: str) -> bool:
    """Log a warning with sample rows if there are any findings. Return whether any exist."""
    if examples := _format_examples(findings):
        log.warning("%s:\n%s", message, examples)
    return bool(examples)


def fail_on_violations(
    findings: DataFrame, message: str, lake: Lake | None = None
) -> None:
    """If there are any findings, write them all to Parquet and raise `CheckFailed` with the path.

    They are written under ``findings`` in the lake, or in the checkpoint directory without one.
    """
    if findings.isEmpty():
        return
    spark = findings.sparkSession
    path = (
        f"{lake.path() if lake else get_checkpoint_dir(spark)}/findings/{uuid4().hex}"
    )
    findings.write.parquet(path)
    stored = spark.read.parquet(path)
    raise CheckFailed(
        f"{message}: {stored.count()} findings in {path}\n{_format_examples(stored)}",
        path,
    )
