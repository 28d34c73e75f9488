"""Document representation and edge-case handling shared by all operators.

- Null text is treated as empty, but stays null in operators that return text.
- Every row is a separate document, even if it duplicates another row or another row's doc_id.
- Documents are ordered by doc_id (nulls last), then text. "Earlier" and "first" refer to this order.
- Other columns pass through unchanged, regardless of name. An input column is only replaced when
  an operator documents an output column with the same name.
- Empty input gives an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct
from pyspark.sql.types import IntegralType

from reckonry.storage.scratch import materialize


class Corpus:
    """Documents with a unique, ordered ``key`` and the input columns packed into a ``row`` struct.

    The key is the doc_id if all ids are distinct integers. Otherwise the rows are sorted and
    assigned a surrogate key once.
    """

    def __init__(self, docs_df: DataFrame):
        self.spark = docs_df.sparkSession
        self._keys_are_ids = _has_distinct_integer_ids(docs_df)
        packed_df = docs_df.select(struct("*").alias("row"))
        if self._keys_are_ids:
            packed_df = packed_df.withColumn("key", col("row.doc_id").cast("long"))
        else:
            # The last sort key avoids skew by spreading heavily duplicated rows across tasks.
            sort_keys = col("row.doc_id").asc_nulls_last(), "row.text", "read_by"
            sorted_df = packed_df.withColumn("read_by", spark_partition_id()).orderBy(
                *sort_keys
            )
            packed_df = materialize(
                sorted_df.selectExpr("row", "monotonically_increasing_id() AS key")
            )
        self.rows = packed_df.withColumn("text", text_or_empty("row.text"))
        self.texts = self.rows.select("key", "text")

    def beside(self, results_df: DataFrame) -> DataFrame:
        """Left join the documents to ``results_df``, which must have at most one row per key."""
        return self.rows.join(results_df, "key", "left")

    def as_doc_ids(self, results_df: DataFrame, column: str) -> DataFrame:
        """Replace the keys in ``column`` with the corresponding doc_ids."""
        if self._keys_are_ids:
            return results_df
        ids_df = self.rows.selectExpr(f"key AS {column}", "row.doc_id AS _doc_id")
        return (
            results_df.join(ids_df, column)
            .drop(column)
            .withColumnRenamed("_doc_id", column)
        )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def unpack_rows(packed_df: DataFrame, **result_exprs: str) -> DataFrame:
    """Restore the input columns from ``row``, adding or replacing those given as ``name="SQL"``."""
    result_columns = {name: F.expr(expr) for name, expr in result_exprs.items()}
    columns = [
        result_columns.pop(name.lower(), col("row").getField(name)).alias(name)
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *columns, *(column.alias(name) for name, column in result_columns.items())
    )


def unpack_with_new_text(packed_df: DataFrame, **result_exprs: str) -> DataFrame:
    """Call ``unpack_rows``, updating ``text`` and any integer ``n_chars`` from non-null ``new_text``."""
    text_exprs = {"text": "coalesce(new_text, row.text)"}
    column_types = {
        field.name: field.dataType for field in packed_df.schema["row"].dataType
    }
    if isinstance(column_types.get("n_chars"), IntegralType):
        text_exprs["n_chars"] = "coalesce(length(new_text), row.n_chars)"
    return unpack_rows(packed_df, **text_exprs, **result_exprs)


def _has_distinct_integer_ids(docs_df: DataFrame) -> bool:
    ids_df = docs_df.select("doc_id")
    return (
        isinstance(ids_df.schema[0].dataType, IntegralType)
        and ids_df.groupBy("doc_id")
        .count()
        .filter("doc_id IS NULL OR count > 1")
        .count()
        == 0
    )
