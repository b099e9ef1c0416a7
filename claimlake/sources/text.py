"""Tables delivered as text files.

Text that is no real date or number becomes NULL and never stops a load; the
sender gets a list of it. Files hold one header line each; quotes inside values
are doubled. An empty value is NULL, and a quoted empty one is an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.functions.text import is_blank, strip_ws
from claimlake.sources.schemas import SCHEMAS, check_schema

#: For writing and reading: quotes are doubled, edge spaces and line breaks kept.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for an empty value while a file is read, so that a quoted empty text isn't taken for one.
MISSING = "\x00"
#: What a value must look like to be read as a type at all.
FORMS = {
    T.DateType(): r"^\d{4}-\d{2}-\d{2}$",
    T.TimestampType(): r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:?\d{2})?)?$",
    T.DoubleType(): r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$",
    T.LongType(): r"^[+-]?\d+$",
}
REJECTED = "rejected_columns"


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """All values as they stand in the files. A file is read by one task, since
    line breaks inside values hide where a row starts, so deliver many files."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue=MISSING, emptyValue="").csv(path)


def _value(field: T.StructField) -> Column:
    text = strip_ws(field.name)
    return F.when(text.rlike(FORMS[field.dataType]), text.try_cast(field.dataType))


def _rejected(field: T.StructField) -> Column:
    """The value is there, isn't NaN and can't be read. Blank text counts as missing."""
    nan = F.lower(strip_ws(field.name)) == "nan" if field.dataType == T.DoubleType() else F.lit(False)
    return ~is_blank(field.name) & ~nan & _value(field).isNull()


def _typed(text: DataFrame, table: str) -> list[T.StructField]:
    """The declared columns that are not text."""
    return [f for f in SCHEMAS[table].fields if f.dataType != T.StringType() and f.name in text.columns]


def parse_table(text: DataFrame, table: str = "claims") -> DataFrame:
    """Rows of text with the declared types of ``table`` and ``rejected_columns``:
    the columns whose text can't be read, in declared order, joined by ``;``.

    Every row stays one row. Text columns and columns beyond the declared ones are
    unchanged. Missing values and NaN are NULL and not rejected.
    """
    fields = _typed(text, table)
    names = F.concat_ws(";", *[F.when(_rejected(f), F.lit(f.name)) for f in fields])
    parsed = {f.name: _value(f) for f in fields}
    rows = text.withColumn(REJECTED, F.when(names != "", names)).withColumns(parsed)
    return check_schema(rows, table)


def rejected_values(text: DataFrame, table: str = "claims", keys: tuple[str, ...] = ("batch_id", "claim_id")) -> DataFrame:
    """Each text that can't be read, with its row's keys and its column, for the sender."""
    found = F.array_compact(F.array(*[
        F.when(_rejected(f), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("rejected_text"))) for f in _typed(text, table)]))
    return text.select(*keys, F.explode(found).alias("r")).select(*keys, "r.*")


def load_text_claims(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load claims from text files into typed claims, stored under ``out`` beside
    the rejected texts."""
    text = read_text_files(spark, path)
    parse_table(text).write.mode("errorifexists").parquet(f"{out}/claims")
    rejected_values(text).write.mode("errorifexists").parquet(f"{out}/rejected_values")
    return spark.read.parquet(f"{out}/claims")
