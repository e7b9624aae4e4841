"""The state snapshot export: CSV source and the cleaning into a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episcope import schemas
from episcope.functions.parsing import clean_text

_DATE_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([+-][0-9]{2}:?[0-9]{2}|Z)$"
_WHOLE = r"^-?[0-9]+$"


def read_snapshot_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read snapshot CSV files as text columns named by position, and the misshapen records.

    The export has a header whose names use dots and an unnamed first column;
    the header is skipped and the declared names are applied in file order.
    Blank fields stay empty strings so that cleaning sees them as written.
    Line breaks inside quotes belong to the value. A record with too few or too
    many fields is returned whole in the second table, as ``record`` beside its state.
    """
    columns = schemas.SNAPSHOT_RAW.fieldNames()
    rows = (spark.read
            .schema(T.StructType([*schemas.SNAPSHOT_RAW, T.StructField("record", T.StringType())]))
            .options(header=True, enforceSchema=True, multiLine=True, escape='"', emptyValue="",
                     mode="PERMISSIVE", columnNameOfCorruptRecord="record")
            .csv(path))
    return (rows.where(F.col("record").isNull()).select(*columns),
            rows.where(F.col("record").isNotNull()).select("state", "record"))


def by_position(raw: DataFrame) -> DataFrame:
    """Apply the declared snapshot column names by position."""
    if len(raw.columns) != len(schemas.SNAPSHOT_COLUMNS):
        raise ValueError(
            f"snapshot has {len(raw.columns)} columns, expected {len(schemas.SNAPSHOT_COLUMNS)}")
    return raw.toDF(*schemas.SNAPSHOT_COLUMNS)


def _typed(column: str, text: Column) -> Column:
    kind = schemas.snapshot_type(column).simpleString()
    if kind == "string":
        return text
    if kind == "date":
        return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "dd-MM-yyyy"))
    if kind == "timestamp":
        return F.when(text.rlike(_INSTANT_TEXT), text.try_cast("timestamp"))
    return F.when(text.rlike(_WHOLE), text.try_cast("long"))


def clean_snapshot(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed snapshot rows and the quarantine of cells that did not parse.

    Every row is kept and the row index dropped. Values are trimmed, blanks
    become NULL, and a non-blank value that does not fit its column's format
    becomes NULL in the typed table and a (state, column, raw_value) row in the
    quarantine. One projection; no shuffle.
    """
    named = by_position(raw)
    columns = [c for c in schemas.SNAPSHOT_COLUMNS if c != "row_index"]
    texts = {c: clean_text(F.col(c)) for c in columns}
    typed_cols = {c: _typed(c, texts[c]).alias(c) for c in columns}
    failures = F.array_compact(F.array(*[
        F.when(texts[c].isNotNull() & _typed(c, texts[c]).isNull(),
               F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
        for c in columns
    ]))
    staged = named.select(*typed_cols.values(), failures.alias("_failures"))
    typed = staged.select(*columns)
    quarantine = (staged
                  .select("state", F.explode("_failures").alias("f"))
                  .select("state", "f.column", "f.raw_value"))
    return typed, quarantine
