"""Flattening fetched feed documents into series cells and snapshot rows.

Each document is one row of the landing table (doc_id, endpoint, fetched_at,
http_status, body). Bodies are parsed with declared schemas by ``from_json``
and flattened with generators, so the whole step is a narrow, per-row
transformation that runs where the documents are; nothing is shuffled.
Documents that failed, do not parse or do not have the expected shape are
routed whole to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episcope import schemas
from episcope.functions.parsing import clean_text, parse_feed_count

SERIES_ENDPOINT = "api/v2/series"
SNAPSHOT_ENDPOINT = "api/v2/snapshot"

SERIES_COLUMNS = ["doc_id", "state", "district", "date", "type", "status", "count", "fetched_at"]
QUARANTINE_COLUMNS = ["doc_id", "endpoint", "fetched_at", "http_status", "reason"]

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([+-][0-9]{2}:?[0-9]{2}|Z)$"


def iso_date(text: Column) -> Column:
    """A yyyy-MM-dd text as a date; anything else gives NULL."""
    t = clean_text(text)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def offset_instant(text: Column) -> Column:
    """An ISO timestamp with offset as its instant; anything else gives NULL."""
    t = clean_text(text)
    return F.when(t.rlike(_INSTANT_TEXT), t.try_cast("timestamp"))


# JSON as its standard has it: double quotes only, and no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _in_array(body: Column, mark: Column) -> Column:
    """The text of an array of ``body`` and ``mark``.

    Spark's parser stops after the first JSON value and ignores what follows.
    Inside the array, text after the value breaks the array or changes its
    length, so a body passes only if all of it is one value.
    """
    return F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]"))


def valid_json(body: str) -> Column:
    """True if the whole text of the column is one JSON value; false for NULL."""
    mark = F.hex(F.xxhash64(body))
    items = F.from_json(_in_array(F.col(body), F.concat(F.lit('"'), mark, F.lit('"'))), "array<string>", _STRICT)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == mark), F.lit(False))


def _parse(body: str, body_schema: T.DataType) -> Column:
    """Struct of ``docs``, the parsed body and an end mark, and ``broken``, set if a part didn't fit the schema."""
    mark = F.concat(F.lit('{"'), F.hex(F.xxhash64(body)), F.lit('":null}'))
    schema = T.StructType([T.StructField("docs", T.ArrayType(body_schema)), T.StructField("broken", T.StringType())])
    text = F.concat(F.lit('{"docs":'), _in_array(F.col(body), mark), F.lit("}"))
    return F.from_json(text, schema, {**_STRICT, "columnNameOfCorruptRecord": "broken"})


def _keys_once(entries: Column) -> Column:
    """True if no key of a map repeats; an absent map has none."""
    keys = F.map_keys(entries)
    return entries.isNull() | (F.size(F.array_distinct(keys)) == F.size(keys))


def _days_ok(dates: Column) -> Column:
    """Every key is a date, and no date or metric repeats."""
    return (_keys_once(dates)
            & F.forall(F.map_keys(dates), lambda k: iso_date(k).isNotNull())
            & F.forall(F.map_values(dates), lambda day: day.isNull() | (
                _keys_once(day["delta"]) & _keys_once(day["delta7"]) & _keys_once(day["total"]))))


def _series_ok(doc: Column) -> Column:
    """Every state holds dated days, directly or under its districts, and no key repeats."""
    def state_ok(s):
        direct = s["dates"].isNotNull()
        nested = s["districts"].isNotNull() & _keys_once(s["districts"]) & F.forall(
            F.map_values(s["districts"]), lambda d: d["dates"].isNotNull() & _days_ok(d["dates"]))
        return (direct | nested) & (s["dates"].isNull() | _days_ok(s["dates"])) & (s["districts"].isNull() | nested)
    return doc.isNotNull() & _keys_once(doc) & F.forall(F.map_values(doc), state_ok)


def _snapshot_ok(doc: Column) -> Column:
    """No state or district repeats; a body without states has no rows but is usable."""
    return doc.isNull() | (_keys_once(doc) & F.forall(
        F.map_values(doc), lambda s: s.isNull() | _keys_once(s["districts"])))


def _triage(raw: DataFrame, prefix: str, body_schema, shape_ok, whole: bool) -> DataFrame:
    """Parse documents of one endpoint family and give each a reason or NULL.

    With ``whole`` a document is usable only if all its parts fit the schema;
    otherwise parts that don't fit are read as NULL. The body is parsed once;
    only documents with a part that doesn't fit are checked again, to tell
    broken text from valid JSON of another shape. The body itself is dropped.
    """
    docs = raw.where(F.col("endpoint").startswith(prefix))
    broken = F.col("_parsed.broken").isNotNull() | (F.size("_parsed.docs") != 2)
    ok = F.coalesce(shape_ok(F.col("_doc")), F.lit(False))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("failed_fetch"))
        .when(F.col("body").isNull(), F.lit("empty_body"))
        .when(broken & ~valid_json("body"), F.lit("unparseable"))
        .when((broken & F.lit(whole)) | ~ok, F.lit("misshaped"))
    )
    return (docs.withColumn("_parsed", _parse("body", body_schema))
            .withColumn("_doc", F.get("_parsed.docs", F.lit(0)))
            .withColumn("_reason", reason)
            .drop("body", "_parsed"))


def triage_series(raw: DataFrame) -> DataFrame:
    """Series documents parsed with their quarantine reason (NULL when usable).

    A document in which a key repeats is misshaped, since its values are ambiguous.
    """
    return _triage(raw, SERIES_ENDPOINT, schemas.SERIES_BODY, _series_ok, whole=True)


def triage_snapshots(raw: DataFrame) -> DataFrame:
    """Snapshot documents parsed with their quarantine reason (NULL when usable)."""
    return _triage(raw, SNAPSHOT_ENDPOINT, schemas.SNAPSHOT_BODY, _snapshot_ok, whole=False)


def quarantine_of(triaged: DataFrame) -> DataFrame:
    return triaged.where(F.col("_reason").isNotNull()).select(
        *QUARANTINE_COLUMNS[:-1], F.col("_reason").alias("reason"))


def _status_of(metric: Column) -> Column:
    """The metric key with its first letter upper-cased."""
    return F.concat(F.upper(F.substring(metric, 1, 1)), F.substring(metric, 2, 1 << 30))


_UNIT = T.StructType([
    T.StructField("district", T.StringType()),
    T.StructField("dates", schemas.SERIES_BODY.valueType["dates"].dataType),
])


def _units(s: Column) -> Column:
    """The dated series of a state object: its own, then one per district."""
    own = F.array_compact(F.array(
        F.when(s["dates"].isNotNull(),
               F.struct(F.lit(None).cast("string").alias("district"), s["dates"].alias("dates")))))
    empty = F.array_compact(F.array(F.lit(None).cast(_UNIT)))
    nested = F.coalesce(
        F.transform(F.map_entries(s["districts"]),
                    lambda e: F.struct(e["key"].alias("district"), e["value"]["dates"].alias("dates"))),
        empty)
    return F.concat(own, nested)


def flatten_series(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long series cells of usable series documents, and the quarantine.

    One row per leaf count: state and district keys as written (district NULL
    for a state document), the date key as a date, the block as series type,
    the metric key with an upper-case first letter as status and the value as
    a long. Refetched documents each give their own rows.
    """
    triaged = triage_series(raw)
    return series_cells(triaged), quarantine_of(triaged)


def series_cells(triaged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Long cells of the usable documents of a triaged series frame.

    ``carry`` names document columns (such as ``endpoint``) to keep on every cell.
    """
    usable = triaged.where(F.col("_reason").isNull())
    blocks = F.array(*[
        F.struct(F.lit(type_name).alias("type"), F.col("day")[block].alias("metrics"))
        for block, type_name in schemas.BLOCK_TYPES
    ])
    keep = ["doc_id", "fetched_at", *carry]
    cells = (usable
             .select(*keep, F.explode("_doc").alias("state", "s"))
             .select(*keep, "state", F.explode(_units(F.col("s"))).alias("u"))
             .select(*keep, "state", F.col("u.district").alias("district"),
                     F.explode("u.dates").alias("date_key", "day"))
             .select(*keep, "state", "district", "date_key", F.explode(blocks).alias("b"))
             .select(*keep, "state", "district", "date_key", F.col("b.type").alias("type"),
                     F.explode("b.metrics").alias("metric", "value"))
             .select(
                 "doc_id", "state", "district",
                 iso_date(F.col("date_key")).alias("date"),
                 "type",
                 _status_of(F.col("metric")).alias("status"),
                 parse_feed_count(F.col("value")).alias("count"),
                 "fetched_at", *carry))
    return cells


STATE_SNAPSHOT_COLUMNS = (
    ["doc_id", "fetched_at", "state"]
    + [f"{b}_{m}" for b in ("delta", "delta7", "total") for m in schemas.FEED_METRICS]
    + ["meta_date", "meta_last_updated", "meta_population", "meta_tested_date",
       "meta_tested_source", "meta_vaccinated_date"]
)


def flatten_state_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed wide row per snapshot document and state, and the quarantine.

    A state object counts when it holds a delta, delta7, total or meta block;
    district pages hold only districts and give no state row. Absent values
    are NULL, never 0, and values that do not parse become NULL.
    """
    triaged = triage_snapshots(raw)
    return state_snapshot_rows(triaged), quarantine_of(triaged)


def state_snapshot_rows(triaged: DataFrame) -> DataFrame:
    usable = triaged.where(F.col("_reason").isNull())
    states = usable.select("doc_id", "fetched_at", F.explode("_doc").alias("state", "s"))
    s = F.col("s")
    has_block = s["delta"].isNotNull() | s["delta7"].isNotNull() | s["total"].isNotNull() | s["meta"].isNotNull()
    metric_cols = [
        parse_feed_count(s[b][m]).alias(f"{b}_{m}")
        for b in ("delta", "delta7", "total") for m in schemas.FEED_METRICS
    ]
    meta = s["meta"]
    rows = states.where(s.isNotNull() & has_block).select(
        "doc_id", "fetched_at", "state", *metric_cols,
        iso_date(meta["date"]).alias("meta_date"),
        offset_instant(meta["last_updated"]).alias("meta_last_updated"),
        parse_feed_count(meta["population"]).alias("meta_population"),
        iso_date(meta["tested"]["date"]).alias("meta_tested_date"),
        meta["tested"]["source"].alias("meta_tested_source"),
        iso_date(meta["vaccinated"]["date"]).alias("meta_vaccinated_date"),
    )
    return rows


DISTRICT_SNAPSHOT_COLUMNS = (
    ["doc_id", "fetched_at", "state", "district", "meta_population"]
    + [f"total_{m}" for m in schemas.FEED_METRICS]
    + ["delta7_vaccinated1", "delta7_vaccinated2", "delta_confirmed", "delta_recovered", "notes"]
)


def flatten_district_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One wide row per snapshot document, state and district, and the quarantine."""
    triaged = triage_snapshots(raw)
    return district_snapshot_rows(triaged), quarantine_of(triaged)


def district_snapshot_rows(triaged: DataFrame) -> DataFrame:
    usable = triaged.where(F.col("_reason").isNull())
    e = F.col("e")
    rows = (usable
            .select("doc_id", "fetched_at", F.explode("_doc").alias("state", "s"))
            .where(F.col("s.districts").isNotNull())
            .select("doc_id", "fetched_at", "state", F.explode("s.districts").alias("district", "e"))
            .select(
                "doc_id", "fetched_at", "state", "district",
                parse_feed_count(e["meta"]["population"]).alias("meta_population"),
                *[parse_feed_count(e["total"][m]).alias(f"total_{m}") for m in schemas.FEED_METRICS],
                parse_feed_count(e["delta7"]["vaccinated1"]).alias("delta7_vaccinated1"),
                parse_feed_count(e["delta7"]["vaccinated2"]).alias("delta7_vaccinated2"),
                parse_feed_count(e["delta"]["confirmed"]).alias("delta_confirmed"),
                parse_feed_count(e["delta"]["recovered"]).alias("delta_recovered"),
                e["notes"].alias("notes"),
            ))
    return rows
