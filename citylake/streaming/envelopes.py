"""Message envelopes of the streamed feeds and the current-state merge.

A message value is a JSON envelope ``{_dataset_id, _unique_key, _fetched_at,
record}``.  Feeds resend full snapshots, so the same key arrives many times;
the current state of a key merges its records field by field: an absent field
keeps its earlier value, an explicit null overwrites it.  Messages are ordered
by fetch time, then broker time, partition and offset, so an older message
never overwrites a newer one, whatever order the batches arrive in.

Everything here works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = "struct<_dataset_id:string,_unique_key:string,_fetched_at:string,record:string>"
# Schema of the broker log the feeds are read from.
MESSAGE_SCHEMA = "topic string, partition int, offset long, key binary, value string, timestamp timestamp"


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add envelope columns and ``parsed`` (a JSON object with an object record).

    ``dataset_id`` is ``_dataset_id``, else the topic after its last dot;
    ``message_key`` is the key as UTF-8 text; ``fetched_ts`` the fetch time as
    a UTC timestamp (NULL if it does not parse).
    """
    env = F.from_json(F.col("value"), ENVELOPE_SCHEMA)
    df = messages.withColumn("__env", env)
    record = F.col("__env")["record"]
    # Only an object can be read as a struct, whatever its fields; a text that starts with "{" is no record.
    parsed = F.try_variant_get(F.try_parse_json("value"), "$.record", "struct<none:boolean>").isNotNull()
    return (df.withColumn("parsed", parsed)
            .withColumn("dataset_id", F.coalesce(F.col("__env")["_dataset_id"],
                                                 F.substring_index(F.col("topic"), ".", -1)))
            .withColumn("unique_key", F.col("__env")["_unique_key"])
            .withColumn("fetched_at", F.col("__env")["_fetched_at"])
            .withColumn("fetched_ts", F.try_to_timestamp(F.col("__env")["_fetched_at"]))
            .withColumn("record_json", record)
            .withColumn("message_key", F.col("key").cast("string"))
            .drop("__env"))


def record_field_text(record_json: Column, field: Column) -> Column:
    """A record field as text: strings and numbers as written, objects as
    key-sorted compact JSON; NULL when absent or null."""
    raw = F.from_json(record_json, "map<string,string>")[field]
    return F.when(F.ltrim(raw).startswith("{"), F.to_json(F.try_parse_json(raw))).otherwise(raw)


def state_key(df: DataFrame) -> Column:
    """The record field named by ``_unique_key``, else the message key, else
    the fetch time text."""
    return F.coalesce(record_field_text(F.col("record_json"), F.col("unique_key")),
                      F.col("message_key"), F.col("fetched_at"))


def message_order() -> Column:
    """Sort key of a message within its key: fetch time, broker time,
    partition, offset."""
    return F.struct(F.col("fetched_ts").alias("f"), F.col("timestamp").alias("t"),
                    F.col("partition").alias("p"), F.col("offset").alias("o"))


def field_updates(parsed: DataFrame) -> DataFrame:
    """The record fields of parsed messages that can still matter to the current state:
    ``(dataset_id, state_key, field, value_json, ord, fetched_ts)``.

    A message overwrites all of an older one of its key with the same fields, so
    only the newest message of each key and set of fields is taken apart.

    ``value_json`` is the field's compact JSON: strings quoted, an explicit
    null as ``null``, numbers and objects as written in the record.  Each such
    record is parsed once into a typed map and a raw-text map, zipped on the
    field name, so the cost stays linear in the number of fields.
    """
    ok = parsed.where(F.col("parsed")).withColumn("__ms", F.from_json(F.col("record_json"), "map<string,string>"))
    raw_key = F.col("__ms")[F.col("unique_key")]
    key_text = F.when(F.ltrim(raw_key).startswith("{"), F.to_json(F.try_parse_json(raw_key))).otherwise(raw_key)
    keyed = ok.select("dataset_id", F.coalesce(key_text, F.col("message_key"), F.col("fetched_at")).alias("state_key"),
                      F.array_sort(F.map_keys("__ms")).alias("names"), "record_json", message_order().alias("ord"))
    newest = keyed.groupBy("dataset_id", "state_key", "names").agg(F.max_by("record_json", "ord").alias("record_json"), F.max("ord").alias("ord"))
    maps = newest.withColumns({"__mv": F.from_json("record_json", "map<string,variant>"), "__ms": F.from_json("record_json", "map<string,string>")})
    pairs = F.map_zip_with("__mv", "__ms", lambda k, v, raw: F.struct(v.alias("v"), raw.alias("raw")))
    fields = maps.select("dataset_id", "state_key", "ord", F.explode(pairs).alias("field", "pair"))
    kind = F.schema_of_variant(F.col("pair.v"))
    value_json = (F.when(kind == "STRING", F.to_json(F.col("pair.v")))
                  .when(F.col("pair.raw").isNull(), F.lit("null"))
                  .otherwise(F.col("pair.raw")))
    return fields.select("dataset_id", "state_key", "field", value_json.alias("value_json"), "ord", F.col("ord.f").alias("fetched_ts"))


def merge_state(updates: DataFrame) -> DataFrame:
    """Fold field updates (and earlier state rows of the same shape) into the
    current state: per (dataset, key, field) the value of the latest message,
    and per key the greatest fetch time.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs a
    few rows per partition, not all its messages.
    """
    per_field = updates.groupBy("dataset_id", "state_key", "field").agg(
        F.max_by("value_json", "ord").alias("value_json"), F.max("ord").alias("ord"),
        F.max("fetched_ts").alias("fetched_ts"))
    return per_field


def current_state(messages: DataFrame) -> DataFrame:
    """Batch view of the current state of every key of a message log:
    ``(dataset_id, state_key, field, value_json, last_fetched_at)``."""
    merged = merge_state(field_updates(parse_envelopes(messages)))
    return finish_state(merged)


def finish_state(merged: DataFrame) -> DataFrame:
    """State rows with ``last_fetched_at``, the key's greatest fetch time.

    A window adds it to the merged rows, so the messages behind them are parsed
    once; joining an aggregate of the same rows would parse them twice."""
    named = merged.where(F.col("dataset_id").isNotNull() & F.col("state_key").isNotNull())
    latest = F.max("fetched_ts").over(Window.partitionBy("dataset_id", "state_key"))
    return named.select("dataset_id", "state_key", "field", "value_json", latest.alias("last_fetched_at"))


def state_records(state: DataFrame, dataset: str) -> DataFrame:
    """Current records of one dataset as ``(state_key, record_json)``, the
    merged fields rebuilt into one JSON object per key."""
    rows = state.where(F.col("dataset_id") == dataset)
    return (rows.groupBy("state_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("field", "value_json"))).alias("fields"))
            .select("state_key", F.concat(F.lit("{"), F.array_join(F.transform(
                F.map_entries("fields"),
                lambda e: F.concat(F.to_json(F.array(e["key"])).substr(F.lit(2), F.length(F.to_json(F.array(e["key"]))) - 2),
                                   F.lit(":"), e["value"])), ","), F.lit("}")).alias("record_json")))


# Objects of a feed ---------------------------------------------------------------

def object_updates(parsed: DataFrame, keys: dict[str, str | Column], fields: list[str]) -> DataFrame:
    """One row per message of the feeds in ``keys`` (dataset id -> record field that names the
    object, or an expression over ``record_json``).

    Each wanted field is ``struct(ord, value)`` with the value as text, or NULL when the
    record has no such field.  Records without the naming field are left out.
    """
    rows = (parsed.where(F.col("parsed") & F.col("dataset_id").isin(list(keys)))
            .withColumn("__record", F.from_json("record_json", "map<string,string>")))
    named = F.coalesce(*[F.when(F.col("dataset_id") == feed, record_field_text(F.col("record_json"), F.lit(key)) if isinstance(key, str) else key)
                         for feed, key in keys.items()])
    values = [F.when(F.map_contains_key("__record", F.lit(f)),
                     F.struct(message_order().alias("ord"), F.col("__record")[f].alias("value"))).alias(f) for f in fields]
    return rows.select("dataset_id", named.alias("object_id"), *values).where(F.col("object_id").isNotNull())


def merge_objects(updates: DataFrame) -> DataFrame:
    """One row per object with the newest value of each field.  The result has the shape of
    its input, so merged rows can be merged again with later ones in any order."""
    fields = [c for c in updates.columns if c not in ("dataset_id", "object_id")]
    return updates.groupBy("dataset_id", "object_id").agg(*[F.max(f).alias(f) for f in fields])


def object_values(merged: DataFrame) -> DataFrame:
    """Merged objects with plain text fields."""
    fields = [c for c in merged.columns if c not in ("dataset_id", "object_id")]
    return merged.select("dataset_id", "object_id", *[F.col(f)["value"].alias(f) for f in fields])
