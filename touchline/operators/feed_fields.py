"""Which fields the records of the feeds hold, so that changes of the API are noticed."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def fields(record: str) -> set[tuple[str, str]]:
    """Path and JSON type of every value inside a record; a text that is not JSON has none.

    Paths join keys with '.', and '[]' stands for any element of an array.
    """
    try:
        waiting = [("", json.loads(record))]
    except (ValueError, RecursionError):
        return set()
    found = set()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, TYPES[type(v)]) for p, v in inner)
        waiting += inner
    return found


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, rows, first, lists = {}, [], [], []
        for at, record in enumerate(batch.column("record").to_pylist()):
            found = frozenset(fields(record))
            if found not in digests:
                first.append(at)
                lists.append("\n".join(json.dumps(f) for f in sorted(found)))
                digests[found] = hashlib.sha256(lists[-1].encode()).digest()
            rows.append(digests[found])
        place = batch.schema.get_field_index("record")
        named = batch.set_column(place, "form", pa.array(rows, pa.binary()))
        yield named.append_column("fields", pa.nulls(len(rows), pa.string()))
        yield named.take(pa.array(first, pa.int64())).append_column("fields", pa.array(lists, pa.string()))


def record_forms(feed: DataFrame) -> DataFrame:
    """Each different row of a feed once, with a digest of its record's fields, the form, in place of the record.

    The fields themselves would make the rows many times as wide. They come in the few further rows whose `fields` is
    not NULL, at least one for each form.
    """
    named = feed.filter(F.col("record").isNotNull()).withColumn("_digest", F.unhex(F.sha2("record", 256)))
    columns = [StructField("form", BinaryType()) if c.name == "record" else c for c in named.schema]
    return named.mapInArrow(_forms, StructType([*columns, StructField("fields", StringType())])).distinct()


def feed_fields(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per entity, path and JSON type: how many records hold such a value, and when they were fetched.

    ``feeds`` maps the name of each entity to its landing rows. Landed copies count once. Records with the same
    fields are counted together first, so the fields are spread out for the few different forms only.
    """
    forms = [
        record_forms(feed)
        .groupBy(F.lit(entity).alias("entity"), "form", "fields")
        .agg(F.count_if(F.col("fields").isNull()).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        for entity, feed in feeds.items()
    ]
    spread = (
        reduce(DataFrame.unionByName, forms)
        .groupBy("entity", "form")
        .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("fields").alias("fields"))
        .filter("fields != ''")
        .withColumn("field", F.explode(F.split("fields", "\n")))
        .withColumn("field", F.from_json("field", "array<string>"))
    )
    return spread.groupBy("entity", F.col("field")[0].alias("path"), F.col("field")[1].alias("type")).agg(
        F.sum("n").alias("records"), F.min("first").alias("first_fetched"), F.max("last").alias("last_fetched")
    )
