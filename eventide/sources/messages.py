"""Message codecs as column expressions: JSON text, registry frames, quarantine.

A bad message never stops a job: decoding keeps it, with a reason, so it can
be routed to a side table instead of being dropped or failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_json_message(df: DataFrame, fields: list[str], out: str = "value") -> DataFrame:
    """JSON object text of ``fields``; null values are written as JSON null."""
    return df.withColumn(out, F.to_json(F.struct(*[F.col(c) for c in fields]),
                                        {"ignoreNullFields": "false"}))


def from_json_message(df: DataFrame, col: str, schema: str | T.StructType, suffix: str = "") -> DataFrame:
    """Typed columns read back from JSON text (a null message gives null fields)."""
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    parsed = F.from_json(F.col(col), st)
    return df.select("*", *[parsed[f.name].alias(f.name + suffix) for f in st.fields])


def frame(schema_id: Column, payload: Column) -> Column:
    """Registry frame: a zero byte, the schema id as 4 big-endian bytes, then the payload."""
    id_bytes = F.unhex(F.lpad(F.hex(schema_id.cast("int")), 8, "0"))
    return F.concat(F.unhex(F.lit("00")), id_bytes, payload)


def unframe(df: DataFrame, col: str = "value") -> DataFrame:
    """Split a framed message into ``magic``, ``schema_id`` and ``payload`` (binary)."""
    v = F.col(col)
    return df.select(
        "*",
        F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int").alias("magic"),
        F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long").alias("schema_id"),
        F.expr(f"substring({col}, 6)").alias("payload"))


def decode_by_schema_id(df: DataFrame, schemas: dict[int, str]) -> DataFrame:
    """Decode JSON payloads, each with the schema its frame names.

    Rows are routed by schema id with one filter per registered schema (a
    small, fixed registry) and the typed groups are unioned by name, the
    columns missing from a narrower schema coming out null.  A row with a
    wrong magic byte, an unknown id, or an unreadable payload is kept with a
    ``decode_error``.
    """
    text = F.decode(F.col("payload"), "UTF-8")
    parts = []
    for sid, schema in schemas.items():
        st = T._parse_datatype_string(schema)
        parsed = F.from_json(text, st, {"mode": "PERMISSIVE"})
        part = (df.where((F.col("magic") == 0) & (F.col("schema_id") == sid))
                .select("*", parsed.alias("_p"))
                .select("*", *[F.col("_p")[f.name].alias(f.name) for f in st.fields])
                .withColumn("decode_error", F.when(F.col("_p").isNull(), F.lit("unreadable payload")))
                .drop("_p"))
        parts.append(part)
    known = list(schemas)
    rest = (df.where(~((F.col("magic") == 0) & F.col("schema_id").isin(known)) | F.col("magic").isNull())
            .withColumn("decode_error", F.when(F.col("magic") != 0, F.lit("bad magic byte"))
                        .otherwise(F.lit("unknown schema id"))))
    out = rest
    for p in parts:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
