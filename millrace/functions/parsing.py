"""Strict JSON and ISO 8601 parsers for cases where Spark's built-in parsers are too permissive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def with_json_object(
    df: DataFrame, name: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``name``, which is null unless the text is exactly one JSON object.

    Fields that are missing or do not match their type in ``schema_ddl`` are null.

    On its own, ``from_json`` ignores trailing content and may return a partial result for a truncated record.
    To detect both, the text is wrapped in an array with a sentinel element holding its checksum. The parser
    reaches the sentinel only if the first element ends exactly where the text does.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum, F.lit("}]")
    )
    pair = F.from_json(
        wrapped_json,
        ArrayType(StructType.fromDDL(f"{schema_ddl}, _seal bigint")),
        _STANDARD_JSON,
    )
    # Avoid repeated parsing: Catalyst inlines projected expressions into downstream filters, but never generators.
    parsed_df = df.withColumn(name, F.explode(F.array(pair)))
    return parsed_df.withColumn(
        name,
        F.when(F.get(name, 1)["_seal"] == checksum, F.get(name, 0).dropFields("_seal")),
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type, using a sentinel as in `with_json_object`."""
    checksum = F.xxhash64(text).cast("string")
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]")),
        "array<string>",
        _STANDARD_JSON,
    )
    return F.get(pair, 1).eqNullSafe(checksum)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset. Return null for other input, such as a date-only string."""
    # The cast requires seconds and a period as the decimal separator; ISO 8601 requires neither.
    normalized = F.regexp_replace(
        F.translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    return F.when(
        text.rlike(_ISO_INSTANT),
        F.coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp")),
    )
