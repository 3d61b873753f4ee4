"""Encode and decode framed Avro records with Column expressions, without Python UDFs or the spark-avro module.

A frame consists of magic byte 0, a four-byte big-endian schema id, and the binary record. Only flat records with
string, double, int, long or double array fields are supported. Unions with null are supported for decoding only.
"""

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAGIC_BYTE = b"\0"
HEADER_BYTES = 5
SPARK_TYPES = {
    "string": "string",
    "double": "double",
    "int": "int",
    "long": "bigint",
    "array": "array<double>",
}

# An IEEE 754 double has a sign bit, an 11-bit biased exponent and a 52-bit fraction.
FRACTION_BITS = 52
MIN_EXPONENT = -1022
NON_FINITE_EXPONENT = 0x7FF


def decode_frames(records_df: DataFrame, schemas: Mapping[int, str]) -> DataFrame:
    """Decode ``record_value``, adding ``status``, ``schema_id`` and a column for each field in ``schemas``.

    Decoded fields are null unless the status is ``ok``. The other statuses are ``tombstone``, ``bad_frame``,
    ``unknown_schema`` and ``bad_body``. Fields missing from the writer schema are null, and trailing bytes are ignored.
    """
    value = F.col("record_value")
    is_framed = (F.length(value) >= HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(MAGIC_BYTE)
    )
    unsigned_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    schema_id = F.when(is_framed, ((unsigned_id + 2**31) % 2**32 - 2**31).cast("int"))

    # Schema versions with the same field at the same index share one decoding step.
    steps = {}
    for version, schema in schemas.items():
        for field_index, field in enumerate(json.loads(schema)["fields"]):
            steps.setdefault(
                (field_index, field["name"], *_parse_field_type(field)), []
            ).append(version)

    # `cursor` is the position of the next byte, and becomes null once decoding fails.
    df = records_df.withColumns(
        {"schema_id": schema_id, "cursor": F.lit(HEADER_BYTES + 1)}
    )
    cols_by_field = {}
    for step_index, step in enumerate(sorted(steps, key=lambda step: step[0])):
        _, name, avro_type, null_index = step
        df = _read_field(
            df,
            f"field_{step_index}",
            avro_type,
            null_index,
            F.col("schema_id").isin(steps[step]),
        )
        cols_by_field.setdefault(name, []).append(f"field_{step_index}")

    status = (
        F.when(value.isNull(), "tombstone")
        .when(F.col("schema_id").isNull(), "bad_frame")
        .when(~F.col("schema_id").isin(list(schemas)), "unknown_schema")
        .when(F.col("cursor").isNull(), "bad_body")
        .otherwise("ok")
    )
    fields = [
        F.when(F.col("status") == "ok", F.coalesce(*cols)).alias(name)
        for name, cols in cols_by_field.items()
    ]
    # The generator blocks predicate pushdown, which would expand downstream filters at every decoding step.
    decoded = F.inline(F.array(F.struct("status", "schema_id", *fields)))
    return df.withColumn("status", status).select(*records_df.columns, decoded)


def encode_frame(schema_id: int, schema: str) -> Column:
    """Encode the columns named in ``schema`` as a framed Avro record. The result is null if any of them is null."""
    parts = [F.lit(MAGIC_BYTE + schema_id.to_bytes(4, "big", signed=True))]
    for field in json.loads(schema)["fields"]:
        column, (avro_type, null_index) = F.col(field["name"]), _parse_field_type(field)
        if null_index is not None:
            raise ValueError(f"Cannot write the union field {field['name']}.")
        if avro_type == "string":
            parts += [_write_long(F.octet_length(column)), column.cast("binary")]
        elif avro_type == "double":
            parts.append(_write_doubles(F.array(column)))
        elif avro_type == "array":
            block = F.concat(_write_long(F.size(column)), _write_doubles(column))
            parts += [F.when(F.size(column) == 0, b"").otherwise(block), F.lit(b"\0")]
        else:
            parts.append(_write_long(column))
    return F.concat(*parts)


def _parse_field_type(field: dict) -> tuple[str, int | None]:
    """Return a field's Avro type and the index of its null union branch, or None if it is not nullable."""
    avro_type, null_index = field["type"], None
    if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
        null_index = avro_type.index("null")
        avro_type = avro_type[1 - null_index]
    if avro_type == {"type": "array", "items": "double"}:
        avro_type = "array"
    if not isinstance(avro_type, str) or avro_type not in SPARK_TYPES:
        raise ValueError(
            f"Field {field['name']} has the unsupported Avro type {field['type']}."
        )
    return avro_type, null_index


def _read_field(
    df: DataFrame, name: str, avro_type: str, null_index: int | None, is_present: Column
) -> DataFrame:
    """Decode one field into the column ``name`` and advance the cursor, for rows where ``is_present`` is true."""
    value = F.col("record_value")
    cursor = F.col("cursor")
    varint = F.col("long.number")
    varint_end = cursor + F.col("long.bytes")
    if null_index is not None:
        df = df.withColumn("long", F.when(is_present, _read_long(value, cursor)))
        value_start = F.when(
            is_present, F.when(varint.isin(0, 1), varint_end)
        ).otherwise(cursor)
        df = df.withColumns(
            {"has_value": varint == 1 - null_index, "cursor": value_start}
        )
        is_present = F.col("has_value")

    if avro_type not in ("double", "array"):
        df = df.withColumn("long", F.when(is_present, _read_long(value, cursor)))
    length = F.when(varint.between(0, F.length(value)), varint.cast("int"))

    if avro_type == "double":
        decoded = _read_doubles(value, F.array(cursor))[0]
        end = cursor + 8
    elif avro_type == "string":
        decoded = F.try_validate_utf8(
            F.substring(value, varint_end, length).cast("string")
        )
        end = F.when(decoded.isNotNull(), varint_end + length)
    elif avro_type == "array":
        df = df.withColumn(
            "items", F.when(is_present, _scan_array_blocks(value, cursor))
        )
        decoded = _read_doubles(value, F.col("items.positions"))
        end = F.when(F.col("items.ended"), F.col("items.cursor"))
    else:
        decoded = varint.try_cast(SPARK_TYPES[avro_type])
        end = F.when(decoded.isNotNull(), varint_end)

    next_cursor = F.when(is_present, F.when(end <= F.length(value) + 1, end)).otherwise(
        cursor
    )
    return df.withColumns(
        {
            name: F.when(is_present, decoded.cast(SPARK_TYPES[avro_type])),
            "cursor": next_cursor,
        }
    )


def _scan_array_blocks(value: Column, start: Column) -> Column:
    """Scan the blocks of a double array, returning the item ``positions``, the next ``cursor`` and an ``ended`` flag.

    Each block is a count followed by that many items, and a zero count terminates the array. If the count is negative,
    its absolute value is used and it is followed by the block size in bytes.
    """

    def make_state(positions: Column, cursor: Column, has_ended: Column) -> Column:
        return F.struct(positions, cursor, has_ended).cast(
            "struct<positions: array<int>, cursor: int, ended: boolean>"
        )

    def add_block(state: Column, header: Column) -> Column:
        count_end = state.cursor + header.bytes
        items_start = F.when(
            header.number < 0, count_end + _read_long(value, count_end).bytes
        ).otherwise(count_end)
        limit = (F.length(value) - state.cursor) / 8
        count = F.when(
            (header.number == 0) | header.number.between(-limit, limit),
            F.abs(header.number).cast("int"),
        )
        positions = F.transform(
            F.array_repeat(items_start, count),
            lambda position, index: position + 8 * index,
        )
        return make_state(
            F.concat(state.positions, positions), items_start + 8 * count, count == 0
        )

    def scan_next_block(state: Column, _: Column) -> Column:
        # Aggregate over a single-element array so the header is evaluated once, however often it is referenced.
        next_state = F.aggregate(
            F.array(_read_long(value, state.cursor)), state, add_block
        )
        return F.when(~state.ended, next_state).otherwise(state)

    # Every block except the last is at least nine bytes, which bounds the number of iterations.
    iterations = F.array_repeat(F.lit(0), (F.length(value) / 9).cast("int") + 1)
    return F.aggregate(
        iterations,
        make_state(F.array().cast("array<int>"), start, F.lit(False)),
        scan_next_block,
    )


def _read_long(value: Column, position: Column) -> Column:
    """Decode the zigzag varint at ``position`` into ``number`` and its size in ``bytes``, or null if unterminated.

    Each byte holds seven data bits, least significant group first, and its high bit is the continuation flag. The
    least significant bit of the assembled value is the sign.
    """

    def add_byte(state: Column, index: Column) -> Column:
        byte = F.conv(F.hex(F.substring(value, position + index, 1)), 16, 10).cast(
            "bigint"
        )
        bits = state.bits.bitwiseOR(
            F.call_function("shiftleft", byte.bitwiseAND(127), index * 7)
        )
        next_state = F.struct(
            bits.alias("bits"), F.when(byte < 128, index + 1).alias("bytes")
        )
        return F.when(state.bytes.isNull(), next_state).otherwise(state)

    def decode_zigzag(state: Column) -> Column:
        number = F.shiftrightunsigned(state.bits, 1).bitwiseXOR(
            -state.bits.bitwiseAND(1)
        )
        return F.when(
            state.bytes > 0,
            F.struct(number.alias("number"), state.bytes.alias("bytes")),
        )

    initial_state = F.struct(F.lit(0), F.lit(None)).cast(
        "struct<bits: bigint, bytes: int>"
    )
    # Fast path: most varints are a single byte.
    indexes = F.when(
        F.substring(value, position, 1) < F.lit(b"\x80"), F.lit([0])
    ).otherwise(F.lit(list(range(10))))
    return F.aggregate(indexes, initial_state, add_byte, decode_zigzag)


def _write_long(number: Column) -> Column:
    """Encode an integer as a zigzag varint. Inverse of `_read_long`."""
    number = number.cast("bigint")
    bits = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))
    last_index = F.floor((F.length(F.bin(bits)) - 1) / 7).cast("int")

    def encode_byte(index: Column) -> Column:
        data_bits = F.call_function("shiftrightunsigned", bits, index * 7).bitwiseAND(
            127
        )
        return F.lpad(
            F.hex(data_bits + F.when(index < last_index, 128).otherwise(0)), 2, "0"
        )

    return F.unhex(
        F.array_join(F.transform(F.sequence(F.lit(0), last_index), encode_byte), "")
    )


def _read_doubles(value: Column, positions: Column) -> Column:
    """Decode little-endian doubles at ``positions``. Spark has no bit cast, but scaling by a power of two is exact."""

    def from_bits(bits: Column) -> Column:
        exponent = F.shiftrightunsigned(bits, FRACTION_BITS).bitwiseAND(
            NON_FINITE_EXPONENT
        )
        fraction = bits.bitwiseAND(2**FRACTION_BITS - 1)
        scale = F.pow(
            F.lit(2.0),
            F.greatest(exponent, F.lit(1)) + (MIN_EXPONENT - 1 - FRACTION_BITS),
        )
        magnitude = (
            F.when(
                exponent == NON_FINITE_EXPONENT,
                F.when(fraction == 0, math.inf).otherwise(math.nan),
            )
            .when(exponent == 0, fraction * scale)
            .otherwise((fraction + 2**FRACTION_BITS) * scale)
        )
        return magnitude * F.when(bits < 0, -1.0).otherwise(1.0)

    raw_longs = F.transform(
        positions,
        lambda pos: F.conv(F.hex(F.substring(value, pos, 8)), 16, -10).cast("bigint"),
    )
    return F.transform(_swap_bytes(raw_longs), from_bits)


def _write_doubles(numbers: Column) -> Column:
    """Encode doubles as concatenated little-endian bytes, or null if any is null. Inverse of `_read_doubles`."""

    def to_bits(number: Column, exponent: Column) -> Column:
        # The leading 1 of a normal number's significand carries into the exponent field, completing the bias.
        significand = (
            F.abs(number) / F.pow(F.lit(2.0), exponent - FRACTION_BITS)
        ).cast("bigint")
        magnitude = (
            F.when(
                F.abs(number) < math.inf,
                F.shiftleft(exponent - MIN_EXPONENT, FRACTION_BITS) + significand,
            )
            .when(F.isnan(number), (2 * NON_FINITE_EXPONENT + 1) << (FRACTION_BITS - 1))
            .when(number.isNotNull(), NON_FINITE_EXPONENT << FRACTION_BITS)
        )
        # -0.0 compares equal to 0.0, so detect it by the sign of its reciprocal.
        is_negative = (number < 0) | ((number == 0) & (F.pow(number, -1.0) < 0))
        return magnitude.bitwiseOR(F.shiftleft(is_negative.cast("bigint"), 63))

    def estimate_exponent(number: Column) -> Column:
        return F.least(
            F.floor(F.log2(F.greatest(F.abs(number), F.lit(2.0**MIN_EXPONENT))) + 0.5),
            F.lit(1023),
        )

    def correct_exponent(number: Column, estimate: Column) -> Column:
        is_too_high = (F.pow(F.lit(2.0), estimate) > F.abs(number)) & (
            estimate > MIN_EXPONENT
        )
        return estimate - is_too_high.cast("int")

    exponents = F.zip_with(
        numbers, F.transform(numbers, estimate_exponent), correct_exponent
    )
    raw_longs = _swap_bytes(F.zip_with(numbers, exponents, to_bits))
    return F.aggregate(
        raw_longs,
        F.lit(b""),
        lambda acc, bits: F.concat(acc, F.lpad(F.unhex(F.hex(bits)), 8, b"\0")),
    )


def _swap_bytes(longs: Column) -> Column:
    """Reverse the byte order of each long by swapping adjacent 8-bit, then 16-bit, then 32-bit groups."""

    def swap(values: Column, width: int, mask: int) -> Column:
        def swap_bit_groups(bits: Column) -> Column:
            low = bits.bitwiseAND(mask)
            high = F.shiftrightunsigned(bits, width).bitwiseAND(mask)
            return F.shiftleft(low, width).bitwiseOR(high)

        return F.transform(values, swap_bit_groups)

    return swap(
        swap(swap(longs, 8, 0x00FF00FF00FF00FF), 16, 0x0000FFFF0000FFFF),
        32,
        0x00000000FFFFFFFF,
    )
