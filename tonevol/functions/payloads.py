"""Parse JSON response bodies from the feed APIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_records(body: Column, field: str, record_schema: str) -> Column:
    """Parse the array ``field`` of a JSON object into structs matching ``record_schema``.

    Return null if the body is not valid JSON or has no such array. Elements that are not
    objects become null and keep their position.
    """
    # Spark ignores trailing content after the first complete JSON value. To detect it, wrap the
    # body in an array followed by a sentinel, which is the second element only if the body is
    # exactly one value. The sentinel is the body's own hash, so the body cannot spoof it.
    sentinel = F.xxhash64(body)
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    schema = f"array<struct<{field}: array<struct<{record_schema}>>, _seal: bigint>>"

    def extract_records(parsed: Column) -> Column:
        validated = F.filter(
            F.array(parsed), lambda elements: F.get(elements, 1)["_seal"] == sentinel
        )
        return F.get(F.get(validated, 0), 0)[field]

    # A single mistyped element makes from_json discard the whole array. Fall back to the slower
    # variant parser, which only runs on bodies where the first attempt returns null.
    fallback = F.try_variant_get(F.try_parse_json(wrapped_json), "$", schema)
    return F.coalesce(
        extract_records(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)),
        extract_records(fallback),
    )
