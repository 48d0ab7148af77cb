"""Strict JSON parsing on top of Spark's lenient parser."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the session so ``parse_document`` keeps the last value of a duplicate key.

    JSON allows duplicate keys, but by default Spark treats such records as corrupt.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_document(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``; null unless it is exactly one valid JSON value of that type.

    ``from_json`` ignores trailing content and accepts an object as a single-element array. The text
    is therefore parsed inside an envelope whose last field is a checksum of the text. The parser
    reaches that field only if the value spans the whole text. No extra envelope fields are allowed.

    Declare fields of unpredictable type as ``variant``, so that one malformed item does not
    invalidate the document, and pass the DataFrame through ``allow_duplicate_json_keys``.
    """
    schema = f"document {data_type}, seal bigint, damage string"

    def wrap_in_envelope(text: Column) -> Column:
        checksum = F.xxhash64(text)
        parts = (
            F.lit('{"document":'),
            text,
            F.lit(',"seal":'),
            checksum.cast("string"),
            F.lit("}"),
        )
        return F.struct(F.concat(*parts).alias("text"), checksum.alias("seal"))

    def parse_envelope(envelope: Column) -> Column:
        has_two_keys = F.array_size(F.json_object_keys(envelope.text)) == 2
        valid_envelopes = F.filter(
            F.array(F.from_json(envelope.text, schema, _STRICT_JSON_OPTIONS)),
            lambda parsed: (parsed.seal == envelope.seal)
            & parsed.damage.isNull()
            & has_two_keys,
        )
        return F.get(valid_envelopes, 0).document

    # Single-element arrays bind each value to a lambda variable, so it is evaluated only once.
    return F.transform(F.transform(F.array(text), wrap_in_envelope), parse_envelope)[0]


def member_json(variant: Column, path: str) -> Column:
    """Extract a variant field as JSON text, where quotes distinguish strings from numbers."""
    return F.to_json(F.try_variant_get(variant, path, "variant"))
