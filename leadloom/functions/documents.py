"""Strict, typed access to semi-structured JSON.

External API responses can be truncated, omit nested fields or mix types. Each is parsed once into a variant
and its fields are extracted independently, so one malformed value does not affect the others. Spark's casts
are lenient ("12" becomes 12); the converters here return null for a value of the wrong JSON type.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's parser ignores trailing content after the first value. The input is therefore parsed as the
# first element of an array, and is valid only if the second element is this unguessable sentinel.
_END_MARKER = uuid.uuid4().hex

# Two Unicode noncharacters. The first replaces a value whose formatting a variant loses: 12.50 becomes 12.5,
# -0 becomes 0, and object keys are sorted. The second tags a number that is temporarily encoded as a string.
REFORMATTED_MARKER = "\ufdd0"
_NUMBER_TAG = "\ufdd1"

_EXACT_SCALARS = ["STRING", "BOOLEAN", "VOID"]
_UP_TO_FRACTION = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
_FRACTION = r"(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)"


def with_json_object(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Add a parsed JSON object column. Validate it with `is_valid_object` before reading it with `get_field`.

    For duplicate keys, the last value is kept. Spark exposes this only as a session config, so this function sets it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    starts_with_brace = F.regexp_like(text, F.lit(r"^\s*+\{"))
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    parsed = F.try_parse_json(F.when(text.startswith("{") | starts_with_brace, wrapped))
    # Exploding a single-element array stops the optimizer from inlining the parse into every downstream filter.
    return df.withColumn(col_name, F.explode(F.array(parsed)))


def is_valid_object(document: Column) -> Column:
    """Return whether the input to `with_json_object` was exactly one valid JSON object. Never null."""
    return F.try_variant_get(document, "$[1]", "string").eqNullSafe(_END_MARKER)


def get_field(document: Column, *path: str, as_type: str = "variant") -> Column:
    """Return the nested field at `path` (outermost key first), or null if any key is missing."""
    return F.try_variant_get(
        document, "$[0]" + "".join(f"['{key}']" for key in path), as_type
    )


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit JSON integer, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def is_true(value: Column) -> Column:
    """Return whether the value is the JSON literal true. Never null."""
    return F.to_json(value).eqNullSafe("true")


def scalar_text(value: Column) -> Column:
    """Cast a JSON string, boolean or nonzero integer to a string.

    Other numbers return `REFORMATTED_MARKER`, and anything else returns null.
    """
    value_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    return (
        F.when(value_type.isin(_EXACT_SCALARS), text)
        .when((value_type == "BIGINT") & (text != "0"), text)
        .when(value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), REFORMATTED_MARKER)
    )


def as_text(value: Column) -> Column:
    """Cast a value like `scalar_text`, but also serialize arrays and objects as compact JSON.

    Returns `REFORMATTED_MARKER` if parsing may have changed the formatting.
    """
    value_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    is_lossless = value_type.isin(_EXACT_SCALARS) | ~(
        value_type.rlike(",|DECIMAL|DOUBLE|VARIANT") | text.rlike(r"\b0\b")
    )
    return F.when(is_lossless, text).otherwise(REFORMATTED_MARKER)


def unescape_surrogate_pairs(json_text: Column) -> Column:
    """Convert surrogate pairs escaped by Spark's JSON writer back to characters."""
    encoded_backslashes = F.replace(json_text, F.lit("\\\\"), F.lit(r"\u005C\u005C"))
    escaped = F.regexp_replace(encoded_backslashes, r'\\(?!u005C|uD[89A-F])|"', r"\\$0")
    return F.try_parse_json(F.concat(F.lit('"'), escaped, F.lit('"'))).try_cast(
        "string"
    )


def protect_fractions(text: Column) -> Column:
    """Encode numbers that parsing would reformat, such as 12.50 or 1e3, as tagged strings. Expects valid JSON."""
    return F.regexp_replace(text, _UP_TO_FRACTION + _FRACTION, f'$1"{_NUMBER_TAG}$2"')


def restore_fractions(text: Column) -> Column:
    """Undo `protect_fractions` in a JSON fragment, or in a string decoded from one."""
    return F.regexp_replace(text, f'"{_NUMBER_TAG}([^"]*)"|^{_NUMBER_TAG}', "$1")
