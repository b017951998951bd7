"""Strict JSON parsing built on Spark's variant type, which preserves the JSON type of every value."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmon.functions.sql import quote_identifier, literal

_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER = rf'\G((?:{_STRING_TOKEN}|[^"0-9-]++)*+)([0-9.eE+-]++)'


def with_json_object(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse ``text`` into the map column ``output_col``, or null unless it is exactly one JSON object.

    Duplicate keys keep the last value. Spark supports this only through a session-wide config, so it is
    enabled here if neither :func:`~sparkmon.session.build_session` nor the caller has set it.
    """
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the text in an array
    # whose second element must be a sentinel: the text's own hash, which the text cannot contain.
    sentinel = f"xxhash64({text})"
    # Exploding a single-element array stops downstream filters from parsing the text again.
    parsed = df.selectExpr(
        "*",
        f"explode(array(try_parse_json(concat('[', {text}, ',', {sentinel}, ']')))) AS _sealed",
    )
    sentinel_matches = f"try_variant_get(_sealed, '$[1]', 'bigint') = {sentinel}"
    fields = f"IF({sentinel_matches}, try_variant_get(_sealed, '$[0]', 'map<string, variant>'), NULL)"
    return parsed.selectExpr(
        "* EXCEPT (_sealed)", f"{fields} AS {quote_identifier(output_col)}"
    )


def quote_numbers(text: str) -> str:
    """Quote the numbers in valid JSON text so that parsing preserves their original formatting."""
    replacement = '$1"$2"'
    return f"regexp_replace({text}, {literal(_NEXT_NUMBER)}, {literal(replacement)})"


def get_json_field(value: str, path: str) -> str:
    """Extract the value at a dotted path, or null if the path does not exist."""
    return f"try_variant_get({value}, {literal('$.' + path)})"


def is_number(value: str) -> str:
    return f"(left(schema_of_variant({value}), 3) IN ('BIG', 'DEC', 'DOU'))"


def is_string(value: str) -> str:
    return f"(schema_of_variant({value}) = 'STRING')"


def is_boolean(value: str) -> str:
    return f"(schema_of_variant({value}) = 'BOOLEAN')"


def as_object(value: str) -> str:
    """Cast a JSON object to a map. Other values become null."""
    return f"try_cast({value} AS map<string, variant>)"


def as_list(value: str) -> str:
    """Cast a JSON array to a Spark array. Other values become null."""
    return f"try_cast({value} AS array<variant>)"


def as_text(value: str) -> str:
    """Cast any JSON value to a string. Strings are unquoted, JSON null becomes null, and the rest are serialized."""
    return f"try_cast({value} AS string)"


def as_string(value: str) -> str:
    """Cast a JSON string to a Spark string. Other values become null."""
    return f"IF({is_string(value)}, {as_text(value)}, NULL)"


def as_boolean(value: str) -> str:
    """Cast a JSON boolean to a Spark boolean. Other values become null."""
    return f"IF({is_boolean(value)}, try_cast({value} AS boolean), NULL)"


def as_number(value: str) -> str:
    """Cast a JSON number to a double. Other values become null."""
    return f"IF({is_number(value)}, try_cast({value} AS double), NULL)"


def as_integral(value: str, sql_type: str = "bigint") -> str:
    """Cast a JSON number with no fractional part to ``sql_type``. Other values become null."""
    return f"IF({as_number(value)} % 1 = 0, try_cast({value} AS {sql_type}), NULL)"
