"""Reading and writing JSON message bodies.

Parsing straight into typed columns is fast but blurs distinctions that the jobs depend on: it
reads any value as text, ignores what follows the object, and cannot tell a null field from a
missing one, or a mistyped field from broken JSON. So `parse_plain_body` does that only where it
leaves no doubt, and `parse_body` reads any body exactly, into variants that are typed afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The column types that a body schema may use, and the JSON type that each is sent as.
JSON_TYPES = {
    "int": "number",
    "bigint": "number",
    "double": "number",
    "string": "string",
    "boolean": "boolean",
}

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damaged"}

# Text that the typed parser might have made of a value that was not text.
_AMBIGUOUS_TYPE_PATTERN = r'\A(["\[]|(true|false|[-+.\dEe]+)\z)'

# For each column type, the variant types that may be read as it. Objects and arrays never cast.
_VARIANT_TYPE_PREDICATES = {
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "not in ('STRING', 'BOOLEAN')",
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
}


def decode_body(body: Column | str) -> Column:
    """The bytes of a body as text; null if they are not UTF-8."""
    return F.try_validate_utf8(body)


def may_have_field(body: str, name: str) -> Column:
    """A cheap test on the raw bytes that no body with this field fails, to spare parsing others.

    A name of letters is either spelt out or written with Unicode escapes.
    """
    return F.expr(
        f"contains(string({body}), '{name}') or contains(string({body}), r'\\u')"
    )


def parse_plain_body(text: str, schema: Mapping[str, str]) -> Column:
    """A struct of typed fields if the body is one flat, well-typed object without nulls or NaN.

    For any other body the result is null.
    """
    flat = (
        f"endswith({text}, '}}') "
        f"and octet_length(substring_index({text}, '}}', 1)) + 1 = octet_length({text})"
    )
    fields = F.from_json(
        F.expr(f"if({flat} and not contains({text}, 'null'), {text}, null)"),
        ", ".join(
            [*(f"`{name}` {kind}" for name, kind in schema.items()), "damaged string"]
        ),
        {**_PARSER_OPTIONS, "allowNonNumericNumbers": "false"},
    )
    certain = F.isnotnull(fields) & F.isnull(fields["damaged"])
    for name, kind in schema.items():
        if kind == "string":
            certain &= ~F.coalesce(fields[name], F.lit("")).rlike(
                _AMBIGUOUS_TYPE_PATTERN
            )
    return F.when(certain, fields)


def parse_body(text: Column, fields: Iterable[str] | None = None) -> Column:
    """The top-level fields of a body as variants; null unless it is exactly one JSON object.

    The result is a struct of the named `fields`, or a map of all fields if none are named.
    """
    if fields is None:
        content = "map<string, variant>"
    else:
        content = f"struct<{', '.join(f'`{name}`: variant' for name in fields)}>"
    # The parser stops at the end of the first value. Framing the text makes it read on, so that
    # anything after the object is noticed. The frame's keys hold the text's own hash, which a body
    # cannot contain, so it cannot close the frame and open another.
    marker = F.sha1(text)
    framed = F.concat(
        F.lit('{"frame":{"'),
        marker,
        F.lit('":'),
        text,
        F.lit(',"/'),
        marker,
        F.lit('":{}}}'),
    )
    parsed = F.from_json(
        framed, f"frame map<string, {content}>, damaged string", _PARSER_OPTIONS
    )
    intact = F.map_keys(parsed["frame"]) == F.array(
        marker, F.concat(F.lit("/"), marker)
    )
    return F.when(
        F.isnull(parsed["damaged"]) & intact, F.get(F.map_values(parsed["frame"]), 0)
    )


def read_field(variant: str, data_type: str) -> Column:
    """A parsed field as `data_type`; null if it has another JSON type or is out of range."""
    return F.expr(
        f"if(schema_of_variant({variant}) {_VARIANT_TYPE_PREDICATES[data_type]}, "
        f"try_cast({variant} as {data_type}), null)"
    )


def json_type(variant: str) -> Column:
    """The JSON type of a parsed field: null, string, boolean, object, array or number."""
    return F.expr(f"""coalesce(
            map('VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean',
                'OBJECT', 'object', 'ARRAY', 'array'
            )[substring_index(schema_of_variant({variant}), '<', 1)],
            if({variant} is null, null, 'number'))""")


def format_body(schema: Mapping[str, str]) -> Column:
    """A JSON object of the columns that `schema` names, in its order and with nulls written out.

    NaN and the infinities are written bare, as devices do, so that they read back as numbers.
    """
    values = ", ".join(
        f"cast(`{name}` as {kind}) as `{name}`" for name, kind in schema.items()
    )
    text = F.to_json(F.expr(f"struct({values})"), {"ignoreNullFields": "false"})
    doubles = [name for name, kind in schema.items() if kind == "double"]
    not_finite = " or ".join(
        ["false", *(f"abs(`{name}`) >= double('inf')" for name in doubles)]
    )
    quoted = f'"({"|".join(map(re.escape, doubles))})":"(NaN|-?Infinity)"'
    return F.when(
        F.expr(not_finite), F.regexp_replace(text, quoted, '"$1":$2')
    ).otherwise(text)
