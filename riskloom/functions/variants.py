"""SQL expression builders that parse JSON using Spark's VARIANT type, which preserves JSON types.

A *record* is a struct of two parallel arrays, ``names`` and ``cells``. Every JSON layout is
normalized to an array of records so that the same casting rules apply to all layouts.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.frames import project
from riskloom.functions.numbers import decimal_from_text, format_integer_part
from riskloom.functions.sql import case, ident, literal
from riskloom.schema import ANY_TEXT

# String columns that feeds may also send as numbers, in which case only the integer part is used.
CODE_COLUMNS = ("country_code",)

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def allow_duplicate_json_keys(df: DataFrame) -> None:
    """Configure the DataFrame's session to keep the last value of a duplicate JSON key instead of failing."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: str) -> str:
    """Parse a string as a VARIANT, returning null unless it is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the string is
    wrapped in an array with its hash as a sentinel, which must parse as the second and last element.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_valid = (
        f"size(parts) = 2 AND try_cast(get(parts, 1) AS bigint) = xxhash64({text})"
    )
    return f"transform(array({as_array(wrapped)}), parts -> if({is_valid}, parts[0], NULL))[0]"


def parse_elements(text: str) -> str:
    """Parse a string into array elements, returning null unless it is exactly one JSON array.

    Each element is a separate VARIANT, so the VARIANT size limit applies per element, not to the array.
    """
    return _parse_json_container(
        text, "[", "array<variant>", "'[', {}, ']'", "get(get(parts, 1), 0)"
    )


def parse_fields(text: str) -> str:
    """Parse an object into ``(key, value)`` entries like :func:`parse_elements`, keeping the last entry per key."""
    fields = _parse_json_container(
        text, "{", "map<string, variant>", """'{{"":', {}, '}}'""", "get(parts, 1)['']"
    )
    is_last = "array_position(reverse(entries.key), entry.key) = size(entries) - at"
    return f"transform(array(map_entries({fields})), entries -> filter(entries, (entry, at) -> {is_last}))[0]"


def as_array(variant: str) -> str:
    """Return the elements of a JSON array, or null for any other JSON type."""
    return f"try_cast({variant} AS array<variant>)"


def as_object(variant: str) -> str:
    """Return the fields of a JSON object as a map, or null for any other JSON type."""
    return f"try_cast({variant} AS map<string, variant>)"


def as_text(variant: str) -> str:
    """Return the value of a JSON string, or null for any other JSON type."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def build_record(names: str, values: str) -> str:
    """Build a record from parallel name and value arrays. Lookups of a duplicate name use its first value."""
    return f"named_struct('names', {names}, 'cells', {values})"


def objects_to_records(objects: str) -> str:
    """Convert an array of :func:`as_object` values to records, or null if any element is not an object."""
    record_expr = build_record("map_keys(fields)", "map_values(fields)")
    validated = f"if(forall(listed, fields -> fields IS NOT NULL), transform(listed, fields -> {record_expr}), NULL)"
    return f"transform(array({objects}), listed -> {validated})[0]"


def explode_records(
    df: DataFrame, keep: Sequence[str], schema: Mapping[str, str]
) -> DataFrame:
    """Explode ``records`` into typed rows with a one-based ``record_no``.

    Unknown fields are ignored. Missing fields and type mismatches become null. An input row with no
    records produces one row with ``record_no`` 0.
    """
    exploded_df = df.selectExpr(
        *map(ident, keep), "posexplode_outer(records) AS (place, record)"
    )
    lookups = {
        name: f"get(record.cells, int(array_position(record.names, {literal(name)})) - 1)"
        for name in schema
    }
    fields_df = project(
        exploded_df, keep, {"record_no": "coalesce(place + 1, 0)", **lookups}
    )
    cast_exprs = {
        name: _cast_field(name, data_type) for name, data_type in schema.items()
    }
    return project(fields_df, [*keep, "record_no"], cast_exprs)


def _parse_json_container(
    text: str,
    open_char: str,
    data_type: str,
    sentinel_template: str,
    sentinel_expr: str,
) -> str:
    """Parse an array or object, with a hash sentinel (see :func:`parse_document`) in a container of the same type."""
    wrapped = f"concat('[', {text}, ',', {sentinel_template.format(f'xxhash64({text})')}, ']')"
    parsed = f"from_json({wrapped}, 'array<{data_type}>', {_STRICT_JSON})"
    is_valid = (
        f"size(parts) = 2 AND try_cast({sentinel_expr} AS bigint) = xxhash64({text})"
    )
    has_open_char = f"{text} RLIKE {literal(r'\A\s*+' + re.escape(open_char))}"
    return f"if({has_open_char}, transform(array({parsed}), parts -> if({is_valid}, parts[0], NULL))[0], NULL)"


def _cast_field(name: str, data_type: str) -> str:
    column = ident(name)
    if data_type == ANY_TEXT:
        return f"string({column})"
    if data_type == "string" and name not in CODE_COLUMNS:
        return as_text(column)
    json_type = f"schema_of_variant({column})"
    if data_type not in ("string", "double"):
        return f"if({json_type} = 'BIGINT', try_cast({column} AS {data_type}), NULL)"
    text = f"string({column})"
    number = f"try_cast({column} AS double)"
    is_number = f"{json_type} != 'BOOLEAN' AND abs({number}) < double('inf')"
    if data_type == "double":
        return case(
            [(f"{json_type} = 'STRING'", decimal_from_text(text)), (is_number, number)]
        )
    return case(
        [
            (f"{json_type} IN ('STRING', 'BIGINT')", text),
            (is_number, format_integer_part(number)),
        ]
    )
