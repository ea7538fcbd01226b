"""Strict JSON parsing with Spark's built-in parser.

On its own, ``from_json`` ignores trailing content, coerces numbers in string fields, and nulls an entire
array if one element has the wrong type. ``parse_json_object`` handles these cases without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from skyledger.schemas import DOUBLE, LONG, STRING, struct_of

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'true', 'columnNameOfCorruptRecord', 'unread')"

# Matches an array, object, number or boolean that ``from_json`` has coerced to a string.
_COERCED_STRING_PATTERN = (
    r"""r'^([\[{"]|([-+.0-9eE]+|true|false|NaN|[-+]?(INF|Infinity))$)'"""
)

# Spark accepts these aliases for infinity, but other parsers reject them. The pattern skips quoted strings.
_UNQUOTED_INFINITY_ALIAS_PATTERN = (
    r"""r'^(?:[^"+-]++|"(?:[^"\\]++|\\.)*+"|-(?!INF)|\+(?!INF|Inf))*+[+-]I'"""
)


def parse_json_object(column: str, schema: StructType) -> Column:
    """Parse a string column with ``schema``, returning null unless it contains exactly one JSON object.

    A value of the wrong JSON type becomes null without affecting other values. As in Python, the literals
    ``NaN``, ``Infinity`` and ``-Infinity`` are the only JSON extensions; they may be parsed as non-finite numbers
    even when quoted. The schema supports structs, arrays, strings, longs and doubles.

    Most documents match the schema unambiguously and are parsed directly. The rest fall back to variant
    parsing, which is several times slower but preserves the type of every value.
    """
    # Wrap the input in a two-element array, followed by a sentinel containing its hash. The input cannot
    # forge its own hash, so finding the sentinel in second position proves it is one complete JSON value.
    checksum = f"xxhash64(`{column}`)"
    wrapped_json = f"""concat('{{"items":[', `{column}`, ',{{"seal":', string({checksum}), '}}]}}')"""
    document = "get(it.items, 0)"
    sentinel = "get(it.items, 1)"
    has_two_items = "it.unread IS NULL AND size(it.items) = 2"

    def build_parse_expr(item_type: DataType) -> str:
        return f"from_json({wrapped_json}, 'items array<{item_type.simpleString()}>, unread string', {_OPTIONS})"

    is_complete = f"{has_two_items} AND try_variant_get({sentinel}, '$.seal', 'long') = {checksum}"
    fallback = _evaluate_once(
        build_parse_expr(VariantType()),
        f"if({is_complete}, {_from_variant(document, schema)}, NULL)",
    )

    matches_schema = f"{has_two_items} AND {sentinel}.seal = {checksum} AND ({_may_have_coerced_strings(document, schema)}) IS NOT TRUE"
    fast_path = _nullable_struct(
        document, {name: f"{document}.{name}" for name in schema.names}
    )
    parsed = _evaluate_once(
        build_parse_expr(struct_of(schema, seal=LONG)),
        f"if({matches_schema}, {fast_path}, {fallback})",
    )
    has_infinity_alias = f"(contains(`{column}`, 'INF') OR contains(`{column}`, '+Inf')) AND `{column}` RLIKE {_UNQUOTED_INFINITY_ALIAS_PATTERN}"
    return F.expr(f"if({has_infinity_alias}, NULL, {parsed})")


def _evaluate_once(expr: str, body: str) -> str:
    """Bind ``expr`` to ``it`` in ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({expr}), it -> {body})[0]"


def _may_have_coerced_strings(expr: str, data_type: DataType) -> str:
    """Build a predicate that checks whether any string in ``expr`` may have been coerced from another JSON type."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _may_have_coerced_strings(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({expr}, it -> {_may_have_coerced_strings('it', data_type.elementType)})"
    return f"{expr} RLIKE {_COERCED_STRING_PATTERN}" if data_type == STRING else "false"


def _from_variant(expr: str, data_type: DataType) -> str:
    """Build SQL that casts a variant to ``data_type``, replacing values of the wrong JSON type with null."""
    if isinstance(data_type, StructType):
        struct_ddl = struct_of(
            **dict.fromkeys(data_type.names, VariantType())
        ).simpleString()
        fields = {
            field.name: _from_variant(f"it.{field.name}", field.dataType)
            for field in data_type
        }
        return _evaluate_once(
            f"try_cast({expr} AS {struct_ddl})", _nullable_struct("it", fields)
        )
    if isinstance(data_type, ArrayType):
        return f"transform(try_cast({expr} AS array<variant>), it -> {_from_variant('it', data_type.elementType)})"
    cast_expr = f"try_cast({expr} AS {data_type.simpleString()})"
    if data_type == DOUBLE:
        return (
            f"if(schema_of_variant({expr}) IN ('STRING', 'BOOLEAN'), NULL, {cast_expr})"
        )
    return f"if(schema_of_variant({expr}) = '{data_type.simpleString().upper()}', {cast_expr}, NULL)"


def _nullable_struct(source: str, fields: dict[str, str]) -> str:
    """Build SQL for a struct of ``fields`` that is null when ``source`` is null."""
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    return f"if({source} IS NULL, NULL, named_struct({struct_args}))"
