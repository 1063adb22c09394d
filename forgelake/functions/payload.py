"""Extract typed columns from JSON strings, with one parse per document.

Missing, null and unconvertible fields become null, as do all fields of invalid JSON. Strings are
trimmed and blanks become null; numbers may be quoted; zero, false and ``[]`` are preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from forgelake.functions.measures import MONEY
from forgelake.functions.text import bind_variable, trimmed
from forgelake.functions.times import from_iso_or_epoch

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_misfit')"
# The parser round-trips fractional numbers through a double and emits them in this format.
_REFORMATTED_NUMBER = r"r'^-?\d+\.\d+(E-?\d+)?$'"
_STRING_OR_NUMBER = r"""r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*)'"""
# Parsing nested JSON as a string can be lossy for strings that start like JSON and numbers beyond double precision.
_AMBIGUOUS_JSON = r"""r'"[\[{]|\d[.\d]{16}'"""


@dataclass(frozen=True)
class JsonValue:
    """SQL expressions for one JSON value. ``parsed`` is its string form, which cannot distinguish "true" from true.

    ``typed`` is the value as a variant, and ``written`` is a number or string with its original digits preserved.
    Both re-parse the document, so use them only for ambiguous values.
    """

    parsed: str
    typed: str
    written: str

    def __str__(self) -> str:
        return self.parsed

    def has_type(self, json_type: str) -> str:
        """Check for a JSON type such as STRING or BOOLEAN. Evaluates ``typed`` unless the value is null."""
        return (
            f"({self} IS NOT NULL AND schema_of_variant({self.typed}) = '{json_type}')"
        )


@dataclass(frozen=True)
class FieldType:
    """The output column type, conversion function and parse type for a JSON value."""

    type: str
    convert: Callable[[JsonValue], str] = str
    parsed_as: str = "string"

    def __call__(self, name: str, *paths: str) -> Field:
        """Define a field that coalesces the dotted ``paths``. The path defaults to ``name``."""
        return Field(name, self, paths or (name,))

    def first_present(self, name: str, path: str, alias: str) -> Field:
        """Define a field that falls back to ``alias`` only when ``path`` is absent, not when it is null."""
        return Field(name, self, (path, alias), stops_at_null=True)

    def by_case(self, name: str, cases: Mapping[str, Sequence[str]]) -> Field:
        """Define a field that uses the paths of the first SQL condition matching each row."""
        return Field(
            name, self, tuple(path for paths in cases.values() for path in paths), cases
        )


@dataclass(frozen=True)
class Field:
    """A column extracted from a JSON document."""

    name: str
    kind: FieldType
    paths: tuple[str, ...]
    cases: Mapping[str, Sequence[str]] | None = None
    stops_at_null: bool = False

    def sql(self, resolve_path: Callable[[str], JsonValue]) -> str:
        """Build the column's SQL expression, using ``resolve_path`` to look up JSON values."""
        convert = self.kind.convert
        if self.cases:
            branches = " ".join(
                f"WHEN {condition} THEN array({', '.join(resolve_path(path).parsed for path in paths)})"
                for condition, paths in self.cases.items()
            )
            merge_lambda = f"(_found, _next) -> coalesce(_found, {convert(JsonValue('_next', 'NULL', '_next'))})"
            return f"aggregate(CASE {branches} END, cast(NULL AS {self.kind.type}), {merge_lambda})"
        values = [resolve_path(path) for path in self.paths]
        if self.stops_at_null:
            primary, alias = values
            use_alias = (
                f"{primary} IS NULL AND {alias} IS NOT NULL AND {primary.typed} IS NULL"
            )
            return f"if({use_alias}, {convert(alias)}, {convert(primary)})"
        return f"coalesce({', '.join(map(convert, values))})"


def _integer_type(type_name: str) -> FieldType:
    def convert(value: JsonValue) -> str:
        truncated = f"try_cast(try_cast({value} AS decimal(38,18)) AS {type_name})"
        return f"coalesce(try_cast({value} AS {type_name}), {truncated})"

    return FieldType(type_name, convert)


def _to_finite_double(value: JsonValue) -> str:
    number = f"try_cast({value} AS double)"
    return f"CASE WHEN abs({number}) < double('infinity') THEN {number} END"


def _to_boolean(value: JsonValue) -> str:
    return rf"CASE lower(btrim({value}, ' \t\r\n')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _to_strict_string(value: JsonValue) -> str:
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def _to_trimmed_text(value: JsonValue) -> str:
    return f"if({value} RLIKE {_REFORMATTED_NUMBER}, {value.written}, {trimmed(value)})"


def _to_string_array(value: JsonValue) -> str:
    return f"cast(filter({value}, _element -> schema_of_variant(_element) = 'STRING') AS array<string>)"


def _to_json_text(value: JsonValue) -> str:
    """Serialize a value as JSON, restoring string quotes and number precision. Objects and arrays already parse so."""
    can_use_parsed = (
        f"{value} IS NULL OR (left({value}, 1) IN ('[', '{{') AND NOT _is_doubtful)"
    )
    return f"if({can_use_parsed}, {value}, coalesce(to_json({value.typed}), {value}))"


text = FieldType("string", _to_trimmed_text)
lower_text = FieldType("string", lambda value: f"lower({_to_trimmed_text(value)})")
verbatim = FieldType("string")
# Like ``verbatim``, but null for numbers, booleans, arrays and objects.
string_only = FieldType("string", _to_strict_string, "variant")
bigint = _integer_type("bigint")
integer = _integer_type("int")
double = FieldType("double", _to_finite_double)
decimal = FieldType(
    MONEY, lambda value: f"try_cast(string({value}) AS {MONEY})", "variant"
)
boolean = FieldType("boolean", _to_boolean)
timestamp = FieldType("timestamp", from_iso_or_epoch)
# String elements are unchanged and other elements are serialized as JSON. Null if the value is not an array.
text_list = FieldType("array<string>", parsed_as="array<string>")
# Keeps only the string elements of an array.
string_list = FieldType("array<string>", _to_string_array, "array<variant>")
list_length = FieldType("int", lambda value: f"array_size({value})", "array<string>")
# Preserves the value's JSON type. The column is null only when the key is absent.
variant = FieldType("variant", parsed_as="variant")
# A nested value, kept as a JSON string.
json_text = FieldType("string", _to_json_text)


def nest_fields(parent: str, *fields: Field) -> tuple[Field, ...]:
    """Return copies of ``fields`` with their paths prefixed by ``parent``."""
    return tuple(
        replace(field, paths=tuple(f"{parent}.{path}" for path in field.paths))
        for field in fields
    )


def names(columns: Iterable[Field | str]) -> list[str]:
    """Return each field's column name, passing plain column names through unchanged."""
    return [column.name if isinstance(column, Field) else column for column in columns]


def resolve_fields(
    columns: Iterable[Field | str], known_fields: Iterable[Field] = ()
) -> list[Field]:
    """Return the fields in ``columns``, resolving names against ``known_fields`` and skipping unmatched names."""
    by_name = {field.name: field for field in known_fields}
    resolved = (
        by_name.get(column) if isinstance(column, str) else column for column in columns
    )
    return [field for field in resolved if field]


def extract_fields(
    rows: DataFrame,
    fields: Sequence[Field],
    source: str = "raw_payload",
    valid_as: str | None = None,
) -> DataFrame:
    """Extract ``fields`` from the JSON column ``source``, optionally adding a JSON validity flag named ``valid_as``.

    The parser skips unrequested paths. It marks both malformed JSON and schema mismatches as corrupt;
    only those few documents are re-parsed to distinguish the two. The extraction is wrapped in a
    single-row generator, because Catalyst would inline a projection into every filter on its results.
    """
    if not fields and not valid_as:
        return rows
    json_text_paths = {
        path for field in fields if field.kind is json_text for path in field.paths
    }

    def resolve_path(path: str) -> JsonValue:
        *parents, leaf = keys = path.split(".")
        parsed = "_doc" + "".join(f".`{key}`" for key in keys)
        if ".".join(parents) in json_text_paths:
            parsed = f"get_json_object({_to_json_text(resolve_path('.'.join(parents)))}, '$.{leaf}')"
        typed = f"try_variant_get(try_parse_json({source}), '$.{path}')"
        with_quoted_numbers = (
            f"""regexp_replace({source}, {_STRING_OR_NUMBER}, '"$1$2"')"""
        )
        return JsonValue(
            parsed, typed, f"get_json_object({with_quoted_numbers}, '$.{path}')"
        )

    columns = {field.name: field.sql(resolve_path) for field in fields}
    if valid_as:
        columns[valid_as] = "_doc IS NOT NULL"
    record = (
        "struct("
        + ", ".join(f"{sql} AS `{name}`" for name, sql in columns.items())
        + ")"
    )
    if json_text_paths:
        record = bind_variable(
            "_is_doubtful", f"{source} RLIKE {_AMBIGUOUS_JSON}", record
        )
    parse_expr = f"from_json({source}, '{_build_parse_schema(fields, json_text_paths)}', {_STRICT_JSON})"
    is_valid_json = f"_attempt._misfit IS NULL OR try_parse_json({source}) IS NOT NULL"
    document = bind_variable(
        "_attempt", parse_expr, f"if({is_valid_json}, _attempt, NULL)"
    )
    passthrough_columns = (f"`{name}`" for name in rows.columns if name not in columns)
    return rows.selectExpr(
        *passthrough_columns,
        f"inline(array({bind_variable('_doc', document, record)}))",
    )


def explode_list(
    rows: DataFrame,
    array_expr: str,
    fields: Sequence[Field],
    position: str = "position",
) -> DataFrame:
    """Explode a :data:`text_list` into one row per element, with its ``fields`` and 1-based position."""
    exploded = rows.selectExpr("*", f"posexplode({array_expr}) AS (_index, _element)")
    return extract_fields(exploded, fields, "_element").selectExpr(
        "* EXCEPT (_index, _element)", f"_index + 1 AS {position}"
    )


def parse_list(column: str) -> str:
    """Parse a JSON string column as a :data:`text_list`."""
    return f"from_json({column}, '{text_list.type}')"


def is_single_json_object(column: str) -> str:
    """Check that a string is exactly one JSON object. The JSON parsers alone would ignore a trailing value."""
    starts_as_object = rf"startswith(ltrim(' \t\r\n', {column}), '{{')"
    return f"({starts_as_object} AND json_array_length(concat('[', {column}, ', 0]')) = 2) IS TRUE"


def _build_parse_schema(
    fields: Iterable[Field], json_text_paths: Collection[str]
) -> str:
    tree: dict = {"_misfit": "string"}
    for field in fields:
        for path in field.paths:
            *parents, leaf = path.split(".")
            if ".".join(parents) in json_text_paths:
                continue
            node = tree
            for parent in parents:
                node = node.setdefault(parent, {})
            if node.setdefault(leaf, field.kind.parsed_as) != field.kind.parsed_as:
                raise ValueError(f"{path} is read in two incompatible ways")
    return _type_name(tree)


def _type_name(node: dict | str) -> str:
    if isinstance(node, str):
        return node
    return (
        "struct<"
        + ", ".join(f"`{key}`: {_type_name(child)}" for key, child in node.items())
        + ">"
    )
