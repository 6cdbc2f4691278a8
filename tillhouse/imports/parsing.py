"""Parse import payloads by column name and run row-level validation. All functions also support streaming.

A column name has the same definition in every table that declares it. Rows for multiple tables can therefore
share one DataFrame, with one column per name, and the feed is parsed in a single scan.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.functions.value_forms import type_violation_sql, cast_value_sql
from tillhouse.schema import TABLES, Default, Field, Table

OTHER_TARGET = "other"

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_UP_TO_BARE_NUMBER = (
    rf'\G((?:[^":]++|{_JSON_STRING}|:(?!\s*+[-0-9]))*+:\s*+)({_JSON_NUMBER})'
)
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_JSON_STRING})++'

_MISSING_KINDS_SQL = "('omitted', 'null')"


def _with_sentinel_sql(json_column: str) -> str:
    """Build SQL that parses JSON as a two-element array: the value followed by a sentinel.

    Spark ignores anything after the first JSON value, so the sentinel is needed to detect trailing content.
    It holds the input's own hash, so the input cannot spoof it.
    """
    array_sql = (
        f"""concat('[', {json_column}, ',{{"end":"', xxhash64({json_column}), '"}}]')"""
    )
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    return f"from_json({array_sql}, 'array<map<string,string>>', {strict_options})"


def _object_sql(json_column: str) -> str:
    """Build SQL for the string map in the `parts` from `_with_sentinel_sql`; null unless the input is one JSON object."""
    return f"if(size(parts) = 2 AND parts[1]['end'] = string(xxhash64({json_column})), parts[0], NULL)"


def _stringify_values_sql() -> str:
    """Build SQL that rewrites the payload's numbers, nested arrays and nested objects as JSON strings.

    Otherwise Spark would parse numbers as doubles, turning 12345678.905 into 1.2345678905E7.
    """
    nested_quoted = f"""aggregate(
        regexp_extract_all(payload, r'{_BRACKET_OR_CONTENT}', 0),
        struct(0 AS depth, '' AS text),
        (seen, part) -> struct(
            seen.depth + CASE WHEN part IN ('[', '{{') THEN 1 WHEN part IN (']', '}}') THEN -1 ELSE 0 END AS depth,
            seen.text || CASE WHEN seen.depth = 1 AND part IN ('[', '{{') THEN '"' || part
                              WHEN seen.depth = 2 AND part IN (']', '}}') THEN part || '"'
                              WHEN seen.depth < 2 THEN part
                              ELSE regexp_extract(to_json(array(part)), r'(?s)"(.*)"') END AS text),
        seen -> seen.text)"""
    is_valid = f"exists(array({_with_sentinel_sql('payload')}), parts -> {_object_sql('payload')} IS NOT NULL)"
    quote_numbers = f"""r'{_UP_TO_BARE_NUMBER}', '$1"$2"'"""
    return rf"""CASE WHEN payload NOT RLIKE r'"\s*:\s*[-0-9\[{{]' THEN payload
                     WHEN payload NOT RLIKE r'"\s*:\s*[\[{{]' THEN regexp_replace(payload, {quote_numbers})
                     WHEN {is_valid} THEN regexp_replace({nested_quoted}, {quote_numbers}) END"""


def _quoted_list_sql(names: Iterable[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


def _payload_fields(tables: Iterable[Table]) -> list[Field]:
    return list(
        dict.fromkeys(field for table in tables for field in table.payload_fields)
    )


def _field_spec_sql(field: Field) -> str:
    return f"""struct('{field.name}' AS name, {field.kind.value} AS kind, {field.max_length or 0} AS max_length,
        {field.nullable} AS nullable, {field.default.value if field.default else 0} AS default_rule)"""


def _cells_sql() -> str:
    """Build SQL for one struct per target table column, with its `text`, `defaulted` flag and violation `kind`.

    Each row looks up its table's field specs in a constant map, so it only evaluates its own columns.
    One expression per column across all ten tables would be too large for efficient code generation.
    """
    field_specs = ", ".join(
        f"'{name}', array({', '.join(map(_field_spec_sql, table.payload_fields))})"
        for name, table in TABLES.items()
    )
    raw_value = "fields[declared.name]"
    is_present = "map_contains_key(fields, declared.name)"
    violation_cases = " ".join(
        f"WHEN {kind.value} THEN {type_violation_sql(raw_value, kind, 'declared.max_length')}"
        for kind in dict.fromkeys(
            field.kind for field in _payload_fields(TABLES.values())
        )
    )
    return f"""transform(if(fields IS NULL, NULL, map({field_specs})[target_table]), declared -> struct(
        declared.name AS column_name,
        CASE WHEN {is_present} THEN {raw_value}
             WHEN declared.default_rule = {Default.NOW.value} THEN string(sent_at)
             WHEN declared.default_rule = {Default.FALSE.value} THEN 'false' END AS text,
        declared.default_rule > 0 AND NOT {is_present} AS defaulted,
        CASE WHEN {raw_value} IS NOT NULL THEN CASE declared.kind {violation_cases} END
             WHEN declared.nullable THEN NULL
             WHEN {is_present} THEN 'null'
             WHEN declared.default_rule = 0 THEN 'omitted' END AS kind))"""


def filter_by_target(imports_df: DataFrame, *tables: Table) -> DataFrame:
    """Return the import rows that target any of the given tables."""
    return imports_df.filter(
        f"target_table IN ({_quoted_list_sql(table.name for table in tables)})"
    )


def parse_payloads(imports_df: DataFrame) -> DataFrame:
    """Deduplicate by `seq` and parse each payload into a `fields` map, which is null unless it is a JSON object.

    A target that is not one of the ten known tables is mapped to `other`.
    """
    target_sql = f"if(target_table IN ({_quoted_list_sql(TABLES)}), target_table, '{OTHER_TARGET}') AS target_table"
    return (
        imports_df.dropDuplicates(["seq"])
        .selectExpr("seq", "sent_at", target_sql, f"{_stringify_values_sql()} AS json")
        # Wrap the parsing in a generator so that Spark does not re-evaluate it in every downstream filter.
        .selectExpr("*", f"explode(array({_with_sentinel_sql('json')})) AS parts")
        .selectExpr("* EXCEPT (json, parts)", f"{_object_sql('json')} AS fields")
    )


def check_rows(
    imports_df: DataFrame, tables: Iterable[Table] = TABLES.values()
) -> DataFrame:
    """Deduplicate import rows, apply defaults, cast values and set `reason` where row-level validation fails.

    The reason is the first match among `unknown_target`, `malformed`, `missing` and `unfit`. A rejected
    row keeps a `payload` for quarantine, restricted to declared, non-secret columns. Secrets are
    validated like any other value but are never included in the output.
    """
    public_fields = [field for field in _payload_fields(tables) if not field.secret]
    casts = (
        f"{cast_value_sql(f"texts['{field.name}']", field.kind)} AS {field.name}"
        for field in public_fields
    )
    reason = f"""CASE WHEN target_table = '{OTHER_TARGET}' THEN 'unknown_target'
                      WHEN fields IS NULL THEN 'malformed'
                      WHEN arrays_overlap(cells.kind, array{_MISSING_KINDS_SQL}) THEN 'missing'
                      WHEN array_max(cells.kind) IS NOT NULL THEN 'unfit' END"""
    redacted = f"map_filter(fields, (name, text) -> name IN ({_quoted_list_sql(field.name for field in public_fields)}))"
    return (
        parse_payloads(imports_df)
        .selectExpr("*", f"{_cells_sql()} AS cells")
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr(
            "*",
            "if(reason IS NULL, map_from_arrays(cells.column_name, cells.text), NULL) AS texts",
        )
        .selectExpr(
            "* EXCEPT (fields, cells, texts)",
            *casts,
            f"if(reason IS NULL, NULL, to_json({redacted})) AS payload",
        )
    )


def _explode_cells(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.selectExpr("seq", "target_table", f"inline_outer({_cells_sql()})")


def missing_values(imports_df: DataFrame) -> DataFrame:
    """Return one row per required value missing from a parseable payload; `kind` is `omitted` or `null`."""
    return (
        _explode_cells(parse_payloads(imports_df))
        .filter(f"kind IN {_MISSING_KINDS_SQL}")
        .drop("text", "defaulted")
    )


def invalid_values(imports_df: DataFrame) -> DataFrame:
    """Return one row per invalid value and per payload that is not a JSON object. Raw values are excluded."""
    return (
        _explode_cells(parse_payloads(filter_by_target(imports_df, *TABLES.values())))
        .filter(f"column_name IS NULL OR kind NOT IN {_MISSING_KINDS_SQL}")
        .drop("text", "defaulted")
        .fillna({"column_name": "payload", "kind": "malformed"})
    )


def applied_defaults(imports_df: DataFrame) -> DataFrame:
    """Return one row per default applied to a column omitted from a parseable payload; `default_value` is a string."""
    tables = [
        table
        for table in TABLES.values()
        if any(field.default for field in table.fields)
    ]
    defaulted_df = _explode_cells(
        parse_payloads(filter_by_target(imports_df, *tables))
    ).filter("defaulted")
    return defaulted_df.selectExpr(
        "seq", "target_table", "column_name", "text AS default_value"
    )
