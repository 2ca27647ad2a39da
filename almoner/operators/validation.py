"""Validation of staged, all-string rows against a table's schema and constraints.

For loading, ``validate_rows`` adds rejection reasons to each row and ``cast_valid_rows`` casts the valid ones.
The other ``validate_`` functions each report violations of one constraint type, to help fix the source data.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    value_at_index,
    without_codegen,
)
from almoner.functions.predicates import any_of, classify
from almoner.functions.text import blank_to_null
from almoner.model.spec import Field, Table
from almoner.operators.aggregates import group_aggregate
from almoner.operators.joins import join_dimension
from almoner.operators.lookups import Lookup, materialize_lookup, join_with_bloom_filter


def pack_staged_columns(
    staged: DataFrame, table: Table, **extra_cols: ColumnOrName
) -> DataFrame:
    """Pack the raw string columns into a ``staged`` struct, alongside any derived ``extra_cols``."""
    return staged.select(
        F.struct(*table.columns).alias("staged"), *alias_columns(extra_cols)
    )


def validate_rows(
    packed: DataFrame, table: Table, extra_checks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``reasons`` (empty if valid) to packed rows, and a parsed ``<column>_value`` for numbers and dates.

    Reasons are space-separated: ``missing:<column>``, ``unreadable:<column>``, ``too_long:<column>``,
    ``check:<column>`` or ``rule:<name>``. ``extra_checks`` maps additional reasons to their failure conditions.
    The raw strings stay packed so that they pass through joins and checkpoints as one block of bytes.
    """
    reasons = without_codegen(
        F.concat_ws(
            " ", *_table_violations(table), *_reason_columns(extra_checks or {})
        )
    )
    return packed.select("*", *_parsed_columns(table), reasons.alias("reasons"))


def add_rejection_reasons(
    validated: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Append to the ``reasons`` of validated rows. ``checks`` maps each reason to its failure condition."""
    return validated.withColumn(
        "reasons", F.ltrim(F.concat_ws(" ", "reasons", *_reason_columns(checks)))
    )


def rejection_reasons_array() -> Column:
    """Return the ``reasons`` of a validated row as an array."""
    return F.split("reasons", " ")


def cast_valid_rows(
    valid_df: DataFrame, table: Table, **extra_cols: ColumnOrName
) -> DataFrame:
    """Cast rows that passed validation to the table's schema. ``extra_cols`` override columns or are appended."""
    columns = _typed_columns(table) | {
        name: as_column(column).alias(name) for name, column in extra_cols.items()
    }
    return valid_df.select(*columns.values())


def _reason_columns(checks: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, reason) for reason, condition in checks.items()]


def _staged_column(field: Field) -> Column:
    return F.col(f"staged.{field.name}")


# Cached because building these expressions takes thousands of JVM calls.
@cache
def _value(field: Field) -> Column:
    return field.read(_staged_column(field))


@cache
def _parsed_columns(table: Table) -> list[Column]:
    return alias_columns(
        {
            f"{field.name}_value": _value(field)
            for field in table.fields
            if not field.is_text
        }
    )


@cache
def _typed_columns(table: Table) -> dict[str, Column]:
    *leading, last = map(_typed_value, table.fields)
    return {
        name: value.alias(name)
        for name, value in zip(
            table.columns, [*leading, without_codegen(last)], strict=True
        )
    }


def _typed_value(field: Field) -> Column:
    if not field.is_text:
        return field.stored(F.col(f"{field.name}_value"))
    return (
        F.trim(_staged_column(field))
        if field.required and not field.labels
        else field.stored(_value(field))
    )


@cache
def _table_violations(table: Table) -> list[Column]:
    rules = {
        f"rule:{rule.name}": rule.forbids(
            *[_value(table[name]) for name in rule.columns]
        )
        for rule in table.rules
    }
    return [*map(_field_violation, table.fields), *_reason_columns(rules)]


def _field_violation(field: Field) -> Column:
    staged = _staged_column(field)
    value = _value(field)
    checks = {field.misfit_name: field.misfits(staged, value)}
    if field.required:
        checks["missing"] = field.is_blank(staged) if field.is_text else F.isnull(value)
    if field.has_check:
        checks["check"] = field.breaks_check(value)
    cases = [
        (condition, f"{error_type}:{field.name}")
        for error_type, condition in checks.items()
    ]
    return classify(
        [(_passes_fast_check(field), None), *cases] if field.is_text else cases
    )


def _passes_fast_check(field: Field) -> Column:
    """Fast-path check that accepts nearly all valid strings. A string that sorts at or after "!" cannot be blank."""
    staged = _staged_column(field)
    if field.allowed:
        return staged.isin(*field.allowed)
    return (F.octet_length(staged) <= field.kind.max_length) & (staged >= "!")


def find_duplicate_keys(keys_df: DataFrame) -> Lookup:
    """Find duplicate values in each key column: ``key_no`` (zero-based column index), ``key_value`` and ``copies``."""
    values = keys_df.select(
        F.posexplode(F.array(*keys_df.columns)).alias("key_no", "key_value")
    )
    counts = group_aggregate(
        values, ["key_no", "key_value"], copies=F.count("key_value")
    )
    return materialize_lookup(counts.where(F.col("copies") > 1))


def flag_duplicate_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a ``<key>_repeated`` flag for each column of ``keys_df``, the projection of ``df`` to its key columns.

    The flag is true where another row has the same value and null otherwise. Only keys are shuffled to find
    duplicates. If there are too many to broadcast, the flags are also computed on the keys alone, so that full rows
    are shuffled once rather than once per key, and only if they may contain a duplicate.
    """
    duplicates = find_duplicate_keys(keys_df)
    flag_cols = {key: f"{key}_repeated" for key in keys_df.columns}

    def add_flags(input_df: DataFrame) -> DataFrame:
        for i, (key, name) in enumerate(flag_cols.items()):
            lookup = duplicates.narrowed(
                F.col("key_no") == i,
                F.col("key_value").alias(key),
                F.lit(True).alias(name),
            )
            input_df = lookup.join_to_wide(input_df, [key], "left")
        return input_df

    if duplicates.is_small:
        return add_flags(df)
    flagged_keys = (
        add_flags(keys_df).where(any_of(map(F.col, flag_cols.values()))).distinct()
    )
    return join_with_bloom_filter(df, flagged_keys, keys_df.columns, "left")


def validate_required(staged: DataFrame, table: Table) -> DataFrame:
    """Return one row per blank value in a required column: ``row_key``, ``column_name``."""
    required_fields = [field for field in table.fields if field.required]
    return _find_invalid_values(staged, table, required_fields, Field.is_blank).select(
        "row_key", "column_name"
    )


def validate_types(staged: DataFrame, table: Table) -> DataFrame:
    """Return one row per unparseable or overlong value: ``row_key``, ``column_name``, ``problem``, ``bad_value``."""
    error_type = value_at_index(
        [field.misfit_name for field in table.fields], "field_no"
    ).alias("problem")
    invalid_values = _find_invalid_values(staged, table, table.fields, Field.misfits)
    return invalid_values.select("row_key", "column_name", error_type, "bad_value")


def validate_domains(staged: DataFrame, table: Table) -> DataFrame:
    """Return one row per parseable value violating a check constraint: ``row_key``, ``column_name``, ``bad_value``."""
    constrained_fields = [field for field in table.fields if field.has_check]
    return _find_invalid_values(
        staged, table, constrained_fields, _violates_check
    ).drop("field_no")


def _violates_check(field: Field, staged: Column) -> Column:
    return field.breaks_check(field.read(staged))


def validate_row_rules(staged: DataFrame, table: Table) -> DataFrame:
    """Return one row per row-level rule violation: the table's unique keys and ``rule_name``."""
    parsed_cols = {
        name: table[name].read(F.col(name))
        for rule in table.rules
        for name in rule.columns
    }
    violations = _reason_columns(
        {rule.name: rule.forbids(*map(F.col, rule.columns)) for rule in table.rules}
    )
    results = staged.select(*table.unique_keys, *alias_columns(parsed_cols)).withColumn(
        "rule_name", F.explode(F.array(*violations))
    )
    return results.dropna(subset="rule_name").select(
        *[blank_to_null(key).alias(key) for key in table.unique_keys], "rule_name"
    )


def validate_unique(staged: DataFrame, table: Table) -> DataFrame:
    """Return one row per input row and violated unique key: ``key_column``, ``key_value``, ``row_key``, ``copies``."""
    key_values = {
        key: table[key].comparable.cast("string") for key in table.unique_keys
    }
    keys_df = staged.select(_row_key(table), *alias_columns(key_values))
    values = keys_df.select(
        "row_key",
        F.posexplode(F.array(*table.unique_keys)).alias("key_no", "key_value"),
    )
    duplicates = find_duplicate_keys(keys_df.drop("row_key")).join_to(
        values, ["key_no", "key_value"]
    )
    return duplicates.select(
        value_at_index(table.unique_keys, "key_no").alias("key_column"),
        "key_value",
        "row_key",
        "copies",
    )


def validate_foreign_key(
    staged: DataFrame, table: Table, foreign_key: Column, parents: DataFrame
) -> DataFrame:
    """Return rows whose foreign key is missing from the single-column ``parents``: ``row_key``, ``missing_parent``."""
    children = staged.select(
        _row_key(table), foreign_key.alias("missing_parent")
    ).where(F.col("missing_parent") != "")
    return join_dimension(
        children, parents.toDF("missing_parent"), "missing_parent", "left_anti"
    )


def _row_key(table: Table) -> Column:
    """Return the trimmed first column, which identifies a staged row in validation results."""
    return blank_to_null(table.columns[0]).alias("row_key")


def _find_invalid_values(
    staged: DataFrame,
    table: Table,
    fields: Sequence[Field],
    test: Callable[[Field, Column], Column],
) -> DataFrame:
    """Return values of ``fields`` that match ``test``: ``row_key``, ``field_no``, ``column_name``, ``bad_value``."""
    names = [field.name for field in fields]
    values = staged.select(
        table.columns[0], F.posexplode(F.array(*names)).alias("field_no", "text")
    )
    return values.where(_predicate_by_field_no(tuple(fields), test)).select(
        _row_key(table),
        "field_no",
        value_at_index(names, "field_no").alias("column_name"),
        F.trim("text").alias("bad_value"),
    )


@cache
def _predicate_by_field_no(
    fields: tuple[Field, ...], test: Callable[[Field, Column], Column]
) -> Column:
    # Fields with the same type and constraints share one predicate. Shorter generated code runs several times faster.
    indices_by_spec = defaultdict(list)
    for i, field in enumerate(fields):
        indices_by_spec[
            field.kind, field.allowed, field.bounds, field.ignored_symbol
        ].append(i)
    return classify(
        (F.col("field_no").isin(indices), test(fields[indices[0]], F.col("text")))
        for indices in indices_by_spec.values()
    )
