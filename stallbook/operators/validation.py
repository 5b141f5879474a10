"""Bulk constraint validation for stored tables and incoming batches."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.logic import (
    all_matching_labels,
    first_matching_label,
    coalesce_zero,
)
from stallbook.functions.text import exceeds_length, stored_length
from stallbook.model.rules import (
    CheckConstraint,
    ForeignKey,
    Unique,
    get_column_checks,
    primary_key,
    get_rules,
)
from stallbook.model.schema import Table
from stallbook.operators import hierarchy
from stallbook.operators.keyed import join_summary, union_all
from stallbook.sources.scratch import run_in_parallel, materialize, materialize_for_join

Tables = Mapping[Table, DataFrame]


def row_violation_conditions(
    table: Table,
    columns: Iterable[str] | None = None,
    resolve_column: Callable[[str], Column] = F.col,
    length: Callable[[Column], Column] = stored_length,
) -> dict[str, Column]:
    """Map each row-level rule name to a condition that is true when the rule is violated.

    Covers required values (``NOT_NULL_<COLUMN>``), length limits (``LENGTH_<COLUMN>``) and the check
    constraints on ``columns`` (all columns by default). ``resolve_column`` maps a column name to its
    expression, to support nested rows or values that have not yet been cast from strings.
    """
    conditions = {}
    for name in columns or table.columns:
        field, value = table[name], resolve_column(name)
        if field.required:
            conditions[f"NOT_NULL_{name.upper()}"] = value.isNull()
        if field.max_length:
            conditions[f"LENGTH_{name.upper()}"] = exceeds_length(
                value, field.max_length, length
            )
        conditions |= {
            check.name: check.broken_by(value)
            for check in get_column_checks(table, name)
        }
    return conditions


def _violation_id_columns(table: Table, rule: str | None = None) -> list[Column]:
    """Return the columns that identify a violation: ``table_name``, ``rule`` (if given) and ``row_id``."""
    rule_columns = [F.lit(rule).alias("rule")] if rule else []
    return [
        F.lit(table.name).alias("table_name"),
        *rule_columns,
        F.col(table.key).alias("row_id"),
    ]


def _explode_violations(
    rows: DataFrame, table: Table, cases: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Return one row per input row and matching condition, with that condition's struct fields, in a single scan."""
    violation_structs = F.array(
        *(F.when(condition, details) for condition, details in cases)
    )
    has_violation = F.coalesce(*(F.when(condition, True) for condition, _ in cases))
    return rows.filter(has_violation).select(
        *_violation_id_columns(table), F.inline(F.array_compact(violation_structs))
    )


def find_check_violations(
    rows: DataFrame, table: Table, checks: Sequence[CheckConstraint]
) -> DataFrame:
    """Return one row per check constraint violation, with the invalid value cast to a string."""
    cases = []
    for check in checks:
        value = F.col(check.column)
        details = F.struct(
            F.lit(check.name).alias("rule"), value.cast("string").alias("bad_value")
        )
        cases.append((check.broken_by(value), details))
    return _explode_violations(rows, table, cases).select(
        "table_name", "rule", "row_id", "bad_value"
    )


def find_length_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per value that exceeds its column's maximum length."""
    cases = []
    for field in table.fields:
        if field.max_length:
            length = stored_length(field.name)
            details = F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.max_length).alias("max_length"),
                length.alias("actual_length"),
            )
            cases.append((exceeds_length(F.col(field.name), field.max_length), details))
    return _explode_violations(rows, table, cases)


def find_missing_values(
    rows: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Find nulls in ``columns``, returning one row per distinct id and column."""
    null_columns = all_matching_labels({name: F.isnull(name) for name in columns})
    incomplete_rows = rows.filter(" OR ".join(f"{name} IS NULL" for name in columns))
    return incomplete_rows.select(
        *_violation_id_columns(table), F.explode(null_columns).alias("column_name")
    ).distinct()


def find_duplicate_ids(
    rows: DataFrame, table: Table, *aggregations: Column
) -> DataFrame:
    """Return duplicate ids with their row count (``copies``) and any additional ``aggregations``."""
    return (
        rows.groupBy(*_violation_id_columns(table))
        .agg(F.count("*").alias("copies"), *aggregations)
        .filter("copies > 1")
    )


def find_duplicate_keys(rows: DataFrame, rule: Unique) -> DataFrame:
    """Return each duplicated value of a unique key, with its row count and minimum and maximum row id."""
    return (
        rows.filter(rule.among)
        .dropna(subset=list(rule.columns))
        .groupBy(*rule.columns)
        .agg(
            F.count("*").alias("group_size"),
            F.min(rule.table.key).alias("first_row_id"),
            F.max(rule.table.key).alias("last_row_id"),
        )
        .filter("group_size > 1")
    )


def _explode_unique_keys(
    rows: DataFrame, rules: Sequence[Unique], *passthrough_columns: Column
) -> DataFrame:
    """Return one row per input row and applicable unique ``rule``, with ``key`` as a string array, in a single scan."""
    key_structs = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.when(F.expr(rule.among), _to_string_array(rule.columns)).alias("key"),
        )
        for rule in rules
    )
    return rows.select(*passthrough_columns, F.inline(F.array(*key_structs))).filter(
        "key IS NOT NULL"
    )


def _to_string_array(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in columns))


def _filter_duplicate_candidates(row_keys: DataFrame) -> DataFrame:
    """Keep rows whose key hash occurs more than once. Most keys are unique, so only their hashes are shuffled."""
    hashed_keys = row_keys.withColumn("key_hash", F.xxhash64("rule", "key"))
    duplicate_hashes = materialize_for_join(
        hashed_keys.groupBy("key_hash").count().filter("count > 1")
    )
    return materialize(
        hashed_keys.join(duplicate_hashes, "key_hash", "left_semi").drop("key_hash")
    )


def duplicates(tables: Tables, rules: Sequence[Unique]) -> DataFrame:
    """Return all rows with a duplicated unique key, including the first row of each group."""
    rules_by_table = {
        table: [rule for rule in rules if rule.table is table] for table in tables
    }
    candidates = _filter_duplicate_candidates(
        union_all(
            _explode_unique_keys(
                tables[table], table_rules, *_violation_id_columns(table)
            )
            for table, table_rules in rules_by_table.items()
            if table_rules
        )
    )
    groups = candidates.groupBy("rule", "key").agg(
        F.count("*").alias("group_size"), F.min("row_id").alias("first_row_id")
    )
    duplicate_rows = join_summary(
        candidates, groups.filter("group_size > 1"), ["rule", "key"], "inner"
    )
    return duplicate_rows.select(
        "table_name", "rule", "row_id", "group_size", "first_row_id"
    )


def _find_missing_parents(children: Tables, parents: Tables) -> DataFrame:
    """Return each unmatched foreign key value (``missing_id``) with the ``parent`` table it references.

    Each table is scanned once and only distinct ids are shuffled, so a hot key (e.g. a large seller) causes no skew.
    """
    references, parent_tables = [], {}
    for table, rows in children.items():
        if rules := get_rules(table, ForeignKey):
            stack_args = ", ".join(
                f"'{rule.parent.name}', {rule.column}" for rule in rules
            )
            references.append(
                rows.selectExpr(
                    f"stack({len(rules)}, {stack_args}) AS (parent, missing_id)"
                )
            )
            parent_tables |= dict.fromkeys(rule.parent for rule in rules)
    parent_ids = (
        parents[table].selectExpr(
            f"'{table.name}' AS parent", f"{table.key} AS missing_id"
        )
        for table in parent_tables
    )
    referenced_ids = union_all(references).filter("missing_id IS NOT NULL").distinct()
    return materialize_for_join(
        referenced_ids.join(
            union_all(parent_ids), ["parent", "missing_id"], "left_anti"
        )
    )


def _find_row_violations(
    rows: DataFrame,
    table: Table,
    missing_parents: DataFrame,
    checks: Sequence[CheckConstraint] = (),
) -> DataFrame:
    """Return one row per violation of a foreign key or one of ``checks``, in a single scan."""

    def build_violation(
        rule: CheckConstraint | ForeignKey, missing_id: Column
    ) -> Column:
        return F.struct(
            F.lit(rule.name).alias("rule"),
            missing_id.cast("bigint").alias("missing_id"),
        )

    cases = [
        (check.broken_by(F.col(check.column)), build_violation(check, F.lit(None)))
        for check in checks
    ]
    for rule in get_rules(table, ForeignKey):
        missing_ids = missing_parents.filter(
            F.col("parent") == rule.parent.name
        ).select(F.col("missing_id").alias(rule.name))
        rows = rows.join(missing_ids, F.col(rule.column) == F.col(rule.name), "left")
        cases.append(
            (F.isnotnull(rule.name), build_violation(rule, F.col(rule.column)))
        )
    return _explode_violations(rows, table, cases).select(
        "table_name", "rule", "row_id", "missing_id"
    )


def find_orphans(children: Tables, parents: Tables) -> DataFrame:
    """Return child rows whose foreign key has no matching parent. Soft-deleted parents still count as matches."""
    missing_parents = _find_missing_parents(children, parents)
    return union_all(
        _find_row_violations(rows, table, missing_parents)
        for table, rows in children.items()
        if get_rules(table, ForeignKey)
    )


def violations(tables: Tables) -> DataFrame:
    """Return the table, rule and row id of every violation, evaluating each named rule independently."""
    unique_rules = [rule for table in tables for rule in get_rules(table, Unique)]
    tasks = (
        lambda: duplicates(tables, unique_rules),
        lambda: _find_missing_parents(tables, tables),
    )
    duplicate_rows, missing_parents = run_in_parallel(
        next(iter(tables.values())).sparkSession, lambda task: task(), tasks
    )
    row_violations = (
        _find_row_violations(
            rows, table, missing_parents, get_rules(table, CheckConstraint)
        )
        for table, rows in tables.items()
    )
    return union_all(
        rows.select("table_name", "rule", "row_id")
        for rows in (duplicate_rows, *row_violations)
    )


def build_scorecard(tables: Tables, violation_rows: DataFrame) -> DataFrame:
    """Return one row per rule declared on ``tables``, with its violation count from ``violation_rows``."""
    declared_rules = union_all(
        rows.agg(F.count("*").alias("rows_checked")).select(
            F.explode(F.lit([rule.name for rule in get_rules(table)])).alias("rule"),
            F.lit(table.name).alias("table_name"),
            "rows_checked",
        )
        for table, rows in tables.items()
    )
    counts = violation_rows.groupBy("rule").agg(
        F.count("*").alias("violations"), F.min("row_id").alias("first_row_id")
    )
    return declared_rules.join(counts, "rule", "left").withColumn(
        "violations", coalesce_zero("violations")
    )


def find_key_conflicts(
    batch: DataFrame, existing: DataFrame, table: Table
) -> DataFrame:
    """Return ``row_id`` and ``rule`` for batch rows whose key matches an existing row or a valid row with a lower id.

    The primary key is also checked, and all batch rows with a duplicate id are rejected.
    """
    rows = union_all(
        [
            batch.withColumn(
                "is_sound",
                first_matching_label(row_violation_conditions(table)).isNull(),
            ),
            existing,
        ]
    )
    passthrough_columns = (F.col(table.key).alias("row_id"), F.col("is_sound"))
    candidates = _filter_duplicate_candidates(
        _explode_unique_keys(
            rows, [primary_key(table), *get_rules(table, Unique)], *passthrough_columns
        )
    )
    has_survivor = F.expr("count(is_sound) = count(*) AND min(row_id) < max(row_id)")
    conflicting_keys = (
        candidates.filter("is_sound IS NOT FALSE")
        .groupBy("rule", "key")
        .agg(
            F.count("*").alias("holders"),
            F.when(has_survivor, F.min("row_id")).alias("winner"),
        )
        .filter("holders > 1")
    )
    conflicting_rows = join_summary(
        candidates.filter("is_sound"), conflicting_keys, ["rule", "key"], "inner"
    )
    return materialize(
        conflicting_rows.filter("NOT winner <=> row_id").select("row_id", "rule")
    )


def validate_batch(
    batch: DataFrame, table: Table, key_conflicts: DataFrame, parents: Tables
) -> DataFrame:
    """Validate a batch, given its ``find_key_conflicts`` result and the stored parent tables it references.

    Adds the first violated ``rule`` and its category as ``reason``; both are null for valid rows. Categories, in
    order of precedence: ``check`` for a row-level violation, ``unique`` for a key conflict, and ``reference`` for a
    parent that is neither already stored nor accepted in this batch.
    """
    rows = batch.withColumn(
        "fault", first_matching_label(row_violation_conditions(table))
    )
    failed_check = F.col("fault")
    # Run cross-row checks on the key columns only, then join the results back to the full rows.
    violation_dfs = [key_conflicts]
    if table in parents:
        accepted_rows = rows.filter(failed_check.isNull()).join(
            key_conflicts, F.col(table.key) == F.col("row_id"), "left_anti"
        )
        parents = {
            **parents,
            table: hierarchy.roots(union_all([parents[table], accepted_rows])),
        }
    if parents:
        violation_dfs.append(
            find_orphans({table: batch}, parents).select("row_id", "rule")
        )
    unique_rules = [primary_key(table), *get_rules(table, Unique)]
    rule_order = F.lit(
        [rule.name for rule in (*unique_rules, *get_rules(table, ForeignKey))]
    )
    min_rule_position = F.min(F.array_position(rule_order, F.col("rule"))).cast("int")
    first_violations = (
        union_all(violation_dfs)
        .groupBy(F.col("row_id").alias(table.key))
        .agg(min_rule_position.alias("place"))
    )

    rule_position = F.col("place")
    reason = first_matching_label(
        {
            "check": failed_check.isNotNull(),
            "unique": rule_position <= len(unique_rules),
            "reference": rule_position.isNotNull(),
        }
    )
    return rows.join(materialize_for_join(first_violations), table.key, "left").select(
        *batch.columns,
        reason.alias("reason"),
        F.coalesce(failed_check, F.element_at(rule_order, rule_position)).alias("rule"),
    )
