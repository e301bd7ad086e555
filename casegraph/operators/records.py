"""Map rows to a keyed set of typed records, with a merge policy for each property.

::

    RecordMapping(
        "people",
        key={"ssn": "SSN"},
        values={"born": last(iso_date("DOB")), "aliases": every("Alias"), "records": row_count()},
    ).apply(df)
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)

from casegraph.catalog.model import Catalog, to_catalog_datatype
from casegraph.functions.text import Cell, column, quoted
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.merge import ORDER_COLUMN, MergeRule, MergePolicy
from casegraph.operators.rejects import (
    MISSING_ID,
    REJECT_COLUMN,
    build_reject,
    with_reject_column,
)
from casegraph.operators.set_rows import SetRows
from casegraph.operators.tallies import (
    COPIES_COLUMN,
    MAPPED_COLUMN,
    TALLY_COLUMN,
    MappingMetrics,
    with_mapped_flag,
    with_tallies,
)


class MergedProperty(NamedTuple):
    """A property's source expression and the policy for merging its values per key."""

    policy: MergePolicy
    value: Cell


def every(value: Cell) -> MergedProperty:
    """Collect all distinct non-null values into a sorted array."""
    return MergedProperty(MergePolicy.ALL, value)


def last(value: Cell) -> MergedProperty:
    """Keep the last non-null value in the mapping's order; later nulls do not overwrite it."""
    return MergedProperty(MergePolicy.LAST, value)


def first(value: Cell) -> MergedProperty:
    """Keep the first non-null value in the mapping's order."""
    return MergedProperty(MergePolicy.FIRST, value)


def least(value: Cell) -> MergedProperty:
    """Keep the minimum non-null value."""
    return MergedProperty(MergePolicy.LEAST, value)


def greatest(value: Cell) -> MergedProperty:
    """Keep the maximum non-null value."""
    return MergedProperty(MergePolicy.GREATEST, value)


def last_row(struct: Cell) -> MergedProperty:
    """Keep the last non-null struct and expand its fields into columns, including null fields."""
    return MergedProperty(MergePolicy.LAST_ROW, struct)


def row_count() -> MergedProperty:
    """Count the merged rows. Not idempotent: a row merged twice is counted twice."""
    return MergedProperty(MergePolicy.SUM, lit(1))


@dataclass(frozen=True)
class RecordMapping:
    """A mapping from source rows to the records of one set.

    Strings are trimmed and blanks converted to null before expressions are evaluated. Rows with a null in
    any key column are rejected. ``order`` sorts the rows within a key and defaults to the first column, which
    is also the row ID in quarantine. ``source`` labels the input in quarantine and defaults to the set name.
    """

    set_name: str
    key: Mapping[str, Cell]
    values: Mapping[str, MergedProperty] = field(default_factory=dict)
    order: Cell | None = None
    source: str | None = None

    def apply(self, df: DataFrame) -> SetRows:
        """Return one record per key plus the rejected rows, using one scan and one shuffle."""
        mapped_df = self._evaluate(with_reject_column(df))
        validated_df = mapped_df.withColumn(
            REJECT_COLUMN, coalesce(REJECT_COLUMN, self._missing_key())
        )
        return self._set_rows(self._rule.fold(validated_df, REJECT_COLUMN), mapped_df)

    def apply_counted(self, df: DataFrame, where: Column | None = None) -> SetRows:
        """Like :meth:`apply`, but map only rows whose raw values match ``where`` and collect metrics on all rows."""
        mapped_df = self._evaluate(with_mapped_flag(df, where), MAPPED_COLUMN)
        is_mapped = column(MAPPED_COLUMN)
        # Null out the values of unmapped rows so that identical tallies aggregate into one group.
        masked_values = {
            name: when(is_mapped, column(name)) for name in (*self.key, *self.values)
        }
        validated_df = with_tallies(
            mapped_df, [isnull(self._missing_key())]
        ).withColumns(
            {
                **masked_values,
                REJECT_COLUMN: coalesce(
                    REJECT_COLUMN, when(is_mapped, self._missing_key())
                ),
                COPIES_COLUMN: lit(1),
            }
        )
        counting_rule = MergeRule(
            self._rule.key, self._rule.policies | {COPIES_COLUMN: MergePolicy.SUM}
        )
        metrics = MappingMetrics([self.set_name])
        merged_df = counting_rule.fold(
            validated_df.filter(
                is_mapped | isnotnull(REJECT_COLUMN) | isnotnull(TALLY_COLUMN)
            ),
            REJECT_COLUMN,
            TALLY_COLUMN,
        )
        return self._set_rows(metrics.watch(merged_df), mapped_df, metrics)

    @property
    def _rule(self) -> MergeRule:
        return MergeRule(
            tuple(self.key), {name: prop.policy for name, prop in self.values.items()}
        )

    def _evaluate(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        row_id_col = df.columns[0]
        fields = {
            **self.key,
            **{name: prop.value for name, prop in self.values.items()},
        }
        select_exprs = [
            *fields.values(),
            row_id_col if self.order is None else self.order,
            row_id_col,
            REJECT_COLUMN,
            *passthrough_cols,
        ]
        return (
            clean_cells(df)
            .select(*map(column, select_exprs))
            .toDF(*fields, ORDER_COLUMN, "_row", REJECT_COLUMN, *passthrough_cols)
        )

    def _set_rows(
        self,
        state_df: DataFrame,
        mapped_df: DataFrame,
        metrics: MappingMetrics | None = None,
    ) -> SetRows:
        return SetRows(
            state_df,
            lit(self.set_name),
            (self.set_name,),
            self._rule,
            self._declare(mapped_df),
            meter=metrics,
        )

    def _missing_key(self) -> Column:
        """Build a reject for a row with null key columns, listing their names and the row's values as JSON."""
        missing_key_cols = concat_ws(
            ",", *(when(isnull(column(name)), name) for name in self.key)
        )
        row_json = to_json(F.struct(*map(quoted, {**self.key, **self.values})))
        reject = build_reject(
            self.source or self.set_name,
            column("_row"),
            MISSING_ID,
            self.set_name,
            missing_key_cols,
            row_json,
        )
        return when(missing_key_cols != "", reject)

    def _declare(self, mapped_df: DataFrame) -> Catalog:
        fields = [mapped_df.schema[name] for name in self.key]
        for name, prop in self.values.items():
            schema_field = mapped_df.schema[name]
            fields += (
                schema_field.dataType.fields
                if prop.policy is MergePolicy.LAST_ROW
                else [schema_field]
            )
        datatypes = {
            schema_field.name: to_catalog_datatype(schema_field.dataType)
            for schema_field in fields
        }
        return Catalog.for_set(self.set_name, tuple(self.key), datatypes)


def latest_rows_by_key(
    df: DataFrame,
    set_name: str,
    key: Sequence[str],
    order: Cell,
    **values: MergedProperty,
) -> SetRows:
    """Deduplicate by key, keeping the entire latest row by ``order``, including its nulls."""
    non_key_cols_sql = ", ".join(
        quoted(name) for name in df.columns if name not in (*key, REJECT_COLUMN)
    )
    packed_df = df.selectExpr("*", f"struct({non_key_cols_sql}) AS _rest")
    mapping = RecordMapping(
        set_name,
        {name: name for name in key},
        {"row": last_row("_rest"), **values},
        order,
    )
    return mapping.apply(packed_df)


def unique_rows(
    df: DataFrame, set_name: str, key: Mapping[str, Cell], values: Mapping[str, Cell]
) -> SetRows:
    """Map each row to one record, with the row ID first, without a shuffle. The key must already be unique."""
    row_id_col = df.columns[0]
    fields = {**key, **values}
    mapped_df = clean_cells(with_reject_column(df)).select(
        *map(column, (row_id_col, *fields.values(), REJECT_COLUMN))
    )
    mapped_df = mapped_df.toDF(row_id_col, *fields, REJECT_COLUMN)
    datatypes = {
        name: to_catalog_datatype(mapped_df.schema[name].dataType) for name in fields
    }
    return SetRows(
        mapped_df,
        lit(set_name),
        (set_name,),
        catalog=Catalog.for_set(set_name, tuple(key), datatypes),
    )
