"""Flatten, complete, merge and validate the catalogs of all modules.

These functions operate on the ``catalog_entries`` table. Names are trimmed and lowercased before comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    count_distinct,
    create_map,
    explode,
    expr,
    get,
    ifnull,
    isnotnull,
    lit,
    lower,
    min_by,
    posexplode,
    transform,
    when,
)

from casegraph.catalog.model import TYPE_KINDS
from casegraph.functions.text import Cell, column, empty_to_null, null_to_empty, trim
from casegraph.operators.joins import lookup, skew_safe_join, union_all

INSTALLED_MODULE = "installed"
DEFAULT_ANALYZER = "STANDARD"

_RELATION_COLUMNS = {
    "member": "members.fqn",
    "key": "key_fqns",
    "src": "src",
    "dst": "dst",
    "contact": "contacts",
}


def _name(col: Cell) -> Column:
    """Trim and lowercase a name. Null becomes ``''``."""
    return lower(trim(null_to_empty(col)))


def _normalize_name_array(col_name: str) -> Column:
    """Normalize each name in an array column. Null becomes an empty array."""
    return transform(ifnull(col_name, array()), lambda name: _name(name))


def _filter_by_kind(entries_df: DataFrame, *kinds: str) -> DataFrame:
    return entries_df.filter(F.col("entry_kind").isin(*kinds))


def _normalize_entries(entries_df: DataFrame) -> DataFrame:
    """Normalize the name and name array columns for comparison."""
    return entries_df.withColumns(
        {
            "name": _name("entry_name"),
            "refers_to": _name("refers_to"),
            "datatype": _name("datatype"),
            "fqns": _normalize_name_array("members.fqn"),
            **{
                col_name: _normalize_name_array(col_name)
                for col_name in ("key_fqns", "src", "dst")
            },
        }
    )


def flatten_entries(entries_df: DataFrame) -> DataFrame:
    """Explode each declaration's arrays into one row per element, with its ``relation`` and ``position``."""
    map_args = [
        arg
        for relation, col_name in _RELATION_COLUMNS.items()
        for arg in (lit(relation), col_name)
    ]
    refers_to = when(isnotnull("refers_to"), array("refers_to"))
    items_df = (
        entries_df.filter("entry_kind != 'mapping'")
        .select(
            "*",
            explode(create_map(*map_args, lit("type"), refers_to)).alias(
                "relation", "items"
            ),
        )
        .select("*", posexplode("items").alias("index", "item"))
    )
    is_property = expr("entry_kind = 'properties' AND relation = 'member'")
    property_cols = {
        "title": get("members.title", "index"),
        "datatype": column("datatype"),
        "pii": ifnull("pii", lit(False)),
        "analyzer": ifnull("analyzer", lit(DEFAULT_ANALYZER)),
    }
    return items_df.select(
        "entry_id",
        "relation",
        (F.col("index") + 1).alias("position"),
        "module_name",
        "entry_kind",
        empty_to_null(_name("entry_name")).alias("owner"),
        empty_to_null(_name("item")).alias("item"),
        *(
            when(is_property, value).alias(name)
            for name, value in property_cols.items()
        ),
    )


def build_catalog_tables(entries_df: DataFrame) -> dict[str, DataFrame]:
    """Split the entries into property type, entity type, association type and entity set tables."""
    entries_df = _normalize_entries(entries_df)
    base_cols = ["entry_id", "module_name"]
    type_cols = [*base_cols, "name", "key_fqns", "fqns AS properties"]
    properties_df = _filter_by_kind(entries_df, "properties").selectExpr(
        *base_cols,
        "inline(arrays_zip(fqns, members.title)) AS (name, title)",
        "datatype",
        "ifnull(pii, false) AS pii",
        f"ifnull(analyzer, '{DEFAULT_ANALYZER}') AS analyzer",
    )
    return {
        "property_types": properties_df,
        "entity_types": _filter_by_kind(entries_df, "entity_type").selectExpr(
            *type_cols
        ),
        "association_types": _filter_by_kind(entries_df, "association_type").selectExpr(
            *type_cols, "src", "dst", "bidirectional"
        ),
        "entity_sets": _filter_by_kind(entries_df, "entity_set").selectExpr(
            *base_cols, "name", "refers_to AS type", "contacts"
        ),
    }


def declarations(entries_df: DataFrame) -> DataFrame:
    """Return ``entry_id, name, kind, definition, installed`` for every named property, type and set.

    The definition is the value that must match across declarations of the same name: a property's datatype,
    a type's key or a set's type.
    """
    key = array_join(transform("key_fqns", lambda fqn: lower(trim(fqn))), ",")
    declared_df = _filter_by_kind(
        entries_df, "properties", *TYPE_KINDS, "entity_set"
    ).withColumn("key", null_to_empty(key))
    definition = "CASE entry_kind WHEN 'properties' THEN datatype WHEN 'entity_set' THEN refers_to ELSE key END"
    return (
        _normalize_entries(declared_df)
        .selectExpr(
            "entry_id",
            "explode(if(entry_kind = 'properties', array_distinct(fqns), array(name))) AS name",
            "if(entry_kind = 'properties', 'property', entry_kind) AS kind",
            f"{definition} AS definition",
            f"module_name = '{INSTALLED_MODULE}' AS installed",
        )
        .filter("name != ''")
    )


def compare_with_stored(required_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Join required declarations to stored ones on kind and name, and add an ``action`` column.

    ``stored_df`` must have ``kind, name, stored_entry_id, stored_definition`` and ``is_new``. The action is
    ``created`` for the entry that was newly stored, ``exists`` if the definitions match, and otherwise ``conflict``.
    """
    return skew_safe_join(required_df, stored_df, ["kind", "name"]).selectExpr(
        "entry_id",
        "name",
        "kind",
        "definition",
        "stored_entry_id",
        "stored_definition",
        "CASE WHEN is_new AND entry_id = stored_entry_id THEN 'created'"
        " WHEN definition = stored_definition THEN 'exists' ELSE 'conflict' END AS action",
    )


def merge_types(entries_df: DataFrame) -> DataFrame:
    """Merge the declarations from all modules into one definition per entity or association type.

    Properties and endpoints are unioned, and the key comes from the earliest declaration. ``key_conflict`` and
    ``datatype_conflicts`` flag conflicting keys and properties declared with conflicting datatypes.
    """
    entries_df = _normalize_entries(entries_df)
    conflicts_df = (
        _filter_by_kind(entries_df, "properties")
        .filter("datatype != ''")
        .selectExpr("'properties' AS list", "explode(fqns) AS item", "datatype")
        .groupBy("list", "item")
        .agg(expr("min(datatype) != max(datatype) AS disputed"))
    )
    items_df = (
        _filter_by_kind(entries_df, *TYPE_KINDS)
        .filter("name != ''")
        .withColumn("key", array_remove("key_fqns", ""))
        .selectExpr(
            "*",
            "explode(map('properties', fqns, 'src', src, 'dst', dst)) AS (list, items)",
        )
        .selectExpr("*", "explode_outer(array_remove(items, '')) AS item")
    )

    def collect_items(condition: str, name: str) -> Column:
        return expr(
            f"sort_array(collect_set(item) FILTER (WHERE {condition})) AS {name}"
        )

    return (
        skew_safe_join(items_df, conflicts_df, ["list", "item"], "left")
        .groupBy("entry_kind", "name")
        .agg(
            count_distinct("module_name").alias("modules"),
            *(
                collect_items(f"list = '{name}'", name)
                for name in ("properties", "src", "dst")
            ),
            min_by("key", "entry_id").alias("key_fqns"),
            expr("min(key) != max(key) AS key_conflict"),
            collect_items("disputed", "datatype_conflicts"),
        )
    )


def find_mapping_problems(entries_df: DataFrame) -> DataFrame:
    """Validate mappings against their module's declarations, returning ``entry_id, problem, detail, module_name``."""
    entries_df = _normalize_entries(entries_df)
    mappings_df = _join_mapping_types(entries_df)

    type_problems_df = mappings_df.selectExpr(
        "entry_id",
        "module_name",
        """explode(map(
            'unknown_set', if(type_name IS NULL, array(refers_to), NULL),
            'unknown_type', if(type_name IS NOT NULL AND type IS NULL, array(type_name), NULL),
            'not_in_type', array_except(fqns, type.fqns),
            'unmapped_key', array_except(type.key_fqns, fqns)
        )) AS (problem, details)""",
    ).withColumn("detail", explode("details"))

    declared_df = (
        _filter_by_kind(entries_df, "properties")
        .selectExpr("module_name", "explode(fqns) AS detail")
        .distinct()
    )
    referenced_df = _filter_by_kind(entries_df, "mapping").selectExpr(
        "entry_id",
        "module_name",
        "'undeclared_property' AS problem",
        "explode(fqns) AS detail",
    )
    undeclared_df = skew_safe_join(
        referenced_df, declared_df, ["module_name", "detail"], "left_anti"
    )

    problem_dfs = (
        type_problems_df,
        undeclared_df,
        _find_endpoint_problems(mappings_df),
    )
    return union_all(
        df.select("entry_id", "problem", "detail", "module_name") for df in problem_dfs
    ).distinct()


def _join_mapping_types(entries_df: DataFrame) -> DataFrame:
    """Join each mapping to its set's ``type_name`` and ``type`` definition. Each is null if undeclared."""
    sets_df = _filter_by_kind(entries_df, "entity_set").selectExpr(
        "module_name",
        "name AS refers_to",
        "refers_to AS type_name",
        "entry_id AS set_id",
    )
    types_df = _filter_by_kind(entries_df, *TYPE_KINDS).selectExpr(
        "module_name",
        "name AS type_name",
        "struct(fqns, key_fqns, src, dst) AS type",
        "entry_id AS type_id",
    )
    with_sets_df = lookup(
        _filter_by_kind(entries_df, "mapping"),
        sets_df,
        ["module_name", "refers_to"],
        order="set_id",
    )
    return lookup(with_sets_df, types_df, ["module_name", "type_name"], order="type_id")


def _find_endpoint_problems(mappings_df: DataFrame) -> DataFrame:
    aliases_df = mappings_df.selectExpr(
        "module_name",
        "name AS detail",
        "if(type IS NULL, NULL, type_name) AS alias_type",
        "entry_id AS alias_id",
    )
    endpoints_df = mappings_df.selectExpr(
        "entry_id",
        "module_name",
        "stack(2, 'bad_src', src, type.src, 'bad_dst', dst, type.dst) AS (problem, aliases, allowed)",
    ).withColumn("detail", explode("aliases"))
    return (
        lookup(endpoints_df, aliases_df, ["module_name", "detail"], order="alias_id")
        .filter("alias_id IS NULL OR NOT array_contains(allowed, alias_type)")
        .withColumn("problem", expr("if(alias_id IS NULL, 'unknown_alias', problem)"))
    )
