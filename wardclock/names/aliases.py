"""Rule-based tools for maintaining the alias list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
)

from wardclock.functions.columns import alias_columns
from wardclock.functions.text import normalise_name
from wardclock.operators.edit_join import edit_distance_join
from wardclock.operators.graph import connected_components, resolve_pointer_chains
from wardclock.operators.lookup import lookup_join
from wardclock.sources.scratch import materialize, materialize_if_large


def resolve_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its `final_key`, or flag it as leading to a cycle."""
    chains = resolve_pointer_chains(
        aliases.selectExpr("alias_key AS node", "canonical_key AS target")
    )
    return chains.selectExpr(
        "node AS alias_key",
        "if(ended, target, NULL) AS final_key",
        "int(if(ended, hops, NULL)) AS hops",
        "if(ended, 'resolved', 'cycle') AS status",
    )


def all_spellings(name_counts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each distinct listed or reported `spelling` with its `listed` flag and reported `row_count`.

    `name_counts` holds raw hospital names and their row `count`.
    """
    reported = name_counts.select(normalise_name("hospital_name"), lit(False), "count")
    listed = aliases.select(
        explode(array("alias_key", "canonical_key")), lit(True), lit(0)
    )
    return (
        reported.union(listed)
        .toDF("spelling", "listed", "row_count")
        .groupBy("spelling")
        .agg(*alias_columns(listed=bool_or("listed"), row_count=F.sum("row_count")))
        .filter("listed OR spelling != ''")
    )


def find_nearest_listed_spellings(
    spellings: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match unlisted spellings to the nearest listed one within `max_edits`, breaking ties lexicographically."""
    unlisted, listed = (
        spellings.filter(condition).select("spelling")
        for condition in ("NOT listed", "listed")
    )
    return (
        edit_distance_join(unlisted, listed, max_edits)
        .groupBy(col("probe").alias("unlisted_name"))
        .agg(
            *alias_columns(
                nearest_name=min_by("known", struct("edits", "known")),
                edits=F.min("edits"),
            )
        )
    )


def suggest_aliases(
    raw: DataFrame, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unlisted name with its nearest listed name, if any, and the corresponding `suggested_key`."""
    spellings = materialize(
        all_spellings(raw.groupBy("hospital_name").count(), aliases)
    )
    key_lookup = aliases.withColumnRenamed("alias_key", "nearest_name")
    suggestions = lookup_join(
        materialize_if_large(find_nearest_listed_spellings(spellings, max_edits)),
        key_lookup,
        "nearest_name",
    )
    return (
        spellings.filter("NOT listed")
        .selectExpr("spelling AS unlisted_name", "row_count")
        .join(suggestions, "unlisted_name", "left")
        .withColumn("suggested_key", coalesce("canonical_key", "nearest_name"))
        .drop("canonical_key")
    )


def key_corrections(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each misspelt or renamed `hospital_key` to its `new_key`.

    Unlisted names are first mapped to the key from `suggest_aliases`, then keys are resolved transitively
    through their renames. Keys that lead to a cycle are left unchanged.
    """
    resolved = (
        resolve_chains(aliases)
        .filter("status = 'resolved'")
        .selectExpr("alias_key AS new_key", "final_key")
    )
    misspelt = suggest_aliases(raw, aliases).selectExpr(
        "unlisted_name AS hospital_key", "suggested_key AS new_key"
    )
    corrections = lookup_join(
        misspelt.filter("new_key IS NOT NULL"), resolved, "new_key"
    )
    return corrections.selectExpr(
        "hospital_key", "coalesce(final_key, new_key) AS new_key"
    ).union(resolved)


def cluster_spellings(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cluster all names that are connected by alias entries or by single-edit typos.

    Two listed names are never linked by edit distance, because the alias list treats them as distinct.
    """
    spellings = materialize(
        all_spellings(raw.groupBy("hospital_name").count(), aliases).select(
            "spelling", "listed"
        )
    )
    typos = edit_distance_join(
        spellings.filter("NOT listed").select("spelling"),
        spellings.select("spelling"),
        max_edits=1,
    )
    edges = aliases.select("alias_key", "canonical_key").union(
        typos.select("probe", "known")
    )
    components = connected_components(edges.toDF("node", "neighbour")).toDF(
        "spelling", "cluster_key"
    )
    components_with_size = lookup_join(
        components, components.groupBy("cluster_key").count(), "cluster_key"
    )
    return spellings.join(components_with_size, "spelling", "left").selectExpr(
        "spelling",
        "listed",
        "coalesce(cluster_key, spelling) AS cluster_key",
        "coalesce(count, 1) AS cluster_size",
    )
