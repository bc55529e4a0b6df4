"""Queries for maintaining the hospital alias table."""

from pyspark.sql import DataFrame, SparkSession

from wardclock.names import aliases, matcher
from wardclock.sources.fixed_width import cut_lines
from wardclock.sources.tables import Tables


def alias_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve alias chains to each hospital's canonical name and detect cycles."""
    return aliases.resolve_chains(Tables(spark, folder).aliases)


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest aliases by matching each unlisted name to the closest listed name within an edit distance of two."""
    tables = Tables(spark, folder)
    return aliases.suggest_aliases(tables.export, tables.aliases)


def spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each hospital's name variants, linked transitively by aliases, renames and typos."""
    tables = Tables(spark, folder)
    return aliases.cluster_spellings(tables.export, tables.aliases)


def alias_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Match unlisted names in the export and the dump to hospitals, using a model trained on the alias table."""
    tables = Tables(spark, folder)
    return matcher.match_names(
        tables.export.unionByName(cut_lines(tables.dump_lines).drop("line_id")),
        tables.aliases,
    )
