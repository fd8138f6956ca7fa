"""Jobs for the manually maintained league registry and alias files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.analytics.linking import resolve_alias_chains
from pitchframe.analytics.quality import find_registry_gaps
from pitchframe.operators import registry
from pitchframe.readers import FmReader, SwReader
from pitchframe.readers.base import Reader
from pitchframe.sources.landing import Landing


def available_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable leagues in each feed with their source names."""
    return registry.league_registry(Landing.open(spark, data_dir)["league_registry"])


def team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all alias files into a lookup table from alias to canonical team name."""
    return registry.build_team_alias_lookup(
        Landing.open(spark, data_dir)["alias_files"]
    )


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases transitively to detect chains and cycles."""
    return resolve_alias_chains(team_aliases(spark, data_dir))


def untranslated_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed catalogues with the registry to find leagues to add and names to correct."""

    def find_feed_gaps(
        reader: Reader, catalog_country_col: str, registry_country_col: str
    ) -> DataFrame:
        return find_registry_gaps(
            reader.catalog().withColumnRenamed(catalog_country_col, "country"),
            reader.registry.withColumnRenamed(registry_country_col, "country"),
        ).selectExpr(f"'{reader.feed}' AS feed", "*")

    landing = Landing.open(spark, data_dir)
    fm_gaps = find_feed_gaps(FmReader(landing), "leagueRegion", "countryCode")
    return fm_gaps.union(find_feed_gaps(SwReader(landing), "country", "countryName"))
