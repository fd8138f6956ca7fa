"""Parse each feed's catalog of available leagues and seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    explode,
    min_by,
    posexplode,
    struct,
    try_variant_get,
)
from pyspark.sql.types import ArrayType

from pitchframe.functions.documents import ANY, TEXT, array_of, map_of, read_json
from pitchframe.functions.matches import FM_SITE, qualified_league_name, site_url

# Sections of the fm catalog that contain user preferences rather than league listings.
SKIPPED_SECTIONS = ("favourite", "popular", "userSettings")

_FM_BLOCKS_SCHEMA = array_of(
    ccode=TEXT, leagues=array_of(id=TEXT, name=TEXT, pageUrl=TEXT)
)
_SW_COUNTRIES_SCHEMA = array_of(
    id=TEXT, name=TEXT, comps=array_of(id=TEXT, name=TEXT, url=TEXT)
)
_SW_CONTINENTS_SCHEMA = array_of(id=TEXT, name=TEXT, countries=_SW_COUNTRIES_SCHEMA)


def unnest_fm_catalog(payloads: DataFrame, site: str = FM_SITE) -> DataFrame:
    """Return one row per league entry, with sourceName, leagueId, leagueRegion and leagueUrl.

    Reads every array-valued section not in `SKIPPED_SECTIONS`, including unknown ones. Only the
    first block of the international section is used. Duplicate entries are preserved.
    """
    section_map = read_json("body", "", map_of(ANY))
    sections = payloads.select(explode(section_map).alias("section", "content"))
    block_array = try_variant_get("content", "$", _FM_BLOCKS_SCHEMA.simpleString())
    blocks = sections.where(f"section NOT IN {SKIPPED_SECTIONS}").select(
        "section", posexplode(block_array).alias("place", "block")
    )
    entries = blocks.where("section != 'international' OR place = 0").selectExpr(
        "block.ccode", "inline(block.leagues)"
    )
    return entries.select(
        qualified_league_name("ccode", "name"), "id", "ccode", site_url("pageUrl", site)
    ).toDF("sourceName", "leagueId", "leagueRegion", "leagueUrl")


def unnest_sw_catalog(payloads: DataFrame) -> DataFrame:
    """Return one row per competition with its continent, country and document position, `place`."""
    continents = read_json("body", "continents", _SW_CONTINENTS_SCHEMA)
    return (
        payloads.select("*", posexplode(continents).alias("i", "continent"))
        .selectExpr("*", "posexplode(continent.countries) AS (j, country)")
        .selectExpr("*", "posexplode(country.comps) AS (k, comp)")
        .selectExpr(
            *(name for name in payloads.columns if name != "body"),
            "comp.name AS sourceName",
            "continent.id AS continentId",
            "continent.name AS continent",
            "country.id AS countryId",
            "country.name AS country",
            "comp.id AS leagueId",
            "comp.url AS url",
            "array(i, j, k) AS place",
        )
    )


def dedupe_leagues(catalog: DataFrame) -> DataFrame:
    """Deduplicate on leagueId, keeping the first entry by `place` and dropping null ids."""
    entry = struct(*(name for name in catalog.columns if name != "place"))
    by_league = catalog.where("leagueId IS NOT NULL").groupBy("leagueId")
    return by_league.agg(min_by(entry, "place").alias("first")).select("first.*")


def unnest_seasons(league_payloads: DataFrame) -> DataFrame:
    """Explode each league file's seasons into `listed`: a label for fm, a link for sw."""
    seasons = read_json("body", "allAvailableSeasons", ArrayType(TEXT))
    return league_payloads.withColumn("listed", explode(array_compact(seasons))).drop(
        "body"
    )
