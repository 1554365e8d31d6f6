"""Resolve city spellings to canonical places so that geographic aggregations group correctly.

Spellings that differ only in case, accents or whitespace normalize to the same name. A name can
map to a more frequent one in its state if the two are equal after deleting at most one character
from each, which covers a missing, doubled, substituted or transposed character, or if it is that
name followed by `` - `` and a suffix. Both kinds of match use the same frequency threshold: the
name must be rare relative to the candidate, and the threshold tightens with the distance between
their zip codes. A missing state or zip code acts as a wildcard.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import SELLERS, USERS
from quayside.operators.frames import aggregate
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_dimension
from quayside.runtime import materialize, run_concurrently
from quayside.sources.feeds import read_all_staged
from quayside.sources.tables import Database

_NAME_KEY = ["region", "name"]
# A name that reaches both this address count and this share of the candidate's is a distinct place.
_ESTABLISHED_ADDRESSES = 5
_ESTABLISHED_SHARE = 0.1
# Maximum ratio of a typo's address count to the candidate's when their zip codes are far apart.
_REMOTE_SHARE = 0.025

_BASE_LETTERS = {
    char: unicodedata.normalize("NFD", char)[0]
    for char in map(chr, range(0xE0, 0x180))
    if char.islower() and len(unicodedata.normalize("NFD", char)) > 1
}


def _normalize_text_sql(column: str) -> str:
    accented = "".join(_BASE_LETTERS)
    unaccented = "".join(_BASE_LETTERS.values())
    unaccented_sql = f"translate(lower({column}), '{accented}', '{unaccented}')"
    return rf"regexp_replace({unaccented_sql}, r'(?U)\s+', ' ')"


def build_place_mapping(users: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per raw ``state`` and ``city`` pair, mapped to its canonical place.

    ``place_state`` and ``place_city`` hold the place's most frequent spelling. ``match`` is
    ``exact`` for that spelling, ``variant`` for another spelling of the same normalized name,
    ``remark`` for that name with a suffix, and ``typo`` otherwise.
    """
    addresses = (
        users.selectExpr("customer_state", "customer_city", "customer_zip_code", "1")
        .union(
            sellers.selectExpr("seller_state", "seller_city", "seller_zip_code", "0")
        )
        .toDF("state", "city", "zip_code", "buyers")
    )
    # Parse zip codes as decimal fractions so codes sharing a prefix are close regardless of length.
    location_sql = (
        r"try_cast('0.' || nullif(regexp_replace(zip_code, r'\D', ''), '') AS double)"
    )
    by_location = aggregate(
        addresses.filter("city IS NOT NULL").selectExpr(
            "*", f"{location_sql} AS location"
        ),
        ["state", "city", "location"],
        f"coalesce({_normalize_text_sql('state')}, '') AS region",
        f"{_normalize_text_sql('city')} AS name",
        "sum(buyers) AS buyers",
        "count(*) AS addresses",
    )
    by_location = materialize(by_location, "spellings")
    sum_exprs = "sum(buyers) AS buyers", "sum(addresses) AS addresses"
    spellings = aggregate(by_location, [*_NAME_KEY, "state", "city"], *sum_exprs)
    median_locations = aggregate(
        by_location, _NAME_KEY, "percentile(location, 0.5, addresses) AS location"
    )

    names = materialize(
        _rank_names(spellings).join(median_locations, _NAME_KEY), "names"
    )
    places = connected_components(_match_similar_names(names)).toDF("standing", "place")
    resolved_names = names.join(places, "standing", "left").selectExpr(
        *_NAME_KEY, "coalesce(place, standing) AS place"
    )
    match_type_sql = """
        CASE WHEN state <=> place.state AND city = place.city THEN 'exact'
             WHEN name = place.name THEN 'variant'
             WHEN startswith(name, place.name || ' - ') THEN 'remark' ELSE 'typo' END
    """
    return join_dimension(
        spellings, resolved_names, _NAME_KEY, fact_key=["state", "city"]
    ).selectExpr(
        "state",
        "city",
        "place.state AS place_state",
        "place.city AS place_city",
        f"{match_type_sql} AS match",
        "buyers",
        "addresses - buyers AS sellers",
    )


def _rank_names(spellings: DataFrame) -> DataFrame:
    """Return one row per region and name; ``standing`` sorts the likeliest canonical name first."""
    # Break frequency ties in favor of names with no suffix and no missing or doubled characters.
    sort_key_sql = r"""
        struct(region = '' AS stateless, -addresses AS rarity, regexp_count(name, ' - ') AS remarks,
               -length(regexp_replace(name, r'(.)(?=\1)', '')) AS gaps, length(name) AS size,
               name, usual.state, usual.city)
    """
    return aggregate(
        spellings,
        _NAME_KEY,
        "sum(addresses) AS addresses",
        "min(struct(-addresses, city = upper(city), length(city), state, city)) AS usual",
    ).selectExpr(
        "* EXCEPT (usual)",
        "xxhash64(region, name) AS name_id",
        f"{sort_key_sql} AS standing",
    )


def _generate_blocking_keys(names: DataFrame) -> DataFrame:
    """Hash each name, its single-character deletions, and its prefixes before `` - ``.

    Each hash is the XOR of one term per character and position, so two running XORs produce all
    blocking keys for a name in time linear in its length.
    """
    running_window = "OVER (PARTITION BY name_id ORDER BY position)"
    name_window = "OVER (PARTITION BY name_id)"
    char_hashes = names.selectExpr(
        "name_id",
        "xxhash64(region) AS region_id",
        "posexplode(split(name, '')) AS (position, letter)",
    ).selectExpr(
        "*",
        "xxhash64(letter, position) AS here",
        "xxhash64(letter, position - 1) AS moved",
    )
    lookahead_sql = ", ".join(
        f"lead(letter, {offset}) {running_window}" for offset in (1, 2, 3)
    )
    name_hashes = char_hashes.selectExpr(
        "name_id",
        "region_id",
        f"IF(position = 0, bit_xor(here) {name_window}, NULL) AS whole",
        f"bit_xor(here ^ moved) {running_window} ^ here ^ bit_xor(moved) {name_window} AS shortened",
        f"IF(concat({lookahead_sql}) = ' - ', bit_xor(here) {running_window}, NULL) AS stem",
    )
    unpivot_sql = (
        "stack(3, whole, false, shortened, false, stem, true) AS (form, is_stem)"
    )
    return (
        name_hashes.selectExpr("name_id", "region_id", unpivot_sql).dropna().distinct()
    )


def _match_similar_names(names: DataFrame) -> DataFrame:
    """Link each name that meets the frequency threshold to its best candidate match.

    Names are joined on a shared blocking key. Within a state, each key matches at most one name
    per character and position.
    """
    blocking_keys = materialize(_generate_blocking_keys(names), "forms")
    # Also index each name under the empty region so that names without a state can match it.
    candidate_keys = blocking_keys.filter("NOT is_stem").selectExpr(
        "name_id AS rival_id",
        "form",
        "explode(array(region_id, xxhash64(''))) AS region_id",
    )
    candidate_pairs = blocking_keys.join(
        candidate_keys.hint("merge"), ["region_id", "form"]
    )
    candidate_names = names.selectExpr(
        "name_id AS rival_id", "struct(standing, addresses, location) AS rival"
    )

    # Log-scaled distance: 0 for five-digit zip codes up to 300 apart, 1 for 30,000 or more.
    zip_distance_sql = (
        "least(log(100, greatest(abs(location - rival.location) / 0.003, 1)), 1)"
    )
    max_addresses_sql = f"rival.addresses * power({_REMOTE_SHARE}, {zip_distance_sql})"
    established_threshold_sql = (
        f"greatest({_ESTABLISHED_ADDRESSES}, {_ESTABLISHED_SHARE} * rival.addresses)"
    )
    matches = (
        candidate_pairs.filter("name_id != rival_id")
        .join(names, "name_id")
        .join(candidate_names, "rival_id")
        .filter("rival.standing < standing")
        .filter(
            f"addresses <= {max_addresses_sql} AND (standing.stateless OR addresses < {established_threshold_sql})"
        )
    )
    best_matches = aggregate(
        matches,
        ["standing"],
        f"min(struct(-({max_addresses_sql}), rival.standing)) AS best",
    )
    return best_matches.selectExpr("standing AS a", "best.standing AS b")


def add_canonical_places(
    df: DataFrame, mapping: DataFrame, role: str, key: str
) -> DataFrame:
    """Add ``place_state`` and ``place_city``; ``role`` is ``customer`` or ``seller``."""
    places = mapping.selectExpr(
        "struct(state, city) AS spelling", "place_state", "place_city"
    )
    with_join_key = df.selectExpr(
        "*", f"struct({role}_state AS state, {role}_city AS city) AS spelling"
    )
    return join_dimension(
        with_join_key, places, ["spelling"], "left", fact_key=[key]
    ).drop("spelling")


def write_places(database: Database, users: DataFrame, sellers: DataFrame) -> DataFrame:
    """Overwrite ``dim_places`` (the mapping), ``dim_user_places`` and ``dim_seller_places``."""
    mapping = database.replace("dim_places", build_place_mapping(users, sellers))
    user_places = add_canonical_places(
        users.select(USERS.columns), mapping, "customer", "user_name"
    )
    seller_places = add_canonical_places(
        sellers.select(SELLERS.columns), mapping, "seller", "seller_id"
    )
    run_concurrently(
        database.spark,
        lambda: database.replace("dim_user_places", user_places),
        lambda: database.replace("dim_seller_places", seller_places),
    )
    return mapping


def resolve_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged buyer and seller city spellings to canonical places and store the result."""
    return write_places(
        Database.default(spark), *read_all_staged(spark, data_dir, USERS, SELLERS)
    )
