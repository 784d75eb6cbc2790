"""Province and community dimensions, name canonicalisation and code resolution.

The dimensions and the alias list are small lookup tables supplied by the
caller; they are broadcast to the tasks after their size is checked, so joins
against the large raw and fact tables never shuffle those tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators.common import broadcast_checked

# Codes are zero-padded decimal text ('01'); the stored type is an unsigned byte.
_CODE_PATTERN = r"^[0-9]+$"


def code_to_int(c: Column) -> Column:
    """'07' -> 7 as smallint; non-numeric text -> NULL."""
    return F.when(c.rlike(_CODE_PATTERN), c.try_cast("int")).cast("smallint")


def typed_provinces(provinces: DataFrame) -> DataFrame:
    """province_code smallint, province string, community_code smallint."""
    return provinces.select(
        code_to_int(F.col("province_code")).alias("province_code"),
        F.col("province"),
        code_to_int(F.col("community_code")).alias("community_code"),
    )


def typed_communities(communities: DataFrame) -> DataFrame:
    """community_code smallint, community string."""
    return communities.select(
        code_to_int(F.col("community_code")).alias("community_code"), F.col("community")
    )


def canonicalize(df: DataFrame, aliases: DataFrame, col: str = "province",
                 out: str = "canonical", matched: str | None = None) -> DataFrame:
    """Replace exact alias matches of ``col`` by their canonical name; others pass through.

    Matching is exact (case, accents and white space significant).  ``matched``
    optionally names a boolean column telling whether an alias applied.
    """
    lookup = broadcast_checked(
        aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    )
    joined = df.join(lookup, F.col(col) == F.col("_alias"), "left")
    cols = [c for c in df.columns if c != out]
    select = [F.col(c) for c in cols] + [F.coalesce(F.col("_canonical"), F.col(col)).alias(out)]
    if matched:
        select.append(F.col("_alias").isNotNull().alias(matched))
    return joined.select(*select)


def resolve_codes(df: DataFrame, provinces_typed: DataFrame, name_col: str = "canonical",
                  out: str = "province_code") -> DataFrame:
    """Look up the province code by exact canonical name; unmatched rows keep a NULL code."""
    lookup = broadcast_checked(
        provinces_typed.select(F.col("province").alias("_pname"), F.col("province_code").alias("_pcode"))
    )
    joined = df.join(lookup, F.col(name_col) == F.col("_pname"), "left")
    return joined.select(*[F.col(c) for c in df.columns if c != out], F.col("_pcode").alias(out))


def province_hierarchy(provinces: DataFrame, communities: DataFrame) -> DataFrame:
    """Every province with its community, ordered by name the way a Spanish reader expects.

    Spanish collation ignoring case and accents; ties by code.
    """
    p = provinces.alias("p")
    c = broadcast_checked(communities).alias("c")
    joined = p.join(c, F.col("p.community_code") == F.col("c.community_code"), "inner")
    out = joined.select(
        code_to_int(F.col("p.province_code")).alias("province_code"),
        F.col("p.province").alias("province"),
        code_to_int(F.col("p.community_code")).alias("community_code"),
        F.col("c.community").alias("community"),
    )
    return out.orderBy(F.collate(F.col("province"), "es_CI_AI"), F.col("province_code"))


def provinces_in_community(provinces: DataFrame, communities: DataFrame,
                           community: str | None = None) -> DataFrame:
    """Provinces whose community has the given name (exact); all provinces when none is given."""
    typed = typed_provinces(provinces)
    if community is None:
        return typed.select("province_code", "province")
    chosen = typed_communities(communities).where(F.col("community") == F.lit(community))
    return typed.join(broadcast_checked(chosen.select("community_code")), "community_code", "left_semi").select(
        "province_code", "province"
    )


def join_provinces(facts: DataFrame, provinces_typed: DataFrame) -> DataFrame:
    """Facts with their province name; facts with a NULL or unknown code drop out (inner join)."""
    return facts.join(broadcast_checked(provinces_typed.select("province_code", "province")), "province_code", "inner")
