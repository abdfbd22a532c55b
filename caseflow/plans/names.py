"""Match country names of the feeds, misspelt or in another language, to the knowledge base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.keys import keep_first
from caseflow.sources.tables import read_table

SIMILAR = 0.5


def letter_groups(text: str) -> Column:
    """The distinct runs of three characters of a name, case and extra white space aside."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    padded = F.concat(F.lit("  "), plain, F.lit("  "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda k: F.substring(padded, k, F.lit(3))))


def _rarest(df: DataFrame, holders: DataFrame, similar: float) -> DataFrame:
    """(id, groups, group) for as many of each row's rarest groups as a similar row must share one of."""
    each = df.select("id", "groups", F.explode("groups").alias("group")).join(holders, "group", "left")
    ranked = each.groupBy("id").agg(F.any_value("groups").alias("groups"), F.array_sort(F.collect_list(F.struct(F.coalesce("holders", F.lit(0)), "group"))).alias("ranked"))
    size = F.size("groups")
    return ranked.select("id", "groups", F.explode(F.slice("ranked", F.lit(1), (size - F.ceil(size * similar) + 1).cast("int"))).alias("r")).select("id", "groups", "r.group")


def match_country_names(names: DataFrame, claims: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """For each distinct ``name``, the country with the most similar label in any language.

    Similarity is the share of letter groups that name and label have in
    common.  Only pairs that share a rare group are compared: two sets that
    overlap by ``similar`` can't differ in all of their rarest groups.  Names without
    a match keep NULLs; ties go to the label claimed first.
    """
    countries = claims.where("p = 'instance_of' and o = 'country'").select("s").distinct()
    labels = claims.where("p = 'label'").join(countries, "s", "left_semi").select(F.col("claim_id").alias("id"), "s", "o", letter_groups("o").alias("groups"))
    names = names.where("name is not null").select("name").distinct()
    holders = labels.select(F.explode("groups").alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias("holders"))
    asked = _rarest(names.select(F.col("name").alias("id"), letter_groups("name").alias("groups")), holders, similar)
    known = _rarest(labels, holders, similar).select(F.col("id").alias("claim_id"), F.col("groups").alias("other"), "group")
    pairs = asked.join(known, "group").select(F.col("id").alias("name"), "claim_id", (F.size(F.array_intersect("groups", "other")) / F.size(F.array_union("groups", "other"))).alias("similarity"))
    best = pairs.where(F.col("similarity") >= similar).groupBy("name").agg(F.max(F.struct("similarity", -F.col("claim_id"))).alias("b"))
    best = best.select("name", "b.similarity", (-F.col("b.col2")).alias("id")).join(labels.drop("groups"), "id")
    codes = keep_first(claims.where("p = 'alpha3_code'").select("s", "claim_id", F.col("o").alias("countrycode")), ["s"], "claim_id")
    found = best.join(codes, "s", "left").select("name", F.col("s").alias("country"), F.col("o").alias("label"), "countrycode", "similarity")
    return names.join(found, "name", "left")


def country_name_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match the country names of the case tracker and of the wide dataset."""
    names = read_table(spark, folder, "tracker_locations").select(F.col("country").alias("name"))
    names = names.unionAll(read_table(spark, folder, "country_wide").select("location"))
    return match_country_names(names, read_table(spark, folder, "kb_claims"))


def _groups_sql(text: str) -> str:
    padded = f"('  ' || trim(regexp_replace(lower({text}), '\\s+', ' ', 'g')) || '  ')"
    return f"list_distinct(list_transform(range(1, length({padded}) - 1), lambda k: substr({padded}, k, 3)))"


# Reference SQL (DuckDB dialect) over tables registered under their own names.
COUNTRY_NAME_MATCH_SQL = f"""
WITH names AS (
  SELECT name, {_groups_sql("name")} AS g FROM (SELECT country AS name FROM tracker_locations UNION SELECT location FROM country_wide)
), labels AS (
  SELECT claim_id, s, o, {_groups_sql("o")} AS h FROM kb_claims
  WHERE p = 'label' AND s IN (SELECT s FROM kb_claims WHERE p = 'instance_of' AND o = 'country')
), pairs AS (
  SELECT name, claim_id, s, o, len(list_intersect(g, h)) AS shared, len(g) + len(h) AS total FROM names, labels
), best AS (
  SELECT name, s, o, shared / (total - shared) AS similarity FROM pairs WHERE shared / (total - shared) >= {SIMILAR}
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY shared / (total - shared) DESC, claim_id) = 1
), codes AS (SELECT s, arg_min(o, claim_id) AS code FROM kb_claims WHERE p = 'alpha3_code' GROUP BY s)
SELECT n.name, b.s AS country, b.o AS label, c.code AS countrycode, similarity
FROM names n LEFT JOIN best b ON b.name = n.name LEFT JOIN codes c ON c.s = b.s
"""
