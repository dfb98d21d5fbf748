"""Company-name matching across the directory, accounts and shipments.

A name is matched to a shipment company by the first rule that finds one:

1. ``exact``: the same text;
2. ``alias``: the name after the ordered alias rules is a shipment company;
3. ``normalized``: equal normalised keys (case, accents, punctuation, ``&``/``and``, white space,
   parenthesised qualifiers and trailing legal forms ignored);
4. ``edit_distance_1``: normalised keys of five characters or more that are one insertion, deletion
   or substitution apart, but not in a digit: ``Store 12`` and ``Store 13`` are two customers.

Rule 4 is an equi-join on deletion variants (each key plus every key with one character
removed): two keys within edit distance 1 always share a variant, so no name is compared with
every other and no pair is missed; ``levenshtein`` confirms each candidate.  Among several
shipment spellings of one key the most frequent is the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplens.operators.materialize import checkpointed

# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "àáâãäåāăąçćčďèéêëēėęěìíîïīįľłñńňòóôõöøōőŕřśšşťùúûüūůűųýÿźżž"
PLAIN = "aaaaaaaaacccdeeeeeeeeiiiiiillnnnoooooooorrsssstuuuuuuuuyyzzz"
# Trailing legal forms ignored by the normalised key.
LEGAL_FORMS = ["inc", "incorporated", "llc", "ltd", "limited", "co", "corp", "corporation", "company", "plc"]

# Shorter keys one edit apart are usually different names.
SHORTEST_NEAR_KEY = 5

MATCH_PRIORITY = {"exact": 1, "alias": 2, "normalized": 3, "edit_distance_1": 4}


def normalized_name(name: Column) -> Column:
    s = F.translate(F.lower(name), ACCENTED, PLAIN)
    s = F.regexp_replace(s, r"\([^)]*\)", " ")
    s = F.regexp_replace(s, "&", " and ")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    forms = "|".join(LEGAL_FORMS)
    return F.regexp_replace(s, rf"(\s({forms}))+$", "")


def deletion_variants(key: Column) -> Column:
    """The key and every string made by deleting one of its characters."""
    n = F.length(key)
    removed = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, n)),
    )
    return F.array_distinct(F.concat(F.array(key), F.when(n > 0, removed).otherwise(F.array().cast("array<string>"))))


def shipment_targets(shipments: DataFrame) -> DataFrame:
    """Distinct shipment companies with their row counts and normalised keys."""
    return (
        shipments.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("key", normalized_name(F.col("company")))
    )


def match_names(names: DataFrame, targets: DataFrame, resolved_aliases: DataFrame) -> DataFrame:
    """Best shipment company for each ``(source, name)``; unmatched names get null and ``none``."""
    q = names.select("source", "name").where(F.col("name").isNotNull()).distinct()
    al = resolved_aliases.select(F.col("alias").alias("name"), F.col("final_name"))
    q = q.join(al, on="name", how="left").withColumn("final", F.coalesce(F.col("final_name"), F.col("name")))
    # Both sides are one row per distinct name; they are materialised once because each of the
    # four rules reads them, and so the name normalisation runs once per distinct name.
    q = checkpointed(q.withColumn("key", normalized_name(F.col("final"))))
    t = checkpointed(targets)
    by_key = t.groupBy("key").agg(F.max_by("company", F.struct("rows", "company")).alias("company"))

    exact = q.join(t.select(F.col("company").alias("name"), "company"), on="name").select(
        "source", "name", "company", F.lit("exact").alias("match_type"), F.lit(0).alias("distance"))
    alias = q.join(t.select(F.col("company").alias("final"), "company"), on="final").select(
        "source", "name", "company", F.lit("alias").alias("match_type"), F.lit(0).alias("distance"))
    norm = q.where(F.col("key") != "").join(by_key, on="key").select(
        "source", "name", "company", F.lit("normalized").alias("match_type"), F.lit(0).alias("distance"))

    qv = q.where(F.col("key") != "").select("source", "name", F.col("key").alias("qkey"), F.explode(deletion_variants(F.col("key"))).alias("v"))
    tv = by_key.where(F.col("key") != "").select(F.col("key").alias("tkey"), "company", F.explode(deletion_variants(F.col("key"))).alias("v"))
    near = qv.join(tv, on="v").select("source", "name", "qkey", "tkey", "company").distinct()
    near = near.withColumn("distance", F.levenshtein("qkey", "tkey")).where(F.col("distance") == 1)
    digits = lambda key: F.regexp_replace(key, r"[^\p{N}]+", " ")
    near = near.where((digits("qkey") == digits("tkey")) & (F.least(F.length("qkey"), F.length("tkey")) >= SHORTEST_NEAR_KEY)).select(
        "source", "name", "company", F.lit("edit_distance_1").alias("match_type"), "distance")

    cands = exact.unionByName(alias).unionByName(norm).unionByName(near)
    prio = F.create_map(*[x for k, v in MATCH_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    ranked = cands.join(t.select("company", "rows"), on="company").select(
        "*", prio[F.col("match_type")].alias("priority"))
    best = ranked.groupBy("source", "name").agg(
        F.min_by(F.struct("company", "match_type", "distance"), F.struct("priority", (-F.col("rows")).alias("r"), "company")).alias("b")
    )
    out = q.select("source", "name").join(best, on=["source", "name"], how="left")
    return out.select(
        "source", "name", F.col("b.company").alias("matched_company"),
        F.coalesce(F.col("b.match_type"), F.lit("none")).alias("match_type"),
        F.col("b.distance").cast("int").alias("distance"),
    )
