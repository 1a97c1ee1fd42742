"""Find the known name meant by a misspelt one without comparing all pairs.

Two names at most ``edits`` insertions, removals or replacements apart become
equal once at most so many characters are removed from each.  So every name is
indexed by all texts that such removals leave, names that share one are
candidates, and only those are compared.  Of long names only the first
``INDEXED`` characters are indexed: removals make the starts of two close names
equal as well, which bounds the index entries of a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outbreak_analytics.functions.text import normalized_name

INDEXED = 40


def removals(name: Column, edits: int) -> Column:
    """Hashes of what is left of the start of ``name`` without up to ``edits`` of its characters."""
    start = F.substring(name, 1, INDEXED)
    found = F.array(start)
    for _ in range(edits):
        shorter = F.transform(found, lambda text: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
        ))
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return F.transform(found, lambda text: F.xxhash64(text))


def closest_names(
    typed: DataFrame, known: DataFrame, by: str, typed_name: str, known_name: str, name: str, edits: int = 2
) -> DataFrame:
    """Adds to ``typed`` the known name with the fewest ``edits`` to its typed one, and their number.

    Only names with the same ``by`` are compared, both without outer white
    space, composed and in lower case.  Ties go to the first name in code-point
    order.  Both added columns, ``name`` and ``edits``, are NULL if no known name is near enough.
    """
    spellings = typed.where(F.col(typed_name).isNotNull()).select(F.col(by).alias("group"), F.col(typed_name).alias("typed")).distinct()
    spellings = spellings.withColumn("text", normalized_name("typed"))
    names = known.where(F.col(known_name).isNotNull()).select(F.col(by).alias("group"), F.col(known_name).alias("known")).distinct()
    # Names that are the same once normalised are represented by the first of them.
    names = names.withColumn("text", normalized_name("known")).groupBy("group", "text").agg(F.min("known").alias("known"))

    left = spellings.select("group", F.col("text").alias("typed_text")).distinct()
    left = left.select("group", "typed_text", F.explode(removals(F.col("typed_text"), edits)).alias("rest"))
    right = names.select("group", "known", "text", F.explode(removals(F.col("text"), edits)).alias("rest"))
    # Merge joins: small names have very many entries, which are not to be sent to every task.
    alike = F.abs(F.length("typed_text") - F.length("text")) <= edits
    pairs = left.join(right.hint("merge"), ["group", "rest"]).where(alike).groupBy("group", "typed_text", "text").agg(F.min("known").alias("known"))
    distance = F.levenshtein("typed_text", "text", edits)
    near = pairs.select("group", "typed_text", "known", distance.alias("distance")).where("distance >= 0")
    best = near.groupBy("group", "typed_text").agg(F.min(F.struct("distance", "known")).alias("best"))
    meant = spellings.withColumnRenamed("text", "typed_text").join(best.hint("merge"), ["group", "typed_text"]).select(
        F.col("group").alias(by), F.col("typed").alias(typed_name),
        F.col("best.known").alias(name), F.col("best.distance").alias("edits"),
    )
    return typed.join(meant, [by, typed_name], "left").select(*typed.columns, name, "edits")
