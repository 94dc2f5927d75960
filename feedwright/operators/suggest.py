"""Suggesting generic colours for unmapped colour keys.

The keys each mapping already maps are labelled examples (key -> target),
pooled across mappings.  A key is described by its words and its character
trigrams (with ``^`` and ``$`` marking the ends), so "dark navy" shares the
word "navy" and "navyblue" shares trigrams with known keys.  The model is a
table of feature -> target weights: the share of the feature's labelled keys
with that target, times the feature's rarity (inverse key frequency); words
count more than trigrams.

An unmapped key is scored only against targets that share a feature with it
and belong to its own mapping; scores are normalised to [0, 1] across those
candidates.  A key sharing no feature falls back to the mapping's most common
target (ties to the first name) with score 0.  Everything is joins and aggregations on small tables;
each feature fans out to at most the number of generic colours, so no all-pairs
product is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


WORD_WEIGHT = 3.0


def key_features(key: Column) -> Column:
    """Distinct features of a colour key: ``w:<word>`` and ``g:<trigram>``."""
    words = F.filter(F.split(key, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    padded = F.concat(F.lit("^"), key, F.lit("$"))
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
        lambda i: F.concat(F.lit("g:"), F.substring(padded, i, 3)),
    )
    return F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), grams))


def train(labelled: DataFrame) -> DataFrame:
    """Feature -> target weights from ``product_colour, generic_colour`` examples."""
    ex = labelled.select(
        F.col("product_colour").alias("key"), F.col("generic_colour").alias("target")
    ).distinct()
    n_keys = ex.select("key").distinct().count()
    feats = ex.select("key", "target", F.explode(key_features(F.col("key"))).alias("feature"))
    per_target = feats.groupBy("feature", "target").agg(F.count(F.lit(1)).alias("n_ft"))
    per_feature = feats.groupBy("feature").agg(F.countDistinct("key").alias("n_f"))
    kind = F.when(F.col("feature").startswith("w:"), F.lit(WORD_WEIGHT)).otherwise(F.lit(1.0))
    return per_target.join(per_feature, "feature").select(
        "feature",
        "target",
        (F.col("n_ft") / F.col("n_f") * F.log(F.lit(1.0 + n_keys) / F.col("n_f")) * kind).alias("weight"),
    )


def suggest(keys: DataFrame, targets: DataFrame, model: DataFrame) -> DataFrame:
    """Best target per ``mapping_id, colour_key`` among that mapping's ``targets``.

    ``targets`` holds ``mapping_id, generic_colour``.  Returns ``mapping_id,
    unmapped_colour, suggested, score``.
    """
    feats = keys.select("mapping_id", "colour_key", F.explode(key_features(F.col("colour_key"))).alias("feature"))
    allowed = (
        targets.select("mapping_id", F.col("generic_colour").alias("target")).distinct()
    )
    scored = (
        feats.join(model, "feature")
        .join(allowed, ["mapping_id", "target"], "left_semi")
        .groupBy("mapping_id", "colour_key", "target")
        .agg(F.sum("weight").alias("s"))
    )
    w = Window.partitionBy("mapping_id", "colour_key")
    best = (
        scored.withColumn("_total", F.sum("s").over(w))
        .groupBy("mapping_id", "colour_key")
        .agg(F.max_by(F.struct("target", (F.col("s") / F.col("_total")).alias("score")), F.struct("s", F.col("target"))).alias("_b"))
        .select("mapping_id", "colour_key", F.col("_b.target").alias("suggested"), F.col("_b.score").alias("score"))
    )
    fallback = (
        targets.groupBy("mapping_id", "generic_colour")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("mapping_id")
        .agg(F.min_by("generic_colour", F.struct(-F.col("_n"), F.col("generic_colour"))).alias("_fallback"))
    )
    return (
        keys.select("mapping_id", "colour_key")
        .join(best, ["mapping_id", "colour_key"], "left")
        .join(fallback, "mapping_id", "left")
        .select(
            "mapping_id",
            F.col("colour_key").alias("unmapped_colour"),
            F.coalesce("suggested", "_fallback").alias("suggested"),
            F.when(F.col("suggested").isNull(), F.lit(0.0)).otherwise(F.col("score")).alias("score"),
        )
        .where(F.col("suggested").isNotNull())
    )


def holdout_accuracy(mapping: DataFrame, fraction: float = 0.2, seed: int = 7) -> float:
    """Hold out ``fraction`` of each mapping's keys, learn from the rest, score the held-out keys.

    Returns the pooled share of held-out keys whose suggestion equals their
    true target.  The split is a hash of (seed, mapping, key), so it is
    repeatable and independent of partitioning.
    """
    bucket = (F.abs(F.xxhash64(F.lit(seed), "mapping_id", "product_colour")) % 10000) / 10000.0
    marked = mapping.withColumn("_test", bucket < fraction)
    train_rows = marked.where(~F.col("_test"))
    test_rows = marked.where("_test").select(
        "mapping_id", F.col("product_colour").alias("colour_key"), F.col("generic_colour").alias("truth")
    )
    model = train(train_rows)
    pred = suggest(test_rows.select("mapping_id", "colour_key"), train_rows, model)
    joined = test_rows.join(
        pred.withColumnRenamed("unmapped_colour", "colour_key"), ["mapping_id", "colour_key"], "left"
    )
    row = joined.agg(
        F.count(F.when(F.col("suggested") == F.col("truth"), 1)).alias("hit"), F.count(F.lit(1)).alias("n")
    ).first()
    return row.hit / row.n if row.n else 0.0
