"""Generic-colour suggestions: held-out accuracy and output shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.operators import mapping as mp
from feedwright.operators import suggest
from feedwright.plans import queries as q
from feedwright.sources.tables import load_table


def test_held_out_accuracy(spark, sf001):
    mapping = q.cleaned_mapping(spark, sf001)
    accs = [suggest.holdout_accuracy(mapping, 0.2, seed) for seed in (1, 2, 3)]
    assert min(accs) >= 0.6, accs


def test_one_suggestion_per_unmapped_key_from_own_targets(spark, sf001):
    out = q.suggest_generic_colour(spark, sf001)
    mapping = q.cleaned_mapping(spark, sf001)
    keys = mp.unmapped_keys(load_table(spark, sf001, "offers"), load_table(spark, sf001, "merchants"), mapping)
    assert out.count() == keys.count() == out.select("mapping_id", "unmapped_colour").distinct().count()
    foreign = out.join(
        mapping.select("mapping_id", F.col("generic_colour").alias("suggested")).distinct(),
        ["mapping_id", "suggested"],
        "left_anti",
    )
    assert foreign.count() == 0
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_words_carry_over(spark):
    labelled = spark.createDataFrame(
        [(1, "navy", "blue"), (1, "sky blue", "blue"), (1, "jet black", "black"), (1, "black", "black"), (1, "red", "red")],
        "mapping_id long, product_colour string, generic_colour string",
    )
    keys = spark.createDataFrame([(1, "dark navy"), (1, "black marl"), (1, "zzz")], "mapping_id long, colour_key string")
    got = {r.unmapped_colour: (r.suggested, r.score) for r in suggest.suggest(keys, labelled, suggest.train(labelled)).collect()}
    assert got["dark navy"][0] == "blue"
    assert got["black marl"][0] == "black"
    assert got["zzz"] == ("black", 0.0)  # no shared feature: the mapping's most common target


def test_scores_of_keys_with_several_targets(spark):
    # Mapping rows made up for the test.
    rows = [(m, "sky blue", t) for m, t in enumerate(["blue", "grey", "white"])]
    mapping = spark.createDataFrame(rows, "mapping_id long, product_colour string, generic_colour string")
    keys = spark.createDataFrame([(0, "sky"), (1, "deep blue"), (2, "pink")], "mapping_id long, colour_key string")
    found = suggest.suggest(keys, mapping, suggest.train(mapping)).collect()
    assert len(found) == 3
    assert all(0 <= r.score <= 1 for r in found)
