"""What each feature is worth to a model: how much worse it ranks when the feature's values are exchanged."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.operators import model as mdl
from skysieve.operators.evaluation import pr_areas
from skysieve.operators.ranking import hash_block, ordered_index
from skysieve.schemas import LABEL_COLUMN


def random_places(events: DataFrame, n: int, id_col: str, seed: int = mdl.DEFAULT_SEED) -> DataFrame:
    """Give each of the ``n`` events a place 0 .. n-1 in a random order, as ``_place``."""
    hashed = events.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.lit("place"), F.col(id_col)))
    block = hash_block(F.col("_h"), mdl.split_block_bits(n))
    return ordered_index(hashed, "_place", block, ["_h", id_col]).drop("_h")


def exchanged_areas(model: PipelineModel, placed: DataFrame, n: int, repeats: int = 5,
                    seed: int = mdl.DEFAULT_SEED) -> DataFrame:
    """Area under the PR curve with each feature's values exchanged, and without exchange.

    ``placed`` are the ``n`` rows of :func:`random_places`, written out. In each repeat a row takes the value of the row
    a random number of places further on, which is an exchange among all rows by one join.
    Output: ``_feature`` (empty for no exchange), ``_repeat`` and pr_auc.
    """
    features = mdl.model_features(model)
    draw = random.Random(seed)
    shifts = F.array(*[F.struct(F.lit(r).alias("_repeat"), F.lit(draw.randrange(1, max(n, 2))).alias("_shift"))
                       for r in range(repeats)])
    rows = placed.select(LABEL_COLUMN, *features, "_place", F.inline(shifts))
    partner = placed.select(F.col("_place").alias("_from"), F.struct(*features).alias("_other"))
    met = (rows.withColumn("_from", (F.col("_place") + F.col("_shift")) % F.lit(max(n, 1))).join(partner, "_from")
           .select(LABEL_COLUMN, "_repeat", F.inline(F.array(*[
               F.struct(F.lit(changed).alias("_feature"),
                        *[(F.col("_other")[f] if f == changed else F.col(f)).alias(f) for f in features])
               for changed in features]))))
    plain = placed.select(LABEL_COLUMN, F.lit(0).alias("_repeat"), F.lit("").alias("_feature"), *features)
    scored = mdl.score(model, met.unionByName(plain), "_probability", "_predicted")
    per_score = (scored.groupBy("_feature", "_repeat", F.col("_probability").alias("threshold"))
                 .agg(F.count_if(F.col(LABEL_COLUMN) == 1).alias("pos"), F.count_if(F.col(LABEL_COLUMN) == 0).alias("neg")))
    return pr_areas(per_score, ["_feature", "_repeat"], F.floor(-F.col("threshold") * F.lit(1 << 20)))
