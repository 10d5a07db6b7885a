"""Topics of texts, learned from their words.

Each text becomes a vector of the words it holds, weighted by how few texts hold them and scaled
to length one, so that texts are compared by angle. k-means groups all of them. A word counts
once per text, so texts of the same words have equal vectors, however long they are. Words are
hashed to a fixed number of places, so the model stays small however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliograph.llm.graph import Scratch

TOPICS = 10
PLACES = 1 << 14
PASSES = 6
SEED = 11
NO_TOPIC = "unknown"


def with_topics(docs: DataFrame, name: str, scratch: Scratch, returned: Sequence[str], topics: int = TOPICS) -> DataFrame:
    """The ``returned`` columns of all rows and column ``name``, the topic of each row's ``text``.

    Topics are "topic 0", "topic 1" and so on; texts without words have the topic "unknown".
    Texts of different languages share few words, so topics are mostly of one language.
    """
    kept = [F.col(f"`{c}`") for c in returned]
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s\p{Punct}]+"), "")
    hashed = HashingTF(inputCol="_words", outputCol="_held", numFeatures=PLACES, binary=True).transform(docs.withColumn("_words", words))
    # Stored, as the words are by far the most work and are needed to learn and to assign.
    rows = scratch.keep(hashed.select(*kept, "_held", (F.size("_words") > 0).alias("_known")), "word_sets")
    held = rows.where("_known").select("_held")
    if held.isEmpty():
        return rows.select(*kept, F.lit(NO_TOPIC).alias(name))
    weighting = PipelineModel([IDF(inputCol="_held", outputCol="_weighted").fit(held), Normalizer(inputCol="_weighted", outputCol="_features")])
    # On disk, as k-means reads the vectors once per pass and would hold them in memory itself.
    features = weighting.transform(held).select("_features").persist(StorageLevel.DISK_ONLY)
    try:
        # Solver "row" takes sparse vectors as they are, and fewer different texts than topics.
        model = KMeans(featuresCol="_features", predictionCol="_group", k=topics, maxIter=PASSES, seed=SEED, solver="row").fit(features)
    finally:
        features.unpersist()
    found = model.transform(weighting.transform(rows))
    return found.select(*kept, F.when(F.col("_known"), F.concat(F.lit("topic "), F.col("_group"))).otherwise(NO_TOPIC).alias(name))
