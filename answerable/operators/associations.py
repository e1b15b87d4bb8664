"""Which tags imply another one: frequent tag sets and the rules that they give."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerable.workspace import stored

MIN_QUESTIONS = 5
MIN_SUPPORT_PERCENT = 1
MIN_CONFIDENCE_PERCENT = 50

RULES = "antecedent ARRAY<STRING>, consequent STRING, questions BIGINT, support DOUBLE, confidence DOUBLE, lift DOUBLE"


def tag_rules(tagged: DataFrame, min_questions: int = MIN_QUESTIONS, min_support_percent: int = MIN_SUPPORT_PERCENT,
              min_confidence_percent: int = MIN_CONFIDENCE_PERCENT) -> DataFrame:
    """antecedent, consequent, questions, support, confidence and lift for rows with a ``tags`` array.

    The tag sets that at least ``min_questions`` rows and ``min_support_percent`` of all tagged rows
    hold are mined with MLlib's frequent-pattern trees, which spread over tasks by tag.  All limits are
    compared as whole numbers.  Repeated and null tags do not count.
    """
    baskets = tagged.select(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())).alias("items"))
    baskets = stored(baskets.where(F.size("items") > 0), "tag-baskets")
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], RULES)
    least = max(min_questions, -(-n * min_support_percent // 100))
    # Half a row below the limit, so that rounding cannot lose a set; `least` decides.
    frequent = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n)).fit(baskets).freqItemsets
    sets = stored(frequent.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), "freq"), "tag-sets")

    split = sets.where(F.size("items") > 1).select(
        "items", F.col("freq").alias("questions"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_except("items", F.array("consequent")))
    held = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("held"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    rules = split.join(held, "antecedent").join(alone, "consequent")
    confidence = F.col("questions") / F.col("held")
    return rules.where(F.col("questions") * 100 >= F.col("held") * min_confidence_percent).select(
        "antecedent", "consequent", "questions", (F.col("questions") / n).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("alone") / n)).alias("lift"),
    )
