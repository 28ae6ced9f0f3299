"""Learn from manually assigned reporting groups to classify items and audit category assignments.

``items`` is news with a ``group_name`` column, as returned by ``with_category``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
)

from newsloom.functions.expressions import aliased_exprs
from newsloom.functions.text import distinct_words
from newsloom.models.features import extract_item_words
from newsloom.operators.joins import lookup, repartition_small_scan
from newsloom.schemas import Table
from newsloom.sources.scratch import materialize

# Words are hashed, so the model's size depends on the number of groups and not on the data.
WORD_BUCKETS = 2**16
SMOOTHING = 0.1

PREDICTION_ACCURACY = Table(
    "prediction_accuracy",
    {
        "held_out_items": "bigint",
        "accuracy": "double",
        "commonest_group_share": "double",
    },
)
GROUP_SUGGESTIONS = Table(
    "group_suggestions",
    {
        "categ_id": "bigint",
        "title_count": "bigint",
        "current_group": "string",
        "suggested_group": "string",
        "score": "double",
    },
)


def train_classifier(items: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on the words of items that have a group. Return None if there are none."""
    labeled = items.filter("group_name IS NOT NULL")
    if labeled.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol="group_name", outputCol="label").fit(labeled)
    stages = [
        label_indexer,
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    training_data = repartition_small_scan(labeled).select(
        "group_name", extract_item_words().alias("words")
    )
    return Pipeline(stages=stages).fit(training_data)


def predict_groups(model: PipelineModel | None, items: DataFrame) -> DataFrame:
    """Predict each item's group from its text alone, and include its ``actual_group``, if any."""
    tokenized = repartition_small_scan(items).select(
        "item_id",
        col("group_name").alias("actual_group"),
        extract_item_words().alias("words"),
    )
    if model is None:
        null_predictions = aliased_exprs(
            predicted_group="string(NULL)", confidence="double(NULL)"
        )
        return tokenized.select("item_id", "actual_group", *null_predictions)
    label_indexer, *scoring_stages = model.stages
    group = get(lit(list(label_indexer.labels)), col("prediction").cast("int"))
    confidence = array_max(vector_to_array(col("probability")))
    scored = PipelineModel(scoring_stages).transform(tokenized)
    return scored.select(
        "item_id",
        "actual_group",
        group.alias("predicted_group"),
        confidence.alias("confidence"),
    )


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy on labeled items and the majority-class baseline."""
    return (
        predictions.filter("actual_group IS NOT NULL")
        .groupBy("actual_group")
        .agg(
            *aliased_exprs(
                items="count(*)", hits="count_if(predicted_group = actual_group)"
            )
        )
        .agg(
            *aliased_exprs(
                held_out_items="nvl(sum(items), 0)",
                accuracy="sum(hits) / sum(items)",
                commonest_group_share="max(items) / sum(items)",
            )
        )
    )


def _build_category_vectors(word_counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Build an L2-normalized TF-IDF vector of each category's title words, one row per ``word``."""
    tfidf = materialize(
        word_counts.withColumn(
            "categories", categories.groupBy().count().scalar()
        ).selectExpr(
            "categ_id",
            "current_group",
            "word",
            "sqrt(titles) * ln((categories + 1) / count(*) OVER (PARTITION BY word)) AS weight",
        )
    )
    norms = tfidf.groupBy("categ_id").agg(
        *aliased_exprs(length="sqrt(sum(weight * weight))")
    )
    return lookup(tfidf, norms, "categ_id").withColumn(
        "weight", expr("weight / length")
    )


def suggest_groups(items: DataFrame) -> DataFrame:
    """For each category with titles, suggest the group whose other categories are most similar.

    ``score`` is the cosine similarity between the category's title vector and the sum of the group's
    vectors. A category is left out of its own group's sum, so its current assignment adds no bias.
    """
    titled_items = repartition_small_scan(
        items.filter("categ_id IS NOT NULL AND item_title IS NOT NULL")
    )
    # Append an empty sentinel token to every title to count titles in the same aggregation.
    word = explode(array_append(distinct_words("item_title"), ""))
    word_counts = materialize(
        titled_items.select(
            "categ_id", col("group_name").alias("current_group"), word.alias("word")
        )
        .groupBy("categ_id", "current_group", "word")
        .agg(*aliased_exprs(titles="count(*)"))
    )
    categories = word_counts.filter("word = ''")
    category_vectors = _build_category_vectors(
        word_counts.filter("word <> ''"), categories
    )
    group_vectors = materialize(
        category_vectors.filter("current_group IS NOT NULL")
        .groupBy(col("current_group").alias("candidate"), "word")
        .agg(*aliased_exprs(total="sum(weight)"))
    )
    inverted_index = group_vectors.groupBy("word").agg(
        *aliased_exprs(groups="collect_list((candidate, total))")
    )
    dot_products = (
        lookup(category_vectors, inverted_index, "word", "inner")
        .selectExpr("categ_id", "current_group", "weight", "inline(groups)")
        .groupBy(
            "categ_id",
            "candidate",
            *aliased_exprs(own="int(candidate <=> current_group)"),
        )
        .agg(*aliased_exprs(product="sum(weight * total)"))
    )
    squared_norms = group_vectors.groupBy("candidate").agg(
        *aliased_exprs(square="sum(total * total)")
    )
    similarity = "round((product - own) / sqrt(square - own * (2 * product - 1)), 9)"
    best_matches = (
        lookup(dot_products, squared_norms, "candidate")
        .filter("product - own > 1e-9")
        .groupBy("categ_id")
        .agg(
            *aliased_exprs(
                best=f"min(struct(-least({similarity}, 1) AS misfit, candidate))"
            )
        )
    )
    return _fall_back_to_largest_group(
        categories.join(best_matches, "categ_id", "left"), categories
    )


def _fall_back_to_largest_group(
    suggestions: DataFrame, categories: DataFrame
) -> DataFrame:
    """If no words overlap, suggest the group with the most other categories, with a score of 0."""
    largest_groups = (
        categories.filter("current_group IS NOT NULL")
        .groupBy(col("current_group").alias("name"))
        .count()
        .orderBy(desc("count"), "name")
        .limit(2)
        .selectExpr("collect_list((name, count))")
    )
    candidates = "transform(largest, g -> (int(g.name <=> current_group) - g.count AS lack, g.name))"
    fallback = f"array_min(filter({candidates}, g -> g.lack < 0)).name"
    return suggestions.withColumn("largest", largest_groups.scalar()).selectExpr(
        "categ_id",
        "titles AS title_count",
        "current_group",
        f"nvl(best.candidate, {fallback}) AS suggested_group",
        "nvl2(suggested_group, nvl(-best.misfit, 0), NULL) AS score",
    )
