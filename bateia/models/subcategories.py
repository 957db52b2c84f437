"""Predict product subcategories from the words in product names.

The model is naive Bayes, stored as word counts per subcategory. The counts are joined rather than
collected to the driver, so the vocabulary can be any size. Predictions are leave-one-out: each labelled
product's own contribution is subtracted from the counts to prevent label leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bateia.functions.kpis import flag
from bateia.layers.model import Source, resolve_job_io
from bateia.operators.joins import splittable_join
from bateia.operators.shape import aggregate, alias_columns, project
from bateia.storage.scratch import materialize
from bateia.storage.warehouse import Warehouse

# Additive smoothing, kept small so that one discriminative word outweighs several uninformative ones.
SMOOTHING = 0.1

# Sentinel category: a product without a category is compared with all products.
_ALL_CATEGORIES = ""

# Sentinel token added to every name, so its counts act as the class prior.
_ALL_NAMES = ""


def impute_product_subcategory(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict every product's subcategory and save the predictions for unlabelled products for review."""
    model, warehouse = resolve_job_io(spark, source, warehouse)
    missing_label = F.lit(model.rules.missing_label)
    products = project(
        model.products,
        "product_id",
        "product_name",
        category=F.nullif("category", missing_label),
        known_subcategory=F.nullif("subcategory", missing_label),
    )
    predictions = materialize(predict_subcategories(materialize(products)))
    unlabelled_df = predictions.filter(F.col("known_subcategory").isNull()).drop(
        "known_subcategory"
    )
    warehouse.gold.write_table(unlabelled_df, "subcategory_proposals")
    return predictions.select(
        "product_id", "known_subcategory", "predicted_subcategory"
    )


def predict_subcategories(products: DataFrame) -> DataFrame:
    """Add `predicted_subcategory`, based on each product's name and the other products in its category."""
    name_words = F.regexp_extract_all("product_name", F.lit(r"\p{L}{3,}"), 0)
    words = project(
        products,
        "product_id",
        "known_subcategory",
        category=F.coalesce("category", F.lit(_ALL_CATEGORIES)),
        word=F.explode(F.array_union(name_words, F.array(F.lit(_ALL_NAMES)))),
    )
    category_scopes = F.explode(
        F.array_distinct(F.array("category", F.lit(_ALL_CATEGORIES)))
    )
    word_counts = aggregate(
        words.dropna(subset="known_subcategory").withColumn(
            "category", category_scopes
        ),
        ["category", "word", *alias_columns(candidate="known_subcategory")],
        products=F.count("*"),
    )
    other_product_count = _leave_one_out_count(F.col("products"), F.col("candidate"))
    # Sum scores as integers so that ties do not depend on floating-point summation order.
    scores = aggregate(
        splittable_join(words, word_counts, ["category", "word"], "inner").filter(
            other_product_count > 0
        ),
        ["product_id", "candidate"],
        evidence=F.sum((F.log1p(other_product_count / SMOOTHING) * 1e6).cast("bigint")),
    )
    best_df = aggregate(
        scores,
        ["product_id"],
        best=F.max(F.struct("evidence", "candidate"))["candidate"],
    )
    prediction = F.coalesce("best", _most_common_subcategory(products))
    return (
        products.join(best_df, "product_id", "left")
        .withColumn("predicted_subcategory", prediction)
        .drop("best")
    )


def _leave_one_out_count(count: Column, candidate: Column) -> Column:
    return count - flag(candidate == F.col("known_subcategory"))


def _most_common_subcategory(products: DataFrame) -> Column:
    """Return the most common subcategory overall, leaving out the product's own label.

    This is the fallback for categories with no other labelled products. Only the top two need to be compared.
    """
    counts = aggregate(
        products, alias_columns(candidate="known_subcategory"), products=F.count("*")
    ).dropna()
    top_candidates = [
        F.struct(
            *alias_columns(
                products=_leave_one_out_count(F.lit(count), F.lit(candidate)),
                candidate=F.lit(candidate),
            )
        )
        for candidate, count in counts.orderBy(
            F.desc("products"), F.desc("candidate")
        ).take(2)
    ]
    return (
        F.array_max(F.array(*top_candidates))["candidate"]
        if top_candidates
        else F.lit(None)
    )
