"""A markup-family classifier for gated documents whose DOCTYPE is missing or unhelpful.

Documents whose DOCTYPE names a family are the labeled examples.  Features
are the element names used in the document once every DOCTYPE declaration is
removed, so the model learns from the markup itself, not from the
declaration that produced the label.  Names are hashed into a fixed-width
vector weighted by inverse document frequency, and a multinomial logistic
regression is trained with Spark ML; the
split into training and test rows is a hash of (shard, row_idx), so it is
reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markloom.functions.text import FAMILIES
from markloom.session import ensure_checkpoint_dir

# Every DOCTYPE declaration, internal subset included.
DOCTYPE_DECL = r"(?is)<!DOCTYPE(?:[^\[>]++|\[.*?\])*+>?"
# Names of start and end tags, with their prefixes; attribute names too.
TAG_NAME = r"</?([\p{L}_][\p{L}\p{N}_:.\-]*+)"
ATTR_NAME = r"\s([\p{L}_][\p{L}\p{N}_:.\-]*+)="

FEATURES = 1 << 12
TRAIN_SHARE = 80  # percent of labeled rows used for training


def markup_tokens(content: Column) -> Column:
    """Element names and 'attr=' tokens of a document without its DOCTYPE."""
    body = F.regexp_replace(content, DOCTYPE_DECL, " ")
    tags = F.regexp_extract_all(body, F.lit(TAG_NAME), 1)
    attrs = F.transform(
        F.regexp_extract_all(body, F.lit(ATTR_NAME), 1), lambda a: F.concat(a, F.lit("="))
    )
    return F.concat(tags, attrs)


def split_bucket(shard: Column, row_idx: Column) -> Column:
    """0..99 from a hash of the row identity."""
    return F.pmod(F.xxhash64(shard, row_idx), F.lit(100))


def family_predictions(gated: DataFrame) -> DataFrame:
    """Train on 80% of labeled rows and predict every gated row.

    ``gated``: gated rows with shard, row_idx, family (null when unlabeled) and
    content; repeated deliveries of a row count once.  Returns shard, row_idx, labeled, predicted, and
    ``is_test`` for the labeled rows held out of training.
    """
    rows = gated.select(
        "shard",
        "row_idx",
        F.col("family").isNotNull().alias("labeled"),
        F.array_position(F.array(*[F.lit(f) for f in FAMILIES]), F.col("family"))
        .cast("double")
        .alias("_label"),
        markup_tokens(F.col("content")).alias("_tokens"),
        split_bucket(F.col("shard"), F.col("row_idx")).alias("_bucket"),
    ).withColumn("_label", F.col("_label") - F.lit(1.0))
    # Tokens are reused by the IDF pass, the training pass and scoring; keep
    # them (not the content) rather than re-running the regexes three times.
    ensure_checkpoint_dir(gated.sparkSession)
    rows = rows.dropDuplicates(["shard", "row_idx"]).checkpoint(eager=True)
    train = rows.filter(F.col("labeled") & (F.col("_bucket") < TRAIN_SHARE))
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=FEATURES),
            IDF(inputCol="_tf", outputCol="_features"),
            LogisticRegression(
                featuresCol="_features", labelCol="_label", predictionCol="_pred",
                maxIter=15, regParam=0.001, family="multinomial",
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(rows)
    names = F.array(*[F.lit(f) for f in FAMILIES])
    return scored.select(
        "shard",
        "row_idx",
        "labeled",
        F.get(names, F.col("_pred").cast("int")).alias("predicted"),
        (F.col("labeled") & (F.col("_bucket") >= TRAIN_SHARE)).alias("is_test"),
        F.when(F.col("labeled"), F.get(names, F.col("_label").cast("int"))).alias("label"),
    )
