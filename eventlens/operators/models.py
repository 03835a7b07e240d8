"""Learned models over the shop log: cart conversion, category recommendations, segments.

All three use Spark ML estimators on features built with DataFrame
expressions. Feature windows never hold a whole session or user in one task:
running counts are taken within (session, minute) slices plus per-slice totals
carried forward, and history features come from per-day aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.affinity import user_affinity
from eventlens.operators.ranking import global_rank
from eventlens.session import checkpointed

# Referrer groups used as a feature; partner links and anything else share one group each.
REFERRER_GROUPS = ["direct", "search", "email", "social", "ads"]
MINUTE_MICROS = 60_000_000
DAY_MICROS = 86_400_000_000


def _referrer_group(ref: Column) -> Column:
    grouped = F.when(ref.isin(*REFERRER_GROUPS), ref).when(ref.startswith("http"), F.lit("partner"))
    return F.coalesce(grouped, F.lit("other"))


def _clean_price(price: Column) -> Column:
    ok = price.isNotNull() & ~F.isnan(price) & (price > 0)
    return F.when(ok, F.log1p(price)).otherwise(F.lit(0.0))


def cart_examples(logs: DataFrame, slice_micros: int = MINUTE_MICROS) -> DataFrame:
    """One row per carted (session, product) with its label and leakage-free features.

    Features use only the session's rows strictly before the first cart of the
    product (plus that cart row itself), and the history of sessions that ended
    on a day before this one began: the user's purchases and the product's
    cart-to-purchase rate. Running
    counts inside a session are windowed per (session, time slice) and the
    earlier slices' totals are carried forward, so one very long session is
    spread over many tasks.
    """
    et = F.col("event_type")
    rows = logs.where(F.col("session_id").isNotNull()).select(
        "session_id", "product_id", "user_id", "price", "referrer", "user_metadata", "event_type",
        F.unix_micros("timestamp").alias("t"))
    rows = rows.withColumn("slice", F.floor(F.col("t") / F.lit(slice_micros))).withColumn(
        "day", F.floor(F.col("t") / DAY_MICROS))
    is_p = (et == "purchase").cast("long")
    is_v = (et == "view").cast("long")

    # session totals per time slice, carried forward to later slices
    slices = rows.groupBy("session_id", "slice").agg(F.sum(is_p).alias("sp"), F.count(F.lit(1)).alias("sn"))
    before = Window.partitionBy("session_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("session_id", "slice",
                           F.coalesce(F.sum("sp").over(before), F.lit(0)).alias("p_prev"),
                           F.coalesce(F.sum("sn").over(before), F.lit(0)).alias("n_prev"))
    in_slice = Window.partitionBy("session_id", "slice").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    # the same for the views of each product
    item_before = Window.partitionBy("session_id", "product_id").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    item_slices = (rows.where(F.col("product_id").isNotNull()).groupBy("session_id", "product_id", "slice")
                   .agg(F.sum(is_v).alias("sv"))
                   .select("session_id", "product_id", "slice", F.coalesce(F.sum("sv").over(item_before), F.lit(0)).alias("v_prev")))
    same_item = Window.partitionBy("session_id", "product_id", "slice").orderBy("t").rangeBetween(
        Window.unboundedPreceding, -1)
    feats = (rows.withColumn("p_in", F.coalesce(F.sum(is_p).over(in_slice), F.lit(0)))
             .withColumn("n_in", F.coalesce(F.count(F.lit(1)).over(in_slice), F.lit(0)))
             .withColumn("v_in", F.coalesce(F.sum(is_v).over(same_item), F.lit(0))))

    carted = feats.where(F.col("product_id").isNotNull() & et.isin("cart", "purchase"))
    first_cart = F.min(F.when(et == "cart", F.struct(
        "t", "slice", "day", "user_id", "price", "referrer", "user_metadata", "p_in", "n_in", "v_in")))
    ex = carted.groupBy("session_id", "product_id").agg(
        first_cart.alias("c"), F.max(et == "purchase").alias("label")).where(F.col("c").isNotNull())
    ex = ex.select("session_id", "product_id", "label", "c.*")
    spans = rows.groupBy("session_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    ex = (ex.join(slices, ["session_id", "slice"], "left").join(spans, "session_id")
          .join(item_slices, ["session_id", "product_id", "slice"], "left"))

    of_user = _earlier_sessions(rows, spans, "user_id").select(
        "user_id", "first_day", F.col("purchases").alias("user_hist"))
    of_item = _earlier_sessions(rows, spans, "product_id").select(
        "product_id", "first_day", ((F.col("purchases") + 1) / (F.col("carts") + 2)).alias("item_rate"))
    ex = ex.join(of_user, ["user_id", "first_day"], "left").join(of_item, ["product_id", "first_day"], "left")
    return ex.select(
        "session_id", "product_id", F.col("label").cast("double").alias("label"),
        _referrer_group(F.col("referrer")).alias("ref_group"),
        F.coalesce(F.get_json_object("user_metadata", "$.tier"), F.lit("none")).alias("tier"),
        _clean_price(F.col("price")).alias("log_price"),
        F.log1p(F.col("p_prev") + F.col("p_in")).alias("log_session_purchases"),
        F.log1p(F.col("n_prev") + F.col("n_in")).alias("log_session_events"),
        F.log1p(F.col("v_prev") + F.col("v_in")).alias("log_views_before"),
        F.log1p(F.coalesce(F.col("user_hist"), F.lit(0))).alias("log_user_purchases"),
        F.coalesce(F.col("item_rate"), F.lit(0.5)).alias("item_rate"),
    )


def _earlier_sessions(rows: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """``key, first_day, carts, purchases`` over sessions that ended before ``first_day``.

    There is a row for every day on which a session with the key began.
    """
    none = F.lit(0).cast("bigint")
    per_session = (rows.where(F.col(key).isNotNull()).groupBy("session_id", key)
                   .agg(F.count_if(F.col("event_type") == "cart").alias("carts"),
                        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
                   .join(spans, "session_id"))
    # a session asks on its first day and counts from the day after its last
    days = per_session.select(key, F.inline(F.array(
        F.struct(F.col("first_day"), none.alias("carts"), none.alias("purchases")),
        F.struct(F.col("last_day").alias("first_day"), "carts", "purchases"))))
    before = Window.partitionBy(key).orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.groupBy(key, "first_day").agg(F.sum("carts").alias("carts"), F.sum("purchases").alias("purchases"))
            .select(key, "first_day", *[F.coalesce(F.sum(c).over(before), none).alias(c) for c in ("carts", "purchases")]))


def is_held_out(session_id: Column) -> Column:
    """Held-out carts: sessions whose id ends in the hex digit 0 or 1."""
    return F.lower(F.substring(session_id, -1, 1)).isin("0", "1")


def cart_conversion_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    numeric = ["log_price", "log_session_purchases", "log_session_events", "log_views_before",
               "log_user_purchases", "item_rate"]
    return Pipeline(stages=[
        StringIndexer(inputCols=["ref_group", "tier"], outputCols=["ref_idx", "tier_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["ref_idx", "tier_idx"], outputCols=["ref_vec", "tier_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric, outputCol="num"),
        StandardScaler(inputCol="num", outputCol="num_scaled", withMean=True),
        VectorAssembler(inputCols=["ref_vec", "tier_vec", "num_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def train_cart_conversion(logs: DataFrame, model_path: str | None = None):
    """Fit on non-held-out carts; return (model, scored held-out rows, held-out AUC).

    The fitted pipeline is saved to ``model_path`` when given, so new carts can
    be scored later with ``PipelineModel.load``.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    examples = checkpointed(cart_examples(logs))
    train = examples.where(~is_held_out(F.col("session_id")))
    test = examples.where(is_held_out(F.col("session_id")))
    model = cart_conversion_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    out = scored.select("session_id", "product_id",
                        vector_to_array("probability")[1].alias("probability"))
    return model, out, auc


def _dense_users(affinity: DataFrame) -> DataFrame:
    users = affinity.select("user_id").distinct()
    return global_rank(users, [F.asc_nulls_first("user_id")], name="uid").withColumn(
        "uid", (F.col("uid") - 1).cast("int"))


def recommend_categories(logs: DataFrame, k: int = 5, rank: int = 10, seed: int = 7) -> DataFrame:
    """Top ``k`` categories per user that the user has not engaged with, by implicit ALS.

    Affinity scores act as implicit feedback. Users get dense integer ids by a
    distributed ranking (no driver-side index), categories by StringIndexer
    (their number is bounded by the catalogue). Each user's list is fetched
    ``k`` plus the largest number of categories any user engaged with, so after
    engaged categories are removed every user still has ``k`` candidates when
    that many unengaged categories exist.
    """
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.recommendation import ALS

    aff = user_affinity(logs).where(F.col("user_id").isNotNull())
    users = _dense_users(aff)
    indexer = StringIndexer(inputCol="category", outputCol="cid").fit(aff)
    rated = indexer.transform(aff.join(users, "user_id")).withColumn("cid", F.col("cid").cast("int"))
    als = ALS(userCol="uid", itemCol="cid", ratingCol="affinity_score", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=1.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(rated.select("uid", "cid", F.col("affinity_score").cast("float")))
    n_cats = len(indexer.labels)
    most_engaged = rated.groupBy("uid").count().agg(F.max("count")).first()[0] or 0
    recs = model.recommendForAllUsers(min(n_cats, k + most_engaged)).select(
        "uid", F.explode("recommendations").alias("r"))
    recs = recs.select("uid", F.col("r.cid").alias("cid"), F.col("r.rating").alias("score"))
    fresh = recs.join(rated.select("uid", "cid"), ["uid", "cid"], "left_anti")
    labels = rated.select("cid", "category").distinct()
    ranked = fresh.withColumn("rank", F.row_number().over(Window.partitionBy("uid").orderBy(F.desc("score"), "cid")))
    return (ranked.where(F.col("rank") <= k).join(labels, "cid").join(users, "uid")
            .select("user_id", F.col("rank").cast("int"), "category", F.col("score").cast("double")))


def user_segments(logs: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster users by the share of their affinity that goes to each category (k-means).

    Each user's vector has one entry per category (bounded by the catalogue),
    holding the share of the user's total affinity, so heavy and light users
    with the same tastes land together.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import array_to_vector

    aff = user_affinity(logs)
    indexer = StringIndexer(inputCol="category", outputCol="cid").fit(aff)
    n = len(indexer.labels)
    idx = indexer.transform(aff)
    total = F.sum("affinity_score").over(Window.partitionBy("user_id"))
    shares = idx.withColumn("share", F.col("affinity_score") / total)
    per_user = shares.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("cid").cast("int"), "share"))).alias("m"),
        F.sum("affinity_score").alias("total_affinity"),
        F.max_by("category", "affinity_score").alias("top_category"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    vectors = per_user.select("user_id", "total_affinity", "top_category",
                              array_to_vector(dense).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(vectors)
    return model.transform(vectors).select("user_id", F.col("segment").cast("int"), "top_category",
                                           F.col("total_affinity").cast("bigint"))


def score_carts(logs: DataFrame, model_path: str) -> DataFrame:
    """Score every carted (session, product) of ``logs`` with a saved conversion model."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    model = PipelineModel.load(model_path)
    return model.transform(cart_examples(logs)).select(
        "session_id", "product_id", vector_to_array("probability")[1].alias("probability"))
