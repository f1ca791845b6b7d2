"""Learned reports: content-category classifier, subscriber clusters, gateway anomalies.

All models are Spark ML pipelines fitted and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import normalize_mime, total_bytes, utc_date, utc_hour
from edrlens.operators import (
    broadcast_if_bounded,
    join_gateway,
    join_mime_lookup,
    records_and_tonnage_by,
    tonnage_by,
    with_mime_type,
)
from edrlens.workspace import shared_dir

# ------------------------------------------------------------ category classifier

MIME_FEATURES = 1 << 14


def mime_tokens(mime: str | Column) -> Column:
    """Tokens describing a MIME type: its top-level type, the words of its subtype, the
    structured-syntax suffix after ``+`` and the last subtype word, each tagged by role."""
    m = F.col(mime) if isinstance(mime, str) else mime
    top = F.substring_index(m, "/", 1)
    sub = F.when(F.instr(m, "/") > 0, F.substring_index(m, "/", -1)).otherwise(F.lit(""))
    words = F.filter(F.split(sub, "[^a-z0-9]+"), lambda w: w != "")
    suffix = F.when(F.instr(sub, "+") > 0, F.substring_index(sub, "+", -1))
    return F.concat(
        F.array(F.concat(F.lit("top:"), top)),
        F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
        F.transform(words, lambda w: F.concat(F.lit("tw:"), top, F.lit(":"), w)),
        F.array(F.concat(F.lit("sfx:"), F.coalesce(suffix, F.lit("")))),
        F.array(F.concat(F.lit("last:"), F.coalesce(F.try_element_at(words, F.lit(-1)), F.lit("")))),
    )


def fit_mime_classifier(lookup: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression from MIME tokens to the lookup's category.

    Features are hashed token counts left unscaled: scaling would inflate rare tokens
    (one-off subtype words) above the top-level type that decides most categories.
    """
    train = lookup.where(F.col("mime").isNotNull() & F.col("category").isNotNull()).select(
        "mime", "category", mime_tokens("mime").alias("tokens")
    )
    indexer = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=MIME_FEATURES)
    lr = LogisticRegression(
        maxIter=50, regParam=0.001, family="multinomial", standardization=False
    )
    pipeline = Pipeline(stages=[indexer, tf, lr])
    return pipeline.fit(train)


def predict_categories(model: PipelineModel, types: DataFrame, type_col: str = "mime_type") -> DataFrame:
    """Add ``predicted_category`` (one of the training categories) for each row of ``types``."""
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(types.withColumn("tokens", mime_tokens(type_col)))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_name.transform(scored)


def mime_category_classifier(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predict a content category for every normalised content type the lookup lacks.

    The fit is deterministic, so the same inputs give the same predictions.
    """
    model = fit_mime_classifier(lookup)
    keys = broadcast_if_bounded(
        lookup.where(F.col("mime").isNotNull()).select(F.col("mime").alias("_mime")).distinct()
    )
    seen = with_mime_type(edr).select("mime_type").distinct()
    unknown = seen.join(keys, F.col("mime_type") == F.col("_mime"), "left_anti")
    return predict_categories(model, unknown).select("mime_type", "predicted_category")


# ------------------------------------------------------------- subscriber clusters

def subscriber_usage_clusters(
    edr: DataFrame, lookup: DataFrame, k: int = 6, seed: int = 42, slots: int = 16
) -> DataFrame:
    """Cluster subscribers by their mix of content categories and their traffic volume.

    Features per subscriber: the share of classified bytes in each lookup category,
    and log-scaled total bytes and record count, standardised. Categories are hashed into
    ``slots`` features, so a lookup may have any number of them. Returns
    ``radius_user_name``, ``cluster``, ``records``, ``tonnage`` and ``top_category``.
    """
    shared_dir(edr.sparkSession)
    rows = edr.where(F.col(S.SUBSCRIBER).isNotNull()).select(
        S.SUBSCRIBER, normalize_mime(S.CONTENT_TYPE).alias("mime_type"), total_bytes().alias(S.TOTAL)
    )
    # The only pass over the records; everything else starts from these sums.
    per_type = records_and_tonnage_by(rows, [S.SUBSCRIBER, "mime_type"]).checkpoint()
    volume = per_type.groupBy(S.SUBSCRIBER).agg(
        F.sum("records").alias("records"), F.sum(S.TONNAGE).alias(S.TONNAGE)
    )
    classified = join_mime_lookup(per_type, lookup.select("mime", "category").distinct())
    per_category = classified.groupBy(S.SUBSCRIBER, F.col("category").alias(S.CONTENT_TYPE)).agg(
        F.coalesce(F.sum(S.TONNAGE), F.lit(0)).alias("_bytes")
    )
    cat_cols = [f"_c{i}" for i in range(slots)]
    slot = F.pmod(F.hash(S.CONTENT_TYPE), F.lit(slots))
    mix = per_category.groupBy(S.SUBSCRIBER).agg(
        *(F.sum(F.when(slot == i, F.col("_bytes")).otherwise(0)).alias(c) for i, c in enumerate(cat_cols)),
        F.min_by(S.CONTENT_TYPE, F.struct(-F.col("_bytes"), S.CONTENT_TYPE)).alias("_top"),
    )
    features = volume.join(mix, S.SUBSCRIBER, "left").na.fill(0, cat_cols)
    cat_total = sum((F.col(c) for c in cat_cols), F.lit(0))
    shares = [F.coalesce(F.try_divide(F.col(c), cat_total), F.lit(0.0)).alias(f"share{c}") for c in cat_cols]
    top = F.when(cat_total > 0, F.col("_top"))
    features = features.select(
        S.SUBSCRIBER,
        "records",
        S.TONNAGE,
        *shares,
        F.log1p(F.coalesce(F.col(S.TONNAGE), F.lit(0)).cast("double")).alias("log_bytes"),
        F.log1p(F.col("records").cast("double")).alias("log_records"),
        top.alias("top_category"),
    )
    features = features.checkpoint()  # scaling, clustering and the result all read them
    inputs = [f"share{c}" for c in cat_cols] + ["log_bytes", "log_records"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        S.SUBSCRIBER, F.col("cluster").cast("int").alias("cluster"), "records", S.TONNAGE, "top_category"
    )


# -------------------------------------------------------------- gateway anomalies

def gateway_traffic_anomalies(
    edr: DataFrame, gateways: DataFrame, threshold: float = 3.5, min_minutes: int = 30
) -> DataFrame:
    """Flag gateway-minutes whose bytes depart from what the gateway usually carries at that hour.

    Minutes are event-time minutes (days kept apart). Between a gateway's first and last minute
    of a UTC day, minutes without records count as 0 bytes, so an outage shows. The usual level is
    the median of the minutes in the same UTC hour of all days, and the spread the median absolute
    deviation (MAD), both approximate quantiles; ``robust_z = 0.6745 * (bytes - median) / MAD``
    and a minute is an anomaly when ``|robust_z| > threshold``. Where the MAD is zero, the mean
    absolute deviation is used instead, so a flat gateway still flags outliers. Where a gateway is
    silent in most minutes of an hour, silence is usual: such minutes are left out there.
    Hours with fewer than ``min_minutes`` minutes to compare are taken together. Traffic of
    gateways without a name is left out.
    """
    rows = edr.select(
        F.date_trunc("minute", S.EVENT_TIME).alias("minute_start"),
        S.GGSN_IP,
        total_bytes().alias(S.TOTAL),
    )
    shared_dir(edr.sparkSession)
    active = tonnage_by(join_gateway(rows, gateways), [S.GGSN_NAME, "minute_start"]).checkpoint()
    active = active.withColumn("_active", F.lit(True))
    whole_days = active.groupBy(S.GGSN_NAME, utc_date("minute_start")).agg(
        F.sequence(F.min("minute_start"), F.max("minute_start"), F.expr("INTERVAL 1 MINUTE")).alias("_minutes")
    )
    silent = whole_days.select(S.GGSN_NAME, F.explode("_minutes").alias("minute_start")).select(
        S.GGSN_NAME, "minute_start", F.lit(0).cast("long").alias(S.TONNAGE), F.lit(False).alias("_active")
    )
    per_minute = (
        active.unionByName(silent)
        .groupBy(S.GGSN_NAME, "minute_start")
        .agg(F.max("_active").alias("_active"), F.max_by(S.TONNAGE, "_active").alias(S.TONNAGE))
        .where(F.col(S.TONNAGE).isNotNull())
        .withColumn("_hour", utc_hour("minute_start"))
    )
    hours = per_minute.groupBy(S.GGSN_NAME, "_hour").agg(
        F.count(F.lit(1)).alias("_minutes"), F.count_if("_active").alias("_active_minutes")
    )
    silence_counts = F.col("_active_minutes") * 2 > F.col("_minutes")
    known = F.when(silence_counts, F.col("_minutes")).otherwise(F.col("_active_minutes"))
    hours = hours.select(
        S.GGSN_NAME,
        "_hour",
        silence_counts.alias("_silence_counts"),
        F.when(known >= min_minutes, F.col("_hour")).otherwise(-1).alias("_level"),
    )
    keys = [S.GGSN_NAME, "_level"]
    compared = per_minute.join(hours, [S.GGSN_NAME, "_hour"]).where(F.col("_active") | F.col("_silence_counts"))
    centre = compared.groupBy(*keys).agg(
        F.percentile_approx(S.TONNAGE, 0.5, 10_000).alias("median_tonnage")
    )
    dev = compared.join(centre, keys).withColumn(
        "_abs_dev", F.abs(F.col(S.TONNAGE) - F.col("median_tonnage"))
    )
    spread = dev.groupBy(*keys).agg(
        F.percentile_approx("_abs_dev", 0.5, 10_000).alias("_mad"),
        F.avg("_abs_dev").alias("_meanad"),
    )
    scored = dev.join(spread, keys)
    scale = F.when(F.col("_mad") > 0, F.col("_mad") / F.lit(0.6745)).otherwise(
        F.col("_meanad") * F.lit(1.2533)
    )
    z = F.try_divide(F.col(S.TONNAGE) - F.col("median_tonnage"), scale)
    return scored.select(
        S.GGSN_NAME,
        "minute_start",
        S.TONNAGE,
        F.col("median_tonnage").cast("long").alias("median_tonnage"),
        z.alias("robust_z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )
