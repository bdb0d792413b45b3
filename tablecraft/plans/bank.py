"""Bank marketing customers: profile reports and a subscription model.

Input ``bank_customers``: one row per customer with ``age, job, marital, education,
duration`` (the last call in seconds) and the campaign columns; ``y`` ('yes'/'no') says
whether the customer subscribed.  The delimited customer file is semicolon-separated with a
header; :func:`read_customer_file` reads it with inferred types.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir
from tablecraft.sources.tables import read_table
from tablecraft.sources.text import scan_csv_inferred

PROFILE_COLUMNS = ["age", "job", "marital", "education", "duration"]

log = logging.getLogger(__name__)


def read_customer_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a customer CSV with a header row, inferring column types from the values."""
    return scan_csv_inferred(spark, path, sep)


@dataclass
class ProfileLoad:
    """The five profile columns of a customer file, with its row count and schema."""

    profile: DataFrame
    row_count: int
    schema: str


def load_profile(customers: DataFrame) -> ProfileLoad:
    """Keep the profile columns and report the row count and schema of the input.

    The projection is checkpointed once (to the shared checkpoint folder), so every later
    report reuses one read of the file and survives the loss of an executor.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    profile = customers.select(*PROFILE_COLUMNS).checkpoint(eager=True)
    loaded = ProfileLoad(profile, profile.count(), customers.schema.simpleString())
    log.info("customer file: %d rows, schema %s", loaded.row_count, loaded.schema)
    return loaded


BANK_PROFILE_LOAD_SQL = "SELECT age, job, marital, education, duration FROM bank_customers"

CUSTOMERS_UNDER_AGE_SQL = "SELECT age, job, marital, education, duration FROM bank_customers WHERE age < 30"


def customers_under_age(customers: DataFrame, age: int = 30) -> DataFrame:
    """Profile rows of customers younger than ``age`` (NULL age excluded)."""
    return customers.filter(F.col("age") < age).select(*PROFILE_COLUMNS)


def run_customers_under_age(spark: SparkSession, root: str) -> DataFrame:
    return customers_under_age(read_table(spark, root, "bank_customers"))


AGE_HISTOGRAM_SQL = "SELECT age, count(*) AS total_ages FROM bank_customers WHERE age < 30 GROUP BY age ORDER BY age"


def age_histogram(customers: DataFrame, age: int = 30) -> DataFrame:
    """Customers per age below ``age``, ascending."""
    return (customers.filter(F.col("age") < age).groupBy("age").agg(F.count("age").alias("total_ages"))
            .orderBy("age"))


def run_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    return age_histogram(read_table(spark, root, "bank_customers"))


CATEGORY_LEVELS_SQL = "SELECT DISTINCT marital FROM bank_customers"


def category_levels(customers: DataFrame, col: str = "marital") -> DataFrame:
    """Distinct values of a categorical column (NULL is one value)."""
    return customers.select(col).distinct()


def run_category_levels(spark: SparkSession, root: str) -> DataFrame:
    return category_levels(read_table(spark, root, "bank_customers"))


CATEGORY_COUNTS_SQL = "SELECT marital, count(*) AS total_people FROM bank_customers GROUP BY marital"


def category_counts(customers: DataFrame, col: str = "marital") -> DataFrame:
    """Customers per value of a categorical column."""
    return customers.groupBy(col).agg(F.count(F.lit(1)).alias("total_people"))


def run_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return category_counts(read_table(spark, root, "bank_customers"))


AVG_DURATION_BY_AGE_SQL = "SELECT age, avg(duration) AS avg_duration FROM bank_customers GROUP BY age ORDER BY age"


def avg_duration_by_age(customers: DataFrame) -> DataFrame:
    """Mean last-call duration per age, ascending (NULL age first)."""
    return customers.groupBy("age").agg(F.avg("duration").alias("avg_duration")).orderBy("age")


def run_avg_duration_by_age(spark: SparkSession, root: str) -> DataFrame:
    return avg_duration_by_age(read_table(spark, root, "bank_customers"))


BANK_PROFILE_JOB_SQL = f"""
SELECT 'row_count' AS report, count(*) AS rows FROM bank_customers
UNION ALL SELECT 'customers_under_age', count(*) FROM ({CUSTOMERS_UNDER_AGE_SQL})
UNION ALL SELECT 'age_histogram', count(*) FROM ({AGE_HISTOGRAM_SQL})
UNION ALL SELECT 'category_levels', count(*) FROM ({CATEGORY_LEVELS_SQL})
UNION ALL SELECT 'category_counts', count(*) FROM ({CATEGORY_COUNTS_SQL})
UNION ALL SELECT 'avg_duration_by_age', count(*) FROM ({AVG_DURATION_BY_AGE_SQL})
"""


def bank_profile_job(customers: DataFrame) -> DataFrame:
    """Read the customers once and report the size of each profile report."""
    loaded = load_profile(customers)
    p = loaded.profile
    reports = {
        "customers_under_age": customers_under_age(p),
        "age_histogram": age_histogram(p),
        "category_levels": category_levels(p),
        "category_counts": category_counts(p),
        "avg_duration_by_age": avg_duration_by_age(p),
    }
    spark = customers.sparkSession
    out = spark.createDataFrame([("row_count", loaded.row_count)], "report string, rows bigint")
    for name, df in reports.items():
        out = out.unionByName(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return out


# ---------------------------------------------------------------- subscription model

CATEGORICAL = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]
NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def subscription_pipeline():
    """Logistic regression over one-hot categories and scaled numeric columns."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    indexers = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                             handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_num" for c in NUMERIC], strategy="median")
    numeric = VectorAssembler(inputCols=[f"{c}_num" for c in NUMERIC], outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled")
    features = VectorAssembler(inputCols=["numeric_scaled", *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    label = StringIndexer(inputCol="y", outputCol="label", stringOrderType="alphabetAsc")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexers, encoder, imputer, numeric, scaler, features, label, model])


def _with_doubles(customers: DataFrame) -> DataFrame:
    return customers.select(*[F.col(c).cast("double").alias(c) if c in NUMERIC else F.col(c) for c in customers.columns])


def train_subscription_model(customers: DataFrame):
    """Fit the pipeline on customers whose ``y`` is known."""
    return subscription_pipeline().fit(_with_doubles(customers.filter(F.col("y").isin("yes", "no"))))


def score_customers(model, customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every customer with the probability of subscribing and the predicted answer; ``y`` may be unknown and stays as it is."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    columns = [c for c in customers.columns if c not in keep]
    *inputs, _label, classifier = model.stages
    scored = PipelineModel([*inputs, classifier]).transform(_with_doubles(customers))
    p_yes = vector_to_array("probability")[1]
    return scored.select(
        *[F.col(c).cast("int") if c in NUMERIC else F.col(c) for c in columns],
        *keep,
        p_yes.alias("p_subscribe"),
        F.when(F.col("prediction") == 1.0, "yes").otherwise("no").alias("predicted"),
    )


def bank_subscription_model(customers: DataFrame, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Train on a seeded split (``1 - holdout`` of the rows) and score every customer.

    The split is checkpointed once so training and scoring see the same assignment;
    ``in_training`` marks the rows the model learned from, and accuracy on the others is
    the held-out accuracy.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    tagged = customers.withColumn("in_training", F.rand(seed) >= holdout).checkpoint(eager=True)
    model = train_subscription_model(tagged.filter("in_training").drop("in_training"))
    return score_customers(model, tagged, keep=("in_training",))


def run_bank_subscription_model(spark: SparkSession, root: str) -> DataFrame:
    return bank_subscription_model(read_table(spark, root, "bank_customers"))


CATEGORICAL_COLUMNS = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]

BANK_SUBSCRIPTION_RATES_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS attribute, {name} AS value, count(*) AS customers, count(*) FILTER (WHERE y = 'yes') AS subscribed,
       count(*) FILTER (WHERE y = 'yes') / count(*) AS subscription_rate
FROM bank_customers GROUP BY {name}
""" for name in CATEGORICAL_COLUMNS)


def bank_subscription_rates(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Share of customers who subscribed, for each value of every categorical column, NULL included.

    The columns are turned into rows while the table is read once, and counted before the shuffle.
    """
    subscribed = F.coalesce(F.col("y") == "yes", F.lit(False)).alias("_yes")
    columns = columns or CATEGORICAL_COLUMNS
    values = customers.select(subscribed, *columns).unpivot("_yes", columns, "attribute", "value")
    counts = values.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("_yes").alias("subscribed"))
    return counts.withColumn("subscription_rate", F.col("subscribed") / F.col("customers"))


def run_bank_subscription_rates(spark: SparkSession, root: str) -> DataFrame:
    return bank_subscription_rates(read_table(spark, root, "bank_customers"))


# ---------------------------------------------------------------- customer segments

SEGMENT_COLUMNS = ["age", "balance", "duration", "campaign", "previous"]


def segment_customers(customers: DataFrame, segments: int = 5, columns: list[str] | None = None, starts: int = 8) -> DataFrame:
    """Every customer with a ``segment`` from 1 to ``segments``, so that customers of a segment are alike in ``columns``.

    K-means on columns scaled to mean 0 and deviation 1 (0 where all values are equal).  Equal customers are one
    weighted point.  Clustering can end in a poor grouping, so it runs from several starts, and the one with the
    least squared distances is used.  Customers with NULL in a column have no segment, and are not learned from.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    ensure_checkpoint_dir(customers.sparkSession)
    columns = columns or SEGMENT_COLUMNS
    points = customers.select(*columns).dropna().groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("_weight")).checkpoint(eager=True)
    weight, total = F.col("_weight"), F.sum("_weight")
    means = points.agg(*[(F.sum(F.col(c) * weight) / total).alias(c) for c in columns]).first()
    if means[0] is None:
        return customers.withColumn("segment", F.lit(None).cast("int"))
    deviations = points.agg(*[F.sqrt(F.sum((F.col(c) - means[c]) ** 2 * weight) / total).alias(c) for c in columns]).first()
    scaled = {c: (F.col(c) - means[c]) / deviations[c] if deviations[c] else F.col(c) * 0.0 for c in columns}

    vectors = VectorAssembler(inputCols=columns, outputCol="_point").transform(
        points.select("_weight", *[scaled[c].alias(c) for c in columns])).select("_point", "_weight").checkpoint(eager=True)
    if vectors.count() <= segments:
        centres = [r[0] for r in vectors.collect()]
    else:
        # random starts are as many different points as there are segments, which k-means|| doesn't promise
        fits = [KMeans(k=segments, featuresCol="_point", weightCol="_weight", maxIter=100, tol=1e-5, seed=seed, initMode="random").fit(vectors)
                for seed in range(starts)]
        best = min(fits, key=lambda fit: (-sum(size > 0 for size in fit.summary.clusterSizes), fit.summary.trainingCost))
        centres = best.clusterCenters()

    distances = F.array(*[sum((scaled[c] - float(x)) ** 2 for c, x in zip(columns, centre)) for centre in centres])
    return customers.withColumn("segment", F.array_position(distances, F.array_min(distances)).cast("int"))


def segment_report(segmented: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per segment, its customers, the mean of each profile column and the share of subscribers."""
    means = [F.avg(c).alias(f"avg_{c}") for c in columns or SEGMENT_COLUMNS]
    subscribed = F.avg(F.coalesce(F.col("y") == "yes", F.lit(False)).cast("int")).alias("subscription_rate")
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *means, subscribed).orderBy("segment")


def run_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Group customers into five segments and log a description of each."""
    segmented = segment_customers(read_table(spark, root, "bank_customers"))
    for row in segment_report(segmented).collect():
        log.info("customer segment: %s", row.asDict())
    return segmented.select(*SEGMENT_COLUMNS, "segment")
