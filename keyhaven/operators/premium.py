"""What amenities add to sale prices, among listings alike in size, type and area.

A log-linear price model with one effect for each feature name, property type and zip code, held near zero by a
ridge penalty.  Spark's distributed linear regression fits it; the driver holds one number per effect.

The slope on size bears no penalty, which that regression cannot be told of one column.  So prices and sizes are both
regressed on the effects alone; what is left of the two gives the slope, and with it the effects.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE = "feature:"
MAX_EFFECTS = 2 ** 31 - 1  # the regression's own limit; no effect is left out below it


def _sales(property: DataFrame) -> DataFrame:
    """Sold listings with the logarithms of price and size, and the names of their effects."""
    names = F.transform(F.col("features.feature_name"), lambda n: F.lower(F.trim(n)))
    named = F.transform(F.filter(names, lambda n: n != ""), lambda n: F.concat(F.lit(FEATURE), n))
    sold = (F.col("current_status") == "sold") & (F.col("sold_price") > 0) & (F.col("square_footage") > 0)
    return property.filter(sold).select(
        F.log(F.col("sold_price").cast("double")).alias("price"), F.log(F.col("square_footage").cast("double")).alias("size"),
        F.array_distinct(F.array_compact(F.concat(
            F.coalesce(named, F.array().cast("array<string>")),
            F.array(F.concat(F.lit("type:"), F.col("property_type_id").cast("string")), F.concat(F.lit("zip:"), F.col("zip_code")))))).alias("effects"))


def _ridge(rows: DataFrame, label: str, count: int, deviation: float) -> LinearRegressionModel:
    """Least squares plus the sum of squared effects; Spark divides the first by the rows and the second by the label's deviation."""
    return LinearRegression(featuresCol="marks", labelCol=label, predictionCol=f"{label}_fit", solver="l-bfgs", maxIter=1000, tol=1e-13,
                            regParam=deviation / count, elasticNetParam=0.0, standardization=False).fit(rows)


def sale_amenity_premium(property: DataFrame) -> DataFrame:
    """Sales with each feature and the premium in percent that it adds to the price, all else being equal.

    The session needs a checkpoint folder.
    """
    sales = _sales(property).checkpoint()
    spark = property.sparkSession
    count, price_deviation, size_deviation = sales.agg(F.count(F.lit(1)), F.stddev("price"), F.stddev("size")).first()
    if count == 0:
        return spark.createDataFrame([], "feature_name string, sales bigint, premium_pct double")
    words = CountVectorizer(inputCol="effects", outputCol="marks", vocabSize=MAX_EFFECTS, minDF=1, binary=True).fit(sales)
    rows = words.transform(sales)
    price = _ridge(rows, "price", count, price_deviation or 0.0)
    size = _ridge(rows, "size", count, size_deviation or 0.0)
    left = F.col("size") * (F.col("size") - F.col("size_fit"))
    shared = F.col("size") * (F.col("price") - F.col("price_fit"))
    both, own = size.transform(price.transform(rows)).agg(F.sum(shared), F.sum(left)).first()
    slope = both / own if size_deviation else 0.0
    effects = price.coefficients.toArray() - slope * size.coefficients.toArray()
    found = spark.createDataFrame(
        [(w[len(FEATURE):], float(e)) for w, e in zip(words.vocabulary, effects) if w.startswith(FEATURE)], "feature_name string, effect double")
    counts = (sales.select(F.explode("effects").alias("name")).filter(F.col("name").startswith(FEATURE))
              .groupBy(F.substring("name", len(FEATURE) + 1, 2 ** 31 - 1).alias("feature_name")).agg(F.count(F.lit(1)).alias("sales")))
    return counts.join(found, "feature_name").select("feature_name", "sales", (100 * F.expm1("effect")).alias("premium_pct"))
