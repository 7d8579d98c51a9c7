"""A scorecard: logistic regression on weight of evidence, read as points for each category."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import as_text
from riskloom.operators.encoding import WoEEncoderModel, smoothed_woe_table
from riskloom.operators.stages import PersistentModel, PersistentStage
from riskloom.operators.training import add_class_weights

INTERCEPT = "intercept"


class WoEScorecard(Estimator, PersistentStage):
    """Fits the scorecard of category ``features`` for a 0/1 ``labelCol``.

    Both classes weigh the same.  ``C`` is the inverse strength of the L2 penalty on the coefficients.
    """

    features = Param(Params._dummy(), "features", "category columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 target", TypeConverters.toString)
    C = Param(Params._dummy(), "C", "inverse penalty", TypeConverters.toFloat)

    def __init__(self, features: list[str] | None = None, labelCol: str = "is_high_risk", C: float = 1.0):
        super().__init__()
        self._set(features=features or [], labelCol=labelCol, C=C)

    def _fit(self, df: DataFrame) -> "WoEScorecardModel":
        features, label = self.getOrDefault("features"), self.getOrDefault("labelCol")
        if not features:
            raise ValueError("a scorecard needs at least one feature")
        rows = df.where(F.col(label).isin(0, 1)).select(*(as_text(f).alias(f) for f in features), F.col(label).alias("label"))
        # The table is read once: rows with the same categories are counted, and each count is one weighted row
        # of the regression.
        combined = rows.groupBy(*features, "label").agg(F.count("*").alias("copies")).checkpoint()
        woe = WoEEncoderModel()
        woe.features = features
        woe.table = smoothed_woe_table(combined, features, "label", copies="copies").checkpoint()
        combined = add_class_weights(combined, "label", copies="copies").withColumn("weight", F.col("weight") * F.col("copies"))
        inputs = [f"{f}_woe" for f in features]
        points = VectorAssembler(inputCols=inputs, outputCol="features").transform(woe.transform(combined)) \
            .select("features", "label", "weight").checkpoint()
        total = points.agg(F.sum("weight")).first()[0]
        fitted = LogisticRegression(weightCol="weight", regParam=1 / (self.getOrDefault("C") * total), maxIter=1000,
                                    tol=1e-9, standardization=False).fit(points)

        coefficient = F.create_map(*(F.lit(x) for pair in zip(features, fitted.coefficients.toArray().tolist()) for x in pair))
        card = woe.table.withColumn("coefficient", coefficient[F.col("feature")]).select(
            "feature", "value", "events", "non_events", "woe", "coefficient", (F.col("coefficient") * F.col("woe")).alias("log_odds"))
        intercept = df.sparkSession.createDataFrame([(INTERCEPT, float(fitted.intercept))], "feature string, log_odds double")
        model = WoEScorecardModel()
        model.features, model.card = features, card.unionByName(intercept, allowMissingColumns=True).checkpoint()
        return model


class WoEScorecardModel(PersistentModel):
    """``card`` has one row per feature and value, and one that holds the intercept.

    ``transform`` adds ``log_odds``, the intercept plus the points of the row's categories, and
    ``risk_probability``.  Null values and values that the card does not list add nothing.
    """

    def __init__(self):
        super().__init__()
        self.features: list[str] = []
        self.card: DataFrame | None = None

    def _json_state(self):
        return {"features": self.features}

    def _table_state(self):
        return {"card": self.card}

    def _restore(self, state, tables):
        self.features, self.card = state["features"], tables["card"]

    def _transform(self, df: DataFrame) -> DataFrame:
        intercept = self.card.where((F.col("feature") == INTERCEPT) & F.col("value").isNull()).first().log_odds
        rows, log_odds = df, F.lit(intercept)
        for number, feature in enumerate(self.features):
            value, points = f"_value_{number}", f"_points_{number}"
            listed = self.card.where((F.col("feature") == feature) & F.col("value").isNotNull())
            rows = rows.join(listed.select(F.col("value").alias(value), F.col("log_odds").alias(points)),
                             as_text(df[feature]) == F.col(value), "left")
            log_odds = log_odds + F.coalesce(points, F.lit(0.0))
        kept = [df[c] for c in df.columns if c not in ("log_odds", "risk_probability")]
        return rows.select(*kept, log_odds.alias("log_odds")).withColumn("risk_probability", 1 / (1 + F.exp(-F.col("log_odds"))))
