"""Pre-match prediction of outcomes and attendance."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, zeroifnull

from pitchframe.models.classifier import TEST_FROM, Classifier
from pitchframe.operators.joins import with_group_aggregates
from pitchframe.operators.results import explode_team_results
from pitchframe.runtime import materialize

PROBABILITY_COLUMNS = ("pHome", "pDraw", "pAway")

# Pad each team's history with this many goalless draws to shrink small samples towards zero.
_SMOOTHING_MATCHES = 6


def predict_outcomes(results: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Predict pHome, pDraw and pAway for each match on or after `test_from`.

    Features come from both teams' form up to the previous day. The model is trained on earlier
    matches; if there are none, the result is empty.
    """
    matches = materialize(with_strength_differences(results))
    is_test = col("matchDate") >= test_from
    training = matches.where(~is_test)
    test = matches.where(is_test)
    if training.isEmpty():
        return test.limit(0).selectExpr(
            "matchId", "result", *(f"double(NULL) AS {p}" for p in PROBABILITY_COLUMNS)
        )
    binned = training.selectExpr(
        "rint(marginEdge * 50) / 50 AS marginEdge",
        "rint(winEdge * 50) / 50 AS winEdge",
        "instr('HDA', result) - 1 AS label",
    )
    examples = binned.groupBy(*binned.columns).agg(expr("count(*) AS weight"))
    features = [col("marginEdge"), F.abs("marginEdge"), col("winEdge")]
    model = Classifier.fit(examples, features, classes=3, penalty=1e-3)
    return model.predict(test, *PROBABILITY_COLUMNS).select(
        "matchId", "result", *PROBABILITY_COLUMNS
    )


def with_strength_differences(results: DataFrame) -> DataFrame:
    """Return each match's teams and result with the home-minus-away differences in prior form."""
    results = materialize(results)
    matches = results.select(
        "matchId", "matchDate", "homeTeamId", "awayTeamId", "result"
    )
    prior_form = _compute_prior_form(results)
    for side in ("home", "away"):
        side_form = prior_form.toDF(f"{side}TeamId", "matchDate", side)
        matches = matches.join(side_form, [f"{side}TeamId", "matchDate"])
    return matches.selectExpr(
        "* EXCEPT (home, away)",
        "home.margin - away.margin AS marginEdge",
        "home.balance - away.balance AS winEdge",
    )


def _compute_prior_form(results: DataFrame) -> DataFrame:
    """Compute mean goal margin and wins minus losses over prior matches, per team and match date.

    The window runs over days rather than matches, so the date range bounds each partition's size.
    """
    daily_totals = (
        explode_team_results(results)
        .groupBy("teamId", "matchDate")
        .agg(
            expr("count(*) AS matches"),
            expr("sum(least(greatest(goalsFor - goalsAgainst, -6), 6)) AS margin"),
            expr("sum(int(won) - int(lost)) AS balance"),
        )
    )
    team_window = Window.partitionBy("teamId").orderBy("matchDate")
    prior_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    smoothed_count = F.sum("matches").over(prior_window) + _SMOOTHING_MATCHES
    rates = (
        zeroifnull(F.sum(n).over(prior_window) / smoothed_count).alias(n)
        for n in ("margin", "balance")
    )
    return daily_totals.select("teamId", "matchDate", struct(*rates))


def predict_attendance(results: DataFrame, test_from: date = TEST_FROM) -> DataFrame:
    """Return the `predicted` attendance of every match outside the training set.

    The model is trained on matches before `test_from` with a positive matchAttendance; if there are
    none, the result is empty. `usage` is "test" where the actual attendance is known and "imputed"
    otherwise. Log attendance is regressed on the home team's and league's mean log attendance, the
    away team's form, and a weekend indicator.
    """
    matches = materialize(
        results.selectExpr(
            "*",
            "int(weekday(matchDate) >= 5) AS weekend",
            "if(matchAttendance > 0, matchAttendance, NULL) AS attendance",
            f"if(matchDate < DATE '{test_from}', ln(matchAttendance), NULL) AS label",
        )
    )
    output_exprs = (
        "matchId",
        "if(attendance IS NULL, 'imputed', 'test') AS usage",
        "attendance",
    )
    mean_label, min_label, max_label = matches.selectExpr(
        "avg(label)", "min(label)", "max(label)"
    ).first()
    if mean_label is None:
        return matches.limit(0).selectExpr(*output_exprs, "double(NULL) AS predicted")

    enriched = matches.withColumn("excess", col("label") - mean_label)
    for name, key in (("host", "homeTeamId"), ("competition", "league")):
        enriched = _with_mean_excess(enriched, key, name)
    away_form = _compute_prior_form(matches).toDF("awayTeamId", "matchDate", "away")
    enriched = enriched.join(away_form, ["awayTeamId", "matchDate"])
    feature_cols = ["host", "competition", "margin", "weekend"]
    model_input = enriched.select("*", "away.margin").selectExpr(
        *output_exprs, "label", *feature_cols
    )
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        materialize(model_input)
    )

    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        assembled.where("label IS NOT NULL")
    )
    clipped_sql = f"least(greatest(prediction, {min_label - 1!r}D), {max_label + 1!r}D)"
    predictions = model.transform(assembled.where("label IS NULL"))
    return predictions.selectExpr(
        "matchId", "usage", "attendance", f"exp({clipped_sql}) AS predicted"
    )


def _with_mean_excess(matches: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the leave-one-out mean of `excess` per `key`, or 0 if the group has no other values.

    Excluding a row's own value avoids target leakage, so training rows resemble prediction rows.
    """
    aggregates = expr("sum(excess) AS total"), expr("count(excess) AS known")
    mean_sql = (
        "try_divide(total - coalesce(excess, 0), known - int(excess IS NOT NULL))"
    )
    with_totals = with_group_aggregates(matches, [key], *aggregates)
    return with_totals.selectExpr(
        *matches.columns, f"coalesce({mean_sql}, 0) AS {output_col}"
    )
