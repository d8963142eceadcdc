"""Jobs that split, fit, tune, evaluate, save and score the market models.

Independent fits (markets, model families, folds, grid points) run as
concurrent Spark jobs from a thread pool, the way CrossValidator's
``parallelism`` does, so a cluster's executors stay busy while each fit's
iterations run one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.models import boosting
from oddsframe.models import fitting as fit
from oddsframe.models import persistence as store
from oddsframe.models.logistic import Fit, fit_logistics
from oddsframe.models.metrics import holdout_metrics
from oddsframe.models.scaling import scaled_columns, scaling_stats
from oddsframe.models.split import split_train_test, stratified_folds
from oddsframe.models.table import FEATURES, MARKETS, complete_cases, model_table, select_features
from oddsframe.plans import pipeline as p
from oddsframe.session import job_dir
from oddsframe.sources.tables import write_table

PARALLEL_FITS = 6
# Raised when features or fits change, so that older models are not loaded.
MODEL_VERSION = 3


def _parallel(fn, items, workers: int = PARALLEL_FITS):
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved market models."""
    return job_dir(spark, data_dir, "models", f"v{MODEL_VERSION}")


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table of every game: 14 pre-game features (missing ones 0),
    three labels and the market baselines."""
    return model_table(p.labelled_games(spark, data_dir))


def split_train_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_train_test(model_rows(spark, data_dir)).select("game_id", "split")


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_folds(model_rows(spark, data_dir), "home_win", k=5).select("game_id", "fold")


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = fit.prepare_for_fit(model_rows(spark, data_dir))
    scaled = table.select("game_id", *[e.alias(n) for n, e in
                                      scaled_columns(scaling_stats(table, FEATURES)).items()])
    return scaled


def _coefficients(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_logistic_job(spark: SparkSession, data_dir: str, c: float = 1.0, preset: str = "pre_game") -> DataFrame:
    """Standardised L2 logistic regression for the home win: on complete cases of
    the pre-game features, or with ``all_numeric`` on all numeric columns of the
    full games table, missing values 0."""
    pre_game = preset == "pre_game"
    games = p.labelled_games(spark, data_dir) if pre_game else p.full_games(spark, data_dir)
    features = select_features(games, preset)
    table = fit.prepare_for_fit(model_table(games, fill_missing=not pre_game, features=features))
    return _coefficients(spark, fit.fit_logistic(table, features, "home_win", c).rows())


def fit_balanced_logistic_job(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Unscaled, class-balanced L2 logistic regression for the home win."""
    table = fit.prepare_for_fit(model_rows(spark, data_dir))
    return _coefficients(spark, fit.fit_balanced_logistic(table, FEATURES, "home_win", c).rows())


def _split(spark: SparkSession, data_dir: str):
    table = fit.prepare_for_fit(split_train_test(model_rows(spark, data_dir)))
    return table, table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")


def _score_rows(scored: DataFrame, market: str) -> DataFrame:
    return scored.select("game_id", F.lit(market).alias("market"),
                         F.col("probability_1").alias("probability"),
                         (F.col("probability_1") > 0.5).cast("int").alias("prediction"),
                         F.col(MARKETS[market]).alias("label"))


def _fit_markets(train: DataFrame, family: str) -> dict[str, object]:
    """One model per market.  Boosted trees share their passes over the games;
    the other families are fitted side by side."""
    if family == "boosted_trees":
        models = boosting.fit_boosted_trees(train, FEATURES, list(MARKETS.values()))
        return {market: models[label] for market, label in MARKETS.items()}
    if family == "calibrated_logistic":
        one = lambda label: fit.calibrated_transformer(fit.fit_calibrated_logistic(train, FEATURES, label))
    elif family == "random_forest":
        one = lambda label: fit.random_forest(FEATURES, label).fit(train)
    else:
        raise ValueError(family)
    return dict(zip(MARKETS, _parallel(one, list(MARKETS.values()))))


def _score(model, test: DataFrame, family: str) -> DataFrame:
    return fit.tree_probability(model, test) if family == "random_forest" else model.transform(test)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def fit_family_job(spark: SparkSession, data_dir: str, family: str, save: bool = False) -> DataFrame:
    """Fit one model family per market on the training games and score the
    test games; optionally publish the models."""
    _, train, test = _split(spark, data_dir)
    models = _fit_markets(train, family)
    if save:
        store.publish_models(spark, model_dir(spark, data_dir), {(m, family): model for m, model in models.items()}, FEATURES)
    return _union([_score_rows(_score(model, test, family), market) for market, model in models.items()]).drop("label")


def fit_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_family_job(spark, data_dir, "boosted_trees", save=True)


def fit_calibrated_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_family_job(spark, data_dir, "calibrated_logistic")


def fit_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_family_job(spark, data_dir, "random_forest")


def train_models(spark: SparkSession, data_dir: str, families=store.FAMILIES) -> DataFrame:
    """Fit and publish model families for all three markets in one run and
    return the scored test games.  The feature table is cached once and
    shared by all fits; families are fitted side by side."""
    _, train, test = _split(spark, data_dir)
    fitted = dict(zip(families, _parallel(lambda family: _fit_markets(train, family), list(families))))
    models = {(market, family): model for family, markets in fitted.items() for market, model in markets.items()}
    store.publish_models(spark, model_dir(spark, data_dir), models, FEATURES)
    return _union([_score_rows(_score(model, test, family), market).withColumn("model", F.lit(family))
                   for (market, family), model in models.items()])


def train_market_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, publish and evaluate both model families for all three markets and
    write the metrics table."""
    metrics = holdout_metrics(train_models(spark, data_dir), ["market", "model"])
    return write_table(metrics, job_dir(spark, data_dir, "published", "model_metrics"))


def ensure_models(spark: SparkSession, data_dir: str, families=("boosted_trees",)) -> str:
    """The folder of the market models, after training those ``families`` that no
    run has published yet.  A published model that is missing is an error when
    it is loaded."""
    mdir = model_dir(spark, data_dir)
    known = store.current_models(spark, mdir)
    missing = [family for family in families if family not in known]
    if missing:
        train_models(spark, data_dir, missing)
    return mdir


def evaluate_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the published models (failing if one is missing), rebuild the test
    games from the split seed and write the comparison table."""
    mdir = ensure_models(spark, data_dir, store.FAMILIES)
    test = split_train_test(model_rows(spark, data_dir)).filter(F.col("split") == "test").cache()
    scored = _union([
        _score_rows(_score(store.load_model(spark, mdir, market, family)[0], test, family), market).withColumn("model", F.lit(family))
        for market in MARKETS for family in store.FAMILIES])
    metrics = holdout_metrics(scored, ["market", "model"])
    return write_table(metrics, job_dir(spark, data_dir, "published", "model_comparison"))


def top_features_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most important features of each market's boosted trees."""
    mdir = ensure_models(spark, data_dir)
    rows = []
    for market in MARKETS:
        model, features = store.load_model(spark, mdir, market, "boosted_trees")
        ranked = sorted(zip(features, model.importances), key=lambda t: (-t[1], t[0]))[:k]
        rows += [(market, i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "market string, rank int, feature string, importance double")


def score_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every game of the model table with each market's current
    boosted-tree model."""
    mdir = ensure_models(spark, data_dir)
    table = model_rows(spark, data_dir).cache()
    return _union([
        _score_rows(store.load_model(spark, mdir, market, "boosted_trees")[0].transform(table), market).drop("label").withColumn(
            "model_version", F.lit(store.model_version(spark, mdir, market)))
        for market in MARKETS])


TUNE_CS = (0.01, 0.1, 1.0, 3.0, 10.0)


def tune_logistic_job(spark: SparkSession, data_dir: str, cs=TUNE_CS, folds: int = 5) -> DataFrame:
    """Pick C by mean AUC over stratified folds (scaling fitted inside each
    training part), refit the chosen model on all games and save it.

    All candidates and folds are fitted in the same passes over the games and
    scored in one."""
    table = complete_cases(model_table(p.labelled_games(spark, data_dir), fill_missing=False))
    dealt = fit.prepare_for_fit(stratified_folds(table, "home_win", k=folds))
    grid = [(float(c), k) for c in cs for k in range(folds)]
    models = fit_logistics(dealt, FEATURES, [Fit("home_win", 1 / c, tuple(i for i in range(folds) if i != k)) for c, k in grid], fold="fold")
    held = F.create_map(*[x for k in range(folds) for x in (F.lit(k), F.array(*[
        F.struct(F.lit(c).alias("c"), F.expr(model.sql()).alias("odds")) for (c, of), model in zip(grid, models) if of == k]))])
    scored = dealt.select("fold", F.col("home_win").alias("label"), F.inline(held[F.col("fold")]))
    metrics = holdout_metrics(scored.withColumn("probability", 1 / (1 + F.exp(-F.col("odds")))), ["c", "fold"])
    means = {c: total / folds for c, total in metrics.groupBy("c").agg(F.coalesce(F.sum("roc_auc"), F.lit(0.0))).collect()}
    best = max(means, key=lambda c: (means[c], -c))
    final = fit.calibrated_transformer([fit.CalibratedFold(fit.fit_logistic(dealt, FEATURES, "home_win", best))])
    store.publish_models(spark, model_dir(spark, data_dir), {("home_win", "tuned_logistic"): final}, FEATURES)
    dealt.unpersist()
    return spark.createDataFrame([(float(c), float(means[c]), c == best) for c in cs],
                                 "c double, mean_auc double, chosen boolean")


RF_GRID = [(trees, depth) for trees in (200, 400) for depth in (0, 10, 20)]


def tune_random_forest_job(spark: SparkSession, data_dir: str, grid=RF_GRID, folds: int = 3) -> DataFrame:
    """Pick the forest size and depth by mean AUC over three folds, then
    refit the chosen forest on all games."""
    dealt = fit.prepare_for_fit(stratified_folds(model_rows(spark, data_dir), "home_win", k=folds))
    sizes = {depth: sorted({t for t, d in grid if d == depth}) for _, depth in grid}

    def one(point):
        """A smaller forest is the first trees of a larger one of the same depth."""
        depth, k = point
        part, held = dealt.filter(F.col("fold") != k), dealt.filter(F.col("fold") == k)
        model = fit.random_forest(FEATURES, "home_win", num_trees=sizes[depth][-1], max_depth=depth).fit(part)
        return model.stages[-1].first_trees(held, sizes[depth]).select(
            "num_trees", F.lit(depth).alias("max_depth"), "fold", F.col("home_win").alias("label"), F.col("probability_1").alias("probability"))

    scored = _union(_parallel(one, [(depth, k) for depth in sizes for k in range(folds)]))
    metrics = holdout_metrics(scored.cache(), ["num_trees", "max_depth", "fold"])
    sums = {(t, d): area for t, d, area in metrics.groupBy("num_trees", "max_depth").agg(F.sum("roc_auc")).collect()}
    means = {g: (sums.get(g) or 0.0) / folds for g in grid}
    scored.unpersist()
    best = max(grid, key=lambda g: (means[g], -g[0], g[1]))
    final = fit.random_forest(FEATURES, "home_win", num_trees=best[0], max_depth=best[1]).fit(dealt)
    store.publish_models(spark, model_dir(spark, data_dir), {("home_win", "tuned_random_forest"): final.stages[-1]}, FEATURES)
    dealt.unpersist()
    return spark.createDataFrame([(t, d, float(means[(t, d)]), (t, d) == best) for t, d in grid],
                                 "num_trees int, max_depth int, mean_auc double, chosen boolean")
