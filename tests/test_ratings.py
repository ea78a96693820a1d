"""Tests for the rating models: row-level equivalence, data leakage, persistence and accuracy."""

import json
import math
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelbridge.features.view import MODEL_FEATURES, TrainingView
from reelbridge.plans.learning import MODEL_NAME, get_model_registry
from reelbridge.plans.retraining import RetrainingPipeline
from reelbridge.queries.ratings import monitor_saved_model
from reelbridge.ratings import ridge, training
from reelbridge.ratings.backtest import backtest
from reelbridge.ratings.errors import HELD_OUT, NOT_HELD_OUT, evaluate_models
from reelbridge.ratings.fitting import (
    ROW_WEIGHT,
    ModelSpec,
    build_baseline_model,
    fit_model,
    fit_models,
)
from reelbridge.ratings.scoring import rate_unrated_titles, score_requests
from reelbridge.schemas import (
    CHANGE_EVENTS_SCHEMA,
    DUMP_RECORDS_SCHEMA,
    PREDICT_REQUESTS_SCHEMA,
)
from reelbridge.sources.channels import Landing
from reelbridge.sources.workspace import DataFolder
from reelbridge.streaming.scoring import serve_predictions
from reelbridge.writeback.collection import Collection
from tests.support.arrivals import NUM_BATCHES, ShuffledLandingZones
from tests.support.awkward import START
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.data import write_folder
from tests.support.strict_json import MISSING, at, load
from tests.support.traffic import traffic
from tests.support.verify import verify


@pytest.fixture
def view(spark, awkward):
    return TrainingView.of(spark, awkward.folder)


@pytest.fixture(scope="module")
def directed(spark, tmp_path_factory):
    """Build 2,000 synthetic titles with director-driven ratings, skewed so one title has a third of the shoots."""
    rng = random.Random(11)
    director_means = [rng.gauss(6, 1) for _ in range(150)]
    tables = {"warehouse_movies": [], "film_locations": [], "movies_full": []}
    for movie_id in range(2000):
        title, director = f"Title {movie_id}", rng.randrange(len(director_means))
        credit = {
            "title": title,
            "director": f"D{director}",
            "year": 2000 + movie_id % 25,
            "rated": "G",
        }
        credit["imdb_rating"] = director_means[director] + rng.gauss(0, 0.4)
        tables["warehouse_movies"].append({"movie_id": str(movie_id), "title": title})
        tables["movies_full"] += [
            credit | {"cast_member": f"A{rng.randrange(900)}"} for _ in range(2)
        ]
        shoots = range(3 if movie_id else 3000)
        tables["film_locations"] += [
            {"title": title, "locations": f"L{rng.randrange(200)}"} for _ in shoots
        ]
    return TrainingView.of(
        spark, write_folder(tmp_path_factory.mktemp("directed"), **tables).folder
    )


def view_rows(view):
    locations = view.locations.selectExpr("title", "locations AS location")
    return (
        view.movies.select("title")
        .join(locations, "title")
        .join(view.features, "title")
    )


def compute_row_errors(model, view):
    rated_df = view_rows(view).where("abs(imdb_rating) < double('inf')")
    return model.predict(rated_df).withColumn(
        "error", F.expr("prediction - imdb_rating")
    )


def test_stagewise_fit_matches_row_level_fit(view, awkward):
    rows = awkward.training_rows
    rows_per_title = Counter(row.title for row in rows)
    weights = [1 / rows_per_title[row.title] + ROW_WEIGHT / len(rows) for row in rows]
    intercept = sum(
        weight * row.imdb_rating for weight, row in zip(weights, rows)
    ) / sum(weights)
    residuals, expected = [row.imdb_rating - intercept for row in rows], []
    for feature in MODEL_FEATURES:
        values, residual_sums, weight_sums = (
            [getattr(row, feature) for row in rows],
            Counter(),
            Counter(),
        )
        for value, weight, residual in zip(values, weights, residuals):
            residual_sums[value] += weight * residual
            weight_sums[value] += weight
        effects = {
            value: residual_sums[value] / (weight_sums[value] + 2)
            for value in weight_sums
            if value is not None
        }
        residuals = [
            residual - effects.get(value, 0)
            for value, residual in zip(values, residuals)
        ]
        expected += [(feature, *effect) for effect in effects.items()]
    model = fit_model(view.factors(), ModelSpec(penalty=2.0))
    assert model.intercept == pytest.approx(intercept)
    assert_same_rows(collect_tuples(model.effects), expected)


def test_blended_model_is_independent_of_feature_order(view):
    models = fit_models(
        view.factors(),
        {"forward": ModelSpec(), "backward": ModelSpec(MODEL_FEATURES[::-1])},
    )
    assert_same_rows(*[collect_tuples(model.effects) for model in models.values()])


def make_weak_signal_data(spark, folder, feature, effect_stddev, noise_stddev):
    """Build 6,000 synthetic titles with one weakly predictive feature; most names occur only once or twice."""
    rng = random.Random(feature)
    cardinality = {"director": 3000, "cast_member": 3000, "location": 30}
    effects = [rng.gauss(0, effect_stddev) for _ in range(cardinality[feature])]
    tables = {"warehouse_movies": [], "film_locations": [], "movies_full": []}
    for movie_id in range(6000):
        row = {
            "title": f"Title {movie_id}",
            **{name: str(rng.randrange(size)) for name, size in cardinality.items()},
        }
        rating = 6 + effects[int(row[feature])] + rng.gauss(0, noise_stddev)
        tables["warehouse_movies"].append(row | {"movie_id": str(movie_id)})
        tables["film_locations"].append(row | {"locations": row["location"]})
        tables["movies_full"].append(
            row | {"imdb_rating": rating, "year": 2000 + movie_id % 25}
        )
    return TrainingView.of(spark, write_folder(folder, **tables).folder)


@pytest.mark.parametrize(
    ("feature", "spread", "noise"),
    [("location", 0.5, 0.7), ("director", 0.45, 0.8), ("cast_member", 0.45, 0.8)],
)
def test_detects_weak_signal_among_uninformative_features(
    spark, work, tmp_path, feature, spread, noise
):
    view = make_weak_signal_data(spark, tmp_path, feature, spread, noise)
    registry = get_model_registry(work)
    training.train_model(view, registry, "model")
    assert registry.report("model")["rmse"] < registry.report("model")["baseline_rmse"]
    training.cross_validate(view, work.table("folds"))
    assert (
        sum(
            f.n_rows * (f.rmse**2 - f.baseline_rmse**2)
            for f in work.table("folds").read().collect()
        )
        < 0
    )
    assert (
        training.feature_importance(view).orderBy(F.desc("importance")).first().feature
        == feature
    )
    if feature == "director":
        seen_director_metrics = backtest(view, 2020).where("director_seen").collect()
        assert (
            sum(
                row.n_rows * (row.rmse**2 - row.baseline_rmse**2)
                for row in seen_director_metrics
            )
            < 0
        )


def test_saved_model_beats_baseline_on_new_feed_titles(spark, generated_data):
    scores = (
        monitor_saved_model(spark, f"{generated_data}/sf0.1")
        .where("NOT known_title")
        .collect()
    )
    assert sum((s.prediction - s.rating) ** 2 for s in scores) < 0.8 * sum(
        (s.baseline - s.rating) ** 2 for s in scores
    )


def test_factorized_errors_match_row_level_errors(view):
    factors = view.factors()
    model = fit_model(factors, ModelSpec(titles=NOT_HELD_OUT))
    holdout_df = compute_row_errors(model, view).where(HELD_OUT)
    count, mse = holdout_df.selectExpr("count(*)", "avg(error * error)").first()
    report = evaluate_models(factors, {"model": model})["model"]
    assert (report["n_rows"], report["rmse"]) == (count, pytest.approx(math.sqrt(mse)))


def test_backtest_errors_match_row_level_errors(view, awkward, at_scale):
    in_test_set = F.col("title").isin(
        [row.title for row in awkward.training_rows if (row.year or 0) >= 2011]
    )
    model = fit_model(replace(view, movies=view.movies.where(~in_test_set)).factors())
    seen_flags = [
        F.col(f"{name}_effect").isNotNull()
        for name in ("location", "director", "cast_member")
    ]
    test_df = model.with_effects(compute_row_errors(model, view).where(in_test_set))
    expected = test_df.groupBy(*seen_flags).agg(
        F.expr("sqrt(avg(error * error))"), F.expr("avg(abs(error))")
    )
    assert_same_rows(
        collect_tuples(backtest(view, 2011).drop("n_rows", "baseline_rmse")),
        collect_tuples(expected),
    )


def test_writes_back_mean_prediction_for_unrated_titles(spark, view, awkward, work):
    collection = Collection.from_dump(
        DataFolder(spark, awkward.folder).read("movie_docs"), work.versioned("docs")
    )
    rated_df = rate_unrated_titles(view, collection)
    scores = fit_model(view.factors()).predict(
        view_rows(view).join(rated_df, "title", "left_semi")
    )
    expected = scores.groupBy("title").agg(
        F.avg("prediction"), F.min("prediction"), F.max("prediction")
    )
    assert_same_rows(
        collect_tuples(rated_df.drop("n_rows", "n_documents")), collect_tuples(expected)
    )
    ratings = {row.title: row.predicted_rating for row in rated_df.collect()}
    documents = collection.read().collect()
    assert any(row.title in ratings for row in documents)
    assert all(
        at(load(row.doc), "predicted_rating") == ratings.get(row.title, MISSING)
        for row in documents
    )


def test_holdout_ratings_do_not_leak_into_training_or_model_search(view, work):
    perturbed_rating = F.expr(f"imdb_rating + if({HELD_OUT}, 50, 0)")
    views = view, replace(
        view, features=view.features.withColumn("imdb_rating", perturbed_rating)
    )
    registry = get_model_registry(work)
    assert_same_rows(
        *[
            collect_tuples(
                training.train_model(v, registry, "model").drop("mean_rating")
            )
            for v in views
        ]
    )
    assert_same_rows(
        *[
            collect_tuples(
                training.search_models(v, registry, "best").drop("test_rmse")
            )
            for v in views
        ],
        1e-6,
    )


def test_reloaded_model_returns_identical_predictions(view, work):
    model = fit_model(view.factors())
    registry = get_model_registry(work)
    with pytest.raises(LookupError):
        registry.load("model")
    assert registry.save("model", model) == 1
    inputs = view_rows(view).select(*MODEL_FEATURES).distinct()
    assert_same_rows(
        collect_tuples(registry.load("model").predict(inputs)),
        collect_tuples(model.predict(inputs)),
        0,
    )
    with pytest.raises(ValueError, match="director"):
        model.predict(inputs.drop("director"))


def test_stream_pins_model_version_and_matches_batch_scoring(
    spark, view, awkward, work, tmp_path
):
    inputs = ShuffledLandingZones(spark, awkward, tmp_path)
    registry = get_model_registry(work)
    responses = work.versioned("answers")
    registry.save("model", fit_model(view.factors()))
    expected = score_requests(
        registry,
        "model",
        inputs.whole.read("predict_requests"),
        work.table("predictions"),
    )
    for _ in range(NUM_BATCHES):
        inputs.advance()
        requests = inputs.landing("predict_requests")
        serve_predictions(
            requests, registry, "model", responses, work.checkpoint("scoring")
        ).awaitTermination()
        registry.save("model", build_baseline_model(spark, 1.0))
    assert_same_rows(
        collect_tuples(
            responses.read().where("status = 'ok'").select(*expected.columns)
        ),
        collect_tuples(expected),
        0,
    )
    assert (
        work.table("predictions_rejects").read().count()
        == responses.read().where("status = 'invalid'").count()
    )


def test_training_supports_custom_features_and_target(view, work):
    scored_df = training.train_model(
        view, get_model_registry(work), "votes", ["rated", "year"], "imdb_votes"
    )
    assert scored_df.columns == [
        "title",
        "rated",
        "year",
        "n_rows",
        "mean_rating",
        "held_out",
        "prediction",
    ]
    assert all(math.isfinite(row.prediction) for row in scored_df.collect())


def test_model_beats_baseline_on_unseen_titles(directed, work):
    registry = get_model_registry(work)
    folds = work.table("folds")
    titles = (
        training.train_model(directed, registry, "model")
        .select("title", "held_out")
        .distinct()
    )
    assert 0.15 < titles.where("held_out").count() / titles.count() < 0.25
    assert (
        registry.report("model")["rmse"]
        < 0.7 * registry.report("model")["baseline_rmse"]
    )
    training.cross_validate(directed, folds)
    assert [row.rmse < row.baseline_rmse for row in folds.read().collect()] == [
        True
    ] * 5
    assert all(
        row.rmse < row.baseline_rmse
        for row in backtest(directed, 2020).where("director_seen").collect()
    )


def test_model_search_and_feature_importance_detect_director_signal(directed, work):
    registry = get_model_registry(work)
    candidates = {
        row.candidate: row
        for row in training.search_models(directed, registry, "best").collect()
    }
    baseline = candidates.pop("mean")
    assert all(
        row.validation_rmse < baseline.validation_rmse for row in candidates.values()
    )
    assert (
        candidates[registry.report("best")["candidate"]].test_rmse < baseline.test_rmse
    )
    assert registry.load("best").settings["kind"] in ("blended", "stagewise")
    assert (
        training.feature_importance(directed)
        .orderBy(F.desc("importance"))
        .first()
        .feature
        == "director"
    )


def test_retraining_promotes_only_a_better_model(spark, directed, work):
    def build_documents(rating_expr):
        doc_expr = f"""to_json(named_struct('_id', map('$oid', left(md5(title), 24)), 'title', title,
                    'cast', array(max(cast_member)), 'directors', director, 'genres', 'Drama', 'languages', 'en',
                    'countries', 'X', 'imdb', named_struct('rating', {rating_expr})))"""
        return directed.features.groupBy("title", "director", "imdb_rating").agg(
            F.expr(doc_expr).alias("doc")
        )

    # Synthetic scenario: training-set ratings start constant, are corrected, and are then corrupted.
    dump = build_documents(f"if({HELD_OUT}, imdb_rating, 6)").selectExpr(
        "xxhash64(title) AS doc_no", "doc"
    )
    feed = Landing(spark, work.folder("feed"), CHANGE_EVENTS_SCHEMA)
    requests = Landing(spark, work.folder("inbox"), PREDICT_REQUESTS_SCHEMA)
    body = '{"payload": {"row": {"values": ["A1", "D1", "L1"]}}}'
    for seq, rating_expr in enumerate(
        ["imdb_rating", f"if({HELD_OUT}, imdb_rating, 12 - imdb_rating)"]
    ):
        retraining = RetrainingPipeline(dump, directed.locations, work)
        requests.deliver(
            spark.createDataFrame([(seq, START, body)], PREDICT_REQUESTS_SCHEMA)
        )
        retraining.start_scoring(requests).awaitTermination()
        event_exprs = (
            f"{seq}L AS seq",
            "'replace' AS operation_type",
            "left(md5(title), 24) AS doc_key",
        )
        feed.deliver(
            build_documents(rating_expr).selectExpr(
                *event_exprs, "doc AS full_document"
            )
        )
        retraining.start_training(feed).awaitTermination()
    decisions = (
        retraining.decisions.read()
        .orderBy("feed_batch")
        .select("live_version", "promoted")
    )
    assert collect_tuples(decisions) == [(None, True), (1, True), (2, False)]
    assert retraining.registry.latest(MODEL_NAME) == 2
    assert sorted(
        collect_tuples(retraining.answers.read().select("request_id", "model_version"))
    ) == [(0, 1), (1, 2)]


def test_ridge_solution_is_correct_without_broadcasts(
    view, awkward, at_scale, monkeypatch
):
    monkeypatch.setattr(ridge, "MAX_BROADCAST_ROWS", 0)
    verify("additive_rating_effects", ridge.fit_additive_effects(view), awkward)


def test_ridge_iterations_share_broadcast_budget(view, awkward, at_scale, monkeypatch):
    original_times = ridge._Coupling.times
    broadcast_flags = []

    def times_spy(coupling, *args):
        monkeypatch.setattr(ridge, "MAX_BROADCAST_ROWS", 2 * coupling.vector_rows)
        product = original_times(coupling, *args)
        broadcast_flags.append(
            "BroadcastExchange"
            in product._jdf.queryExecution().executedPlan().toString()
        )
        return product

    monkeypatch.setattr(ridge._Coupling, "times", times_spy)
    verify("additive_rating_effects", ridge.fit_additive_effects(view), awkward)
    assert len(broadcast_flags) > 2 and sum(broadcast_flags) == 2


@pytest.mark.parametrize(
    ("source", "crowded"), [("id % 100", []), ("if(id % 2 = 0, 7, id % 100)", [7])]
)
def test_ridge_product_does_not_shuffle_matrix(spark, at_scale, source, crowded):
    entries = spark.range(5000).selectExpr(
        f"{source} AS source", "id AS target", "id / 4 AS weight"
    )
    vector = spark.range(100).selectExpr("id AS source", "id + 0.5D AS value")
    with ridge._cached_matrix(entries) as matrix, traffic(spark) as metrics:
        products = collect_tuples(matrix.products(vector.repartition("source")))
    assert matrix.crowded == crowded and 100 <= metrics["shuffled_rows"] < 300
    assert_same_rows(
        products,
        collect_tuples(
            entries.join(vector, "source").selectExpr("target", "weight * value")
        ),
    )


def test_retraining_recomputes_shoot_counts_only_when_source_changes(
    spark, work, at_scale
):
    # One synthetic movie with 20,000 shoots at each of two locations.
    movie = {"_id": {"$oid": "a" * 24}, "title": "A", "imdb": {"rating": 7.0}}
    movie |= dict.fromkeys(
        ["cast", "directors", "genres", "languages", "countries"], ["X"]
    )
    docs = spark.createDataFrame([(1, json.dumps(movie))], DUMP_RECORDS_SCHEMA)
    shoots = spark.range(40_000).selectExpr(
        "'A' AS title", "string(id % 2) AS locations"
    )
    unmatched_shoots = spark.range(40_000).selectExpr(
        "'Unknown' AS title", "string(id) AS locations"
    )
    table_name = work.table("shoots").name
    shoots.union(unmatched_shoots).write.saveAsTable(table_name)
    retraining = RetrainingPipeline(docs, spark.table(table_name), work)
    with traffic(spark) as metrics:
        factors = retraining.view().factors()
    assert 0 < metrics["shuffled_rows"] < 1000
    assert sorted(collect_tuples(factors.shoots.select("location", "copies"))) == [
        ("0", 20_000),
        ("1", 20_000),
    ]
    shoots.where("locations = '1'").write.insertInto(table_name)
    factors = retraining.view().factors()
    assert sorted(collect_tuples(factors.shoots.select("location", "copies"))) == [
        ("0", 20_000),
        ("1", 40_000),
    ]
