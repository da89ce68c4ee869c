"""Tests for ALS matrix factorization: held-out accuracy, factor optimality, fallbacks and recommendations."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from sparkmine.cli import main
from sparkmine.operators.ratings.als import (
    MODEL_SCHEMA,
    AlsModel,
    AlsSettings,
    als_fit,
    als_predict,
)
from sparkmine.operators.ratings.als_blocks import RatingBlocks
from sparkmine.operators.ratings.matrix import (
    PAIR_KEYS,
    Profiles,
    RatingMatrix,
    SkewLimits,
    filter_valid_ratings,
)
from sparkmine.operators.ratings.recommendations import top_recommendations
from sparkmine.plans import recommenders, recommenders_sql
from sparkmine.plans.ratings import training_matrix
from sparkmine.plans.streams import stream_als_scoring
from sparkmine.sources.tables import read_table
from tests.support import (
    data_dir,
    create_df,
    get_physical_plan,
    read_report_text,
    collect_sorted_rows,
    run_duckdb_sql,
)


@pytest.fixture(scope="module")
def train(spark, folder) -> RatingMatrix:
    return training_matrix(spark, folder)


@pytest.fixture(scope="module")
def model(train) -> AlsModel:
    return als_fit(train)


def vectors(model: AlsModel, kind: str) -> pd.DataFrame:
    profiles = model.profiles.of(kind).toPandas().sort_values(f"{kind}_id")
    return pd.DataFrame(
        np.stack(profiles[f"{kind}_features"]).astype(float),
        index=profiles[f"{kind}_id"],
    )


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_valid_fit(spark, folder: str, train: RatingMatrix, model: AlsModel) -> None:
    """Assert that user factors match the ridge regression solution and held-out RMSE beats the global mean baseline."""
    ratings = train.ratings.toPandas()
    user_factors = vectors(model, "user")
    business_factors = vectors(model, "business")
    assert set(user_factors.index) == set(ratings.user_id) and set(
        business_factors.index
    ) == set(ratings.business_id)
    for user, user_ratings in ratings.groupby("user_id"):
        factors = business_factors.loc[user_ratings.business_id].to_numpy()
        expected = np.linalg.solve(
            factors.T @ factors + 0.3 * len(user_ratings) * np.eye(20),
            factors.T @ user_ratings.stars,
        )
        np.testing.assert_allclose(user_factors.loc[user], expected, atol=1e-4)
    predictions = als_predict(
        model, filter_valid_ratings(read_table(spark, folder, "test_ratings"))
    ).toPandas()
    scored = predictions[predictions.tier == "model"]
    baseline_rmse = root_mean_square(scored.stars - ratings.stars.mean())
    assert root_mean_square(scored.prediction - scored.stars) < 0.9 * baseline_rmse


def test_fit(spark, folder, train, model):
    assert_valid_fit(spark, folder, train, model)


def test_sharding_hot_keys_does_not_change_model(
    spark, folder, train, model, monkeypatch
):
    monkeypatch.setattr(
        "sparkmine.operators.ratings.als_blocks.RATINGS_PER_BLOCK",
        train.rating_count // 6,
    )
    shard_size = min(60, train.most_per_user // 3)
    sharded_matrix = RatingMatrix(train.ratings, SkewLimits(solver_shard=shard_size))
    assert (
        min(sharded_matrix.most_per_user, sharded_matrix.most_per_business)
        > 2 * shard_size
    )
    sharded_model = als_fit(sharded_matrix)
    assert_valid_fit(spark, folder, train, sharded_model)
    scores, sharded_scores = (
        vectors(fitted, "user") @ vectors(fitted, "business").T
        for fitted in (model, sharded_model)
    )
    np.testing.assert_allclose(sharded_scores, scores, atol=1e-4)


@pytest.mark.parametrize("count", [4, 12])
def test_hot_key_emits_one_message_per_block_and_only_messages_are_shuffled(
    spark, monkeypatch, count
):
    monkeypatch.setattr(
        "sparkmine.operators.ratings.als_blocks.RATINGS_PER_BLOCK", 600 // count
    )
    rows = [
        (user, f"b{n}", 1.0 + n % 5)
        for n in range(300)
        for user in ("guest", f"u{n // 3}")
    ]
    matrix = RatingMatrix(
        create_df(spark, rows, "user_id string, business_id string, stars double"),
        SkewLimits(9, 9, 9),
    )
    with RatingBlocks(matrix) as blocks:
        business_factors = blocks.ids.where("kind = 'business'").selectExpr(
            "no", "array(1F, 2F) AS features"
        )
        messages = blocks.announce("business", business_factors, rank=2, reg=0.3)
        partials = [message for message in messages.collect() if message.equations]
        assert (
            len(partials) == blocks.count == count
            and len({partial.block for partial in partials}) == 1
        )
        cogroup_plan = get_physical_plan(messages).partition("FlatMapCoGroupsInArrow")[
            2
        ]
        assert cogroup_plan.index("InMemoryTableScan") < cogroup_plan.index("Exchange")


def test_empty_ratings_produce_empty_model(spark):
    empty_df = create_df(spark, [], "user_id string, business_id string, stars double")
    assert (
        als_fit(RatingMatrix(empty_df), AlsSettings(max_iter=2))
        .factor_table()
        .collect()
        == []
    )


def test_fold_in_upserts_feed_users_and_preserves_other_factors(
    spark, folder, train, model
):
    factors = recommenders.als_user_fold_in(spark, folder).toPandas()
    pivoted = factors.pivot(
        index=["kind", "text_id"], columns="factor_no", values="factor_value"
    )
    outcomes = factors.groupby(["kind", "text_id"]).outcome.first()
    user_factors = vectors(model, "user")
    business_factors = vectors(model, "business")

    feed = filter_valid_ratings(read_table(spark, folder, "rating_feed")).toPandas()
    feed = feed[feed.business_id.isin(business_factors.index)].sort_values(
        ["rated_at", "rating_id"], na_position="first"
    )
    latest = pd.concat(
        [train.ratings.toPandas(), feed[[*PAIR_KEYS, "stars"]]]
    ).drop_duplicates(PAIR_KEYS, keep="last")
    upserts = {
        user: "updated" if user in user_factors.index else "inserted"
        for user in feed.user_id
    }
    assert (
        outcomes["user"].to_dict()
        == dict.fromkeys(user_factors.index, "kept") | upserts
    )
    assert set(outcomes["business"]) == {"kept"} and set(upserts.values()) == {
        "updated",
        "inserted",
    }
    for user, ratings in latest[latest.user_id.isin(upserts)].groupby("user_id"):
        fixed = business_factors.loc[ratings.business_id].to_numpy()
        user_factors.loc[user] = np.linalg.solve(
            fixed.T @ fixed + 0.3 * len(ratings) * np.eye(20), fixed.T @ ratings.stars
        )
    np.testing.assert_allclose(
        pivoted.loc["user"].loc[user_factors.index], user_factors, atol=1e-5
    )
    np.testing.assert_allclose(
        pivoted.loc["business"].loc[business_factors.index], business_factors, atol=1e-6
    )


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (recommenders.als_rating_predictions, "test_ratings", PAIR_KEYS),
        (stream_als_scoring, "rating_feed", ["rating_id"]),
    ],
    ids=["test file", "feed"],
)
def test_predicts_each_held_out_rating_once_with_correct_tier(
    spark, odd_dir, query, table, key
):
    ratings = training_matrix(spark, odd_dir).ratings.toPandas()
    means = {
        kind: ratings.groupby(f"{kind}_id").stars.mean()
        for kind in ("user", "business")
    }
    held_out = filter_valid_ratings(read_table(spark, odd_dir, table)).toPandas()
    predictions = query(spark, odd_dir).toPandas()
    scored = held_out.merge(predictions)
    assert (len(predictions), len(scored)) == (
        len(held_out.drop_duplicates(key)),
        len(held_out),
    )
    for row in scored.itertuples():
        user_mean = means["user"].get(row.user_id)
        business_mean = means["business"].get(row.business_id)
        if user_mean and business_mean:
            assert row.tier == "model"
        else:
            assert row.tier == (
                "user" if user_mean else "business" if business_mean else "default"
            )
            assert row.prediction == approx(user_mean or business_mean or 3.3)
    model_scored = scored[scored.tier == "model"]
    baseline_rmse = root_mean_square(model_scored.stars - ratings.stars.mean())
    assert (
        root_mean_square(model_scored.prediction - model_scored.stars)
        < 0.9 * baseline_rmse
    )


def test_saved_model_applies_fallback_tiers_and_clamping(spark, tmp_path):
    profiles = [
        ("user", "u", 1, 2.5, [1.0, 2.0]),
        ("business", "fair", 1, 4.0, [0.5, 0.125]),
        ("business", "great", 1, 4.5, [3.0, 3.0]),
        ("business", "poor", 1, 1.0, [2.0, -1.0]),
    ]
    AlsModel(Profiles(create_df(spark, profiles, MODEL_SCHEMA)), rank=2).save(
        f"{tmp_path}/model"
    )
    expected = [
        ("new", "fair", "business", 4.0),
        ("new", "new", "default", 3.3),
        ("u", "fair", "model", 0.75),
        ("u", "great", "model", 5.0),
        ("u", "new", "user", 2.5),
        ("u", "poor", "model", 3.0),
    ]
    pairs = create_df(
        spark, [row[:2] for row in expected], "user_id string, business_id string"
    )
    assert (
        collect_sorted_rows(
            als_predict(AlsModel.load(spark, f"{tmp_path}/model"), pairs)
        )
        == expected
    )


def test_cli_writes_predictions_to_multiple_part_files(
    spark, as_on_a_cluster, tmp_path
):
    (tmp_path / "train").write_text(
        "u,b,s\n" + "".join(f"u{n % 7},b{n % 5},{1 + n % 5}\n" for n in range(30))
    )
    pairs = sorted(f"u{user},b{business}" for user in range(9) for business in range(6))
    (tmp_path / "test").write_text(
        "u,b,s\n" + "".join(f"{pair},3\n" for pair in pairs * 2)
    )
    main(
        [
            "als",
            f"{tmp_path}/train",
            f"{tmp_path}/test",
            f"{tmp_path}/out",
            "--rank",
            "2",
            "--iterations",
            "2",
        ]
    )
    header, *lines = read_report_text(tmp_path / "out/predictions").splitlines()
    assert len(list(tmp_path.glob("out/predictions/part-*"))) > 1
    assert header == "UserId, BusinessId, Pred Star"
    assert [line.rpartition(",")[0] for line in lines] == pairs
    assert (
        sum(
            int(line.split(": ")[1])
            for line in read_report_text(tmp_path / "out/errors").splitlines()[:5]
        )
        == 108
    )


@pytest.mark.parametrize("slab_size", [16, 2048])
def test_recommendations_match_brute_force_scoring(train, model, slab_size):
    scores = (
        (vectors(model, "user") @ vectors(model, "business").T)
        .stack()
        .rename("score")
        .reset_index()
    )
    unrated = scores.merge(train.ratings.toPandas(), on=PAIR_KEYS, how="left").query(
        "stars.isna()"
    )
    expected = (
        unrated.sort_values(["user_id", "score"], ascending=[True, False])
        .groupby("user_id")
        .head(10)
    )
    actual = (
        top_recommendations(model, train.ratings, slab_size=slab_size)
        .orderBy("user_id", "rank_no")
        .toPandas()
    )
    assert list(actual.user_id) == list(expected.user_id)
    np.testing.assert_allclose(actual.score, expected.score, atol=1e-9)
    np.testing.assert_allclose(
        actual.score, actual[PAIR_KEYS].merge(unrated, how="left").score, atol=1e-9
    )
    assert not actual.duplicated(PAIR_KEYS).any()


def test_recommended_businesses_are_rated_above_average(spark):
    ratings = training_matrix(spark, data_dir("sf0.01")).ratings.toPandas()
    result = recommenders.als_top_recommendations(spark, data_dir("sf0.01")).toPandas()
    assert (
        ratings.groupby("business_id").stars.mean()[result.business_id].mean()
        >= ratings.stars.mean() + 0.3
    )


def test_recommends_up_to_ten_unrated_businesses_per_user(spark, odd_dir):
    ratings = training_matrix(spark, odd_dir).ratings.toPandas()
    result = recommenders.als_top_recommendations(spark, odd_dir).toPandas()
    expected_counts = (
        ratings.business_id.nunique() - ratings.groupby("user_id").size()
    ).clip(upper=10)
    assert result.groupby("user_id").rank_no.apply(sorted).to_dict() == {
        user: list(range(1, count + 1))
        for user, count in expected_counts.items()
        if count
    }
    assert result.merge(ratings).empty


def test_recommendations_handle_ties_negative_scores_and_few_candidates(spark):
    user_factors = {"all": [1.0], "zero": [0.0], "contrary": [-1.0], "plain": [2.0]}
    business_factors = {"d": [3.0], "c": [2.0], "b": [2.0], "a": [1.0]}
    profiles = [
        (kind, name, 1, 3.0, vector)
        for kind, factors in (("user", user_factors), ("business", business_factors))
        for name, vector in factors.items()
    ]
    rated = [
        *(("all", name) for name in business_factors),
        ("plain", "d"),
        ("contrary", "a"),
        *(("zero", n) for n in "bcd"),
    ]
    model = AlsModel(Profiles(create_df(spark, profiles, MODEL_SCHEMA)), rank=1)
    result = top_recommendations(
        model,
        create_df(spark, rated, "user_id string, business_id string"),
        n=2,
        slab_size=1,
    )
    assert collect_sorted_rows(result) == [
        ("contrary", 1, "b", -2.0),
        ("contrary", 2, "c", -2.0),
        ("plain", 1, "b", 4.0),
        ("plain", 2, "c", 4.0),
        ("zero", 1, "a", 0.0),
    ]


def test_stored_factors_reconstruct_training_ratings(spark, folder, train):
    factors = recommenders.als_factors(spark, folder).toPandas()
    pivoted = factors.pivot(
        index=["kind", "text_id"], columns="factor_no", values="factor_value"
    )
    ratings = train.ratings.toPandas()
    user_factors = pivoted.loc["user"].loc[ratings.user_id]
    business_factors = pivoted.loc["business"].loc[ratings.business_id]
    assert list(pivoted.columns) == list(range(20))
    predictions = (user_factors.to_numpy() * business_factors.to_numpy()).sum(axis=1)
    assert root_mean_square(predictions - ratings.stars) < 0.8 * ratings.stars.std()


def test_parameter_search_flags_lowest_test_rmse(spark, folder, train):
    results = sorted(recommenders.als_parameter_search(spark, folder).collect())
    assert [row[:3] for row in results] == [
        (1, 10, 0.1),
        (2, 10, 0.3),
        (3, 20, 0.1),
        (4, 20, 0.3),
    ]
    assert (
        results[0].train_rmse < results[1].train_rmse
        and results[2].train_rmse < results[3].train_rmse
    )
    assert [row.test_rmse for row in results if row.is_best] == [
        min(row.test_rmse for row in results)
    ]
    cold_start_count = sum(
        run_duckdb_sql(recommenders_sql.COLD_START_PAIRS, folder)[
            "test_rows"
        ].to_pylist()
    )
    ratings = train.ratings.toPandas()
    test = filter_valid_ratings(read_table(spark, folder, "test_ratings")).toPandas()
    assert {row.scored_rows for row in results} == {len(test) - cold_start_count}
    scored = test[
        test.user_id.isin(ratings.user_id) & test.business_id.isin(ratings.business_id)
    ]
    assert min(row.test_rmse for row in results) <= 0.9 * root_mean_square(
        scored.stars - ratings.stars.mean()
    )


def test_error_report_matches_prediction_error_histogram(spark, folder, train, model):
    scored = als_predict(
        model, filter_valid_ratings(read_table(spark, folder, "test_ratings"))
    ).toPandas()
    errors = (scored.stars - scored.prediction).abs().round(9)
    counts = np.bincount(errors.astype(int), minlength=5)
    expected = [
        approx((bucket, count, len(errors), root_mean_square(errors)))
        for bucket, count in enumerate(counts)
    ]
    assert collect_sorted_rows(recommenders.als_error_report(spark, folder)) == expected
    assert root_mean_square(errors) <= 0.9 * root_mean_square(
        scored.stars - train.ratings.toPandas().stars.mean()
    )


def test_comparison_reconciles_with_individual_error_reports(spark, folder):
    bands = (
        recommenders.recommender_comparison(spark, folder).toPandas().set_index("band")
    )
    overall_rmse = {
        "baseline_rmse": run_duckdb_sql(recommenders_sql.BASELINE_ERRORS, folder)[
            "rmse"
        ][0].as_py(),
        "user_cf_rmse": run_duckdb_sql(recommenders_sql.USER_CF_ERRORS, folder)["rmse"][
            0
        ].as_py(),
        "als_rmse": recommenders.als_error_report(spark, folder).first().rmse,
    }
    for name, expected in overall_rmse.items():
        assert np.sqrt(np.average(bands[name] ** 2, weights=bands.test_rows)) == approx(
            expected, abs=1e-5
        )
    assert set(bands.index) == {"none", "light", "heavy"}
    assert bands.als_rmse["heavy"] < bands.baseline_rmse["heavy"]
    assert bands.als_rmse["none"] == approx(bands.baseline_rmse["none"], abs=0.3)


def test_ranking_report_matches_reference_top_k_metrics(spark, folder, train, model):
    rated = train.ratings.toPandas().groupby("user_id").business_id.agg(set)
    stars = (
        filter_valid_ratings(read_table(spark, folder, "test_ratings"))
        .toPandas()
        .groupby(PAIR_KEYS)
        .stars.mean()
    )
    relevant_pairs = {
        (user, name)
        for user, name in stars[stars >= 4].index
        if user in rated and name not in rated[user]
    }
    scores = vectors(model, "user") @ vectors(model, "business").T
    report = recommenders.als_ranking_report(spark, folder).collect()
    assert sorted(row.user_id for row in report) == sorted(
        {user for user, _ in relevant_pairs}
    )
    for user, num_relevant, businesses, *metrics in report:
        recommended, top_scores = businesses.split(","), scores.loc[user].drop(
            list(rated[user])
        ).nlargest(10)
        assert scores.loc[user, list(filter(None, recommended))].tolist() == approx(
            top_scores.tolist(), abs=1e-5
        )
        hits = [
            rank
            for rank, business in enumerate(recommended, 1)
            if (user, business) in relevant_pairs
        ]
        dcg, idcg = (
            sum(1 / np.log2(rank + 1) for rank in ranks)
            for ranks in (hits, range(1, min(10, num_relevant) + 1))
        )
        assert num_relevant == sum(pair_user == user for pair_user, _ in relevant_pairs)
        assert metrics == approx(
            [len(hits), len(hits) / 10, len(hits) / num_relevant, dcg / idcg]
        )


def test_cli_writes_ranking_report(spark, tmp_path):
    (tmp_path / "train").write_text("u,b,s\nu,a,5\nv,a,4\nv,b,5\n")
    (tmp_path / "test").write_text("u,b,s\nu,b,5\nu,b,3\nu,a,5\nv,c,4\nnew,a,5\n")
    main(
        [
            "judge-als",
            f"{tmp_path}/train",
            f"{tmp_path}/test",
            f"{tmp_path}/out",
            "--iterations",
            "1",
        ]
    )
    assert (
        read_report_text(tmp_path / "out/report")
        == "Users = 2\nPrecision@10 = 0.05\nRecall@10 = 0.5\nNDCG@10 = 0.5\n"
    )
