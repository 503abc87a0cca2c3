"""Check that approximate and model-based jobs meet their error bounds or beat simple baselines."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from panewright.operators import joins
from panewright.plans import shared_sql as sql
from panewright.plans.game.activity import active_players_approx
from panewright.plans.game.ratings import player_strength, team_ratings
from panewright.plans.game.styles import player_styles
from panewright.plans.game.win_model import battle_win_model
from panewright.plans.retail.lateness import arrival_delay_quantiles
from panewright.plans.retail.models import price_response, store_profit_forecast
from panewright.plans.retail.sketches import (
    distinct_products_approx,
    hot_products_approx,
)
from panewright.streaming.options import Mode
from tests import brute_force
from tests.builders import (
    at,
    battle,
    encode_csv_line,
    odd_tables,
    sale_line,
    write_table,
)
from tests.support import (
    Deployment,
    assert_rows_equal,
    data_dir,
    in_order,
    plain,
    to_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["odd rows", "shared tables"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd rows" else data_dir("sf0.1")


def assert_counts_close(estimates, exact):
    estimates, exact = to_sorted_rows(estimates), to_sorted_rows(exact)
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimates, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_active_players_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT ws, we, count(*) // 2, count(DISTINCT nullif(id, '')) FROM (
            SELECT ws, we, unnest([player_id, loser_id]) AS id
            FROM {sql.windows(sql.LIVE_BATTLES, 300, 100)})
        GROUP BY ALL"""
    assert_counts_close(
        active_players_approx(spark, str(folder)), run_sql(exact_sql, folder)
    )


def test_distinct_products_are_within_five_percent_at_every_grain(spark, folder):
    exact_sql = f"""
        SELECT if(ws IS NULL, if(store_id IS NULL, 'all', 'store'),
                if(store_id IS NULL, 'hour', 'store_hour')),
            store_id, ws, count(*), count(DISTINCT product_id)
        FROM {sql.windows(sql.ARCHIVED_SALES, 3600)}
        WHERE store_id IS NOT NULL AND product_id <> '' GROUP BY CUBE (store_id, ws)"""
    assert_counts_close(
        distinct_products_approx(spark, str(folder)), run_sql(exact_sql, folder)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    counts = {
        "hot": 20_000,
        "": 600,
        "cool": 479,
        **{f"P{i}": 1 for i in range(38_921)},
    }
    products = np.random.default_rng(0).permutation(
        [p for p in counts for _ in range(counts[p])]
    )
    rows = [(0, at(0), "S", "X", product) for product in [*products.tolist(), None]]
    write_table(tmp_path, "store_history", rows)
    heavy_hitters = {
        row.product_id: row
        for row in hot_products_approx(spark, str(tmp_path)).collect()
    }
    assert set(heavy_hitters) == {"hot", ""}
    for product, row in heavy_hitters.items():
        assert row.window_rows == 60_000
        assert abs(row.estimated_rows - counts[product]) <= 0.002 * 60_000


def test_delay_quantiles_are_observed_values_within_rank_error_bound(spark, folder):
    exact_sql = f"""
        SELECT store_location, ws, list_sort(list(t - e))
        FROM {sql.windows(sql.drop_nulls(sql.LIVE_SALES, "e"), 300)} GROUP BY ALL"""
    delays_by_group = {
        (city, start): delays
        for city, start, delays in to_sorted_rows(run_sql(exact_sql, folder))
    }
    for city, start, n, *estimates, max_delay in to_sorted_rows(
        arrival_delay_quantiles(spark, str(folder))
    ):
        delays = delays_by_group.pop((city, start))
        assert (n, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert min_rank - 0.002 * n - 1 <= quantile * n <= max_rank + 0.002 * n + 1
    assert not delays_by_group


def archived_matchups(*column_indices: int) -> list[tuple]:
    rows = odd_tables()["battle_history"]
    return brute_force.filter_valid_matchups(
        tuple(row[index] for index in column_indices) for row in rows
    )


@pytest.mark.parametrize(
    "updates, broadcast_limit", [(20, joins.MAX_BROADCAST_BYTES), (3, 0)]
)
def test_player_strength_matches_reference_implementation(
    spark, odd_dir, monkeypatch, updates, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    expected = brute_force.fit_player_strengths(archived_matchups(3, 10), updates)
    assert_rows_equal(
        to_sorted_rows(player_strength(spark, str(odd_dir), updates)),
        in_order(expected),
    )


def test_team_ratings_match_reference_implementation(spark, folder):
    battles = run_sql(
        "SELECT team_id, loser_team_id, arrival_ts FROM battle_history", folder
    )
    expected = brute_force.hourly_ratings(
        brute_force.filter_valid_matchups(to_sorted_rows(battles))
    )
    assert_rows_equal(
        to_sorted_rows(team_ratings(spark, str(folder))), in_order(expected)
    )


def test_constant_demand_has_exactly_zero_elasticity(spark, tmp_path):
    rows = [(i, at(0), "S", "X", "steady", "T", 7, 1, 10 + i) for i in range(30)]
    rows += [(i, at(0), "S", "X", "one price", "T", 1 + i, 1, 10) for i in range(30)]
    write_table(tmp_path, "store_history", rows)
    fits = to_sorted_rows(price_response(spark, str(tmp_path)))
    assert fits == [("steady", 30, 0.0, pytest.approx(math.log(7)))]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_value_and_global_median_baselines(spark, scale):
    windows = plain(store_profit_forecast(spark, str(data_dir(scale)))).to_pandas()
    windows = windows.sort_values("window_start")
    previous_profit = windows.groupby("store_id").profit.shift().fillna(0)
    # Also compare without outliers, so rare sales of billions of units cannot decide the result.
    is_inlier = (windows.profit.abs() < 1e7) & (previous_profit.abs() < 1e7)
    for baseline in (previous_profit, windows.profit.median()):
        error_reduction = (windows.profit - baseline).abs() - (
            windows.profit - windows.forecast
        ).abs()
        assert error_reduction.mean() > 0
        assert error_reduction[is_inlier].mean() > 0


def test_forecast_has_no_leakage_from_current_or_future_windows(spark, tmp_path):
    def run_forecast(name: str, profits: list[int]) -> list[tuple]:
        job = Deployment(spark, tmp_path / name, "store_profit_forecast")
        live_rows = [
            (i, at(100 * i), sale_line("new store", p)) for i, p in enumerate(profits)
        ]
        job.feed("store_history", odd_tables()["store_history"]).feed(
            "store_messages", live_rows
        )
        return to_sorted_rows(job.run(Mode.BATCH).select("window_start", "forecast"))

    steady = run_forecast("calm", [5] * 7)
    spiked = run_forecast("wild", [5] * 4 + [900] * 3)
    assert steady[:5] == spiked[:5]
    assert steady[6] < spiked[6]
    assert all(math.isfinite(forecast) for _, forecast in spiked)


def test_win_model_beats_higher_rank_baseline(spark):
    source_dir = data_dir("sf0.01")
    baseline_sql = f"""
        SELECT count(*), avg(-ln(0.5 + 0.2 * sign(lead))) FROM (
            SELECT DISTINCT seq, winner_rank - loser_rank AS lead
            FROM {sql.LIVE_BATTLES} WHERE {sql.are_distinct_ids("player_id", "loser_id")})"""
    ((n_battles, baseline_loss),) = to_sorted_rows(run_sql(baseline_sql, source_dir))
    predictions = battle_win_model(spark, str(source_dir)).toPandas()
    assert len(predictions) == predictions.seq.nunique() == n_battles
    log_loss = -np.log(
        predictions.p_a_wins.where(predictions.a_won, 1 - predictions.p_a_wins)
    ).mean()
    assert log_loss < baseline_loss - 0.05


def test_win_model_has_no_label_leakage_and_is_reused_after_restart(spark, tmp_path):
    job = Deployment(spark, tmp_path, "battle_win_model")
    a_wins = battle("A", "B")
    b_wins = (a_wins[0], *a_wins[8:15], *a_wins[1:8], a_wins[15])
    job.feed("battle_history", [(i, at(0), *a_wins) for i in range(50)] + [(50, at(0))])
    job.feed("battle_messages", [(1, at(0), encode_csv_line(a_wins))]).run(
        Mode.CATCH_UP
    )
    job.feed("battle_history", [(100 + i, at(0), *b_wins) for i in range(500)])
    unseen_players_line = b"G2,Y,Yu,T8,Elks,Net,5,Z1,X,Xi,T9,Foxes,Awl,5,Z1,15"
    live_rows = [
        (1, at(0), encode_csv_line(a_wins)),
        (2, at(0), encode_csv_line(b_wins)),
        (3, at(0), unseen_players_line),
    ]
    original, swapped, unseen = to_sorted_rows(
        job.feed("battle_messages", live_rows).run()
    )
    assert (original[1:4], swapped[1:4]) == (("A", "B", True), ("A", "B", False))
    assert 0.5 < original[4] == swapped[4] < 1
    assert unseen == (3, "X", "Y", False, 0.5)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_style_clusters_converge_and_beat_single_feature_quartiles(spark, scale):
    required_columns = (
        "player_id",
        "winner_rank",
        "winner_map",
        "loser_map",
        "battle_time",
    )
    features_sql = f"""
        SELECT player_id, count(*), avg(battle_time), avg(winner_rank),
            avg((winner_map <> loser_map)::INT)
        FROM {sql.drop_nulls("battle_history", *required_columns)} GROUP BY ALL HAVING count(*) >= 5"""
    players = to_sorted_rows(player_styles(spark, str(data_dir(scale))))
    assert_rows_equal(
        [row[:-1] for row in players],
        to_sorted_rows(run_sql(features_sql, data_dir(scale))),
    )
    points, styles = np.array([row[2:5] for row in players]), np.array(
        [row[5] for row in players]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels: np.ndarray) -> float:
        return np.choose(labels, compute_squared_distances(labels).T).sum()

    assert set(styles) == {0, 1, 2, 3}
    assert (compute_squared_distances(styles).argmin(axis=1) == styles).mean() >= 0.98
    quartiles = points.argsort(axis=0).argsort(axis=0) * 4 // len(points)
    assert compute_inertia(styles) < min(map(compute_inertia, quartiles.T))


def test_players_with_identical_features_share_one_style(spark, tmp_path):
    write_table(
        tmp_path,
        "battle_history",
        [(0, at(0), *battle(name)) for name in "AB" * 5 + "C"],
    )
    players = to_sorted_rows(player_styles(spark, str(tmp_path)))
    assert players == [("A", 5, 15.0, 5.0, 0.0, 0), ("B", 5, 15.0, 5.0, 0.0, 0)]
