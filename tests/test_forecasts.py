"""Ratings and title chances against exact calculations on small invented seasons."""

import os
from itertools import product

import numpy as np
import pytest

from pitchside import jobs
from pitchside.plans import forecasts

COLUMNS = ("match_id long, competition_id long, season_year long, stage string, status string, home_team_id long, away_team_id long, "
           "home_score_full long, away_score_full long")


def season(spark, *matches, year=2024, first=0):
    rows = [(first + i, 1, year, "REGULAR_SEASON", "FINISHED" if score else "TIMED", h, a, *(score or (None, None))) for i, (h, a, score) in enumerate(matches)]
    return spark.createDataFrame(rows, COLUMNS)


def test_ratings_solve_each_group(spark):
    matches = season(spark, (1, 2, (3, 0)), (2, 3, (1, 1)), (3, 1, (0, 2)), (3, 1, (0, 2)), (8, 9, (1, 0)), (7, 7, (9, 0)), (1, 8, None))
    got = {r.team_id: r for r in forecasts.team_strength(matches).collect()}
    assert {t: (r.group_id, r.matches) for t, r in got.items()} == {1: (1, 3), 2: (1, 2), 3: (1, 3), 8: (8, 2 - 1), 9: (8, 1)}
    system = np.array([[3, -1, -2], [-1, 2, -1], [-2, -1, 3], [1, 1, 1]])
    expected = np.linalg.lstsq(system, np.array([7, -3, -4, 300]), rcond=None)[0]
    assert [got[t].rating for t in (1, 2, 3)] == pytest.approx(expected)
    assert (got[8].rating, got[9].rating) == pytest.approx((100.5, 99.5))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_balance_on_stored_seasons(spark, data_root, scale):
    """Each rating is the mean of the opponents' ratings plus the goal difference."""
    root = os.path.join(data_root, scale)
    rating = {(r.season_year, r.team_id): r for r in jobs.team_strength(spark, root).collect()}
    means, groups = {}, {}
    for m in jobs.fct_matches(spark, root).collect():
        scores, teams = (m.home_score_full, m.away_score_full), (m.home_team_id, m.away_team_id)
        if m.status == "FINISHED" and None not in (*scores, *teams, m.season_year) and teams[0] != teams[1]:
            for me, you in ((0, 1), (1, 0)):
                means.setdefault((m.season_year, teams[me]), []).append(rating[m.season_year, teams[you]].rating + scores[me] - scores[you])
                assert rating[m.season_year, teams[0]].group_id == rating[m.season_year, teams[1]].group_id
    assert means.keys() == rating.keys()
    for key, values in means.items():
        assert rating[key].rating == pytest.approx(np.mean(values), abs=1e-6) and rating[key].matches == len(values)
        groups.setdefault((key[0], rating[key].group_id), []).append(rating[key].rating)
    assert all(np.mean(g) == pytest.approx(100) for g in groups.values())


def test_title_chances_equal_all_ways_to_end(spark):
    open_matches = [(1, 2), (3, 1), (2, 3), (4, 1)]
    played = season(spark, (1, 2, (1, 0)), (2, 3, (2, 0)), (3, 4, (0, 0)), (4, 2, (0, 1)))
    earlier = season(spark, (1, 2, (1, 0)), year=2023, first=50)
    rows = played.unionByName(season(spark, *[(*m, None) for m in open_matches], first=10)).unionByName(earlier)
    # Of five played matches three were home wins, one a draw and one an away win.
    expected = dict.fromkeys((1, 2, 3, 4), 0)
    for ends in product("HDA", repeat=4):
        points = {1: 3, 2: 6, 3: 1, 4: 1}
        for (home, away), end in zip(open_matches, ends):
            points[home] += {"H": 3, "D": 1, "A": 0}[end]
            points[away] += {"H": 0, "D": 1, "A": 3}[end]
        top = [t for t, p in points.items() if p == max(points.values())]
        for team in top:
            expected[team] += np.prod([{"H": .6, "D": .2, "A": .2}[e] for e in ends]) / len(top)
    got = forecasts.season_forecast(rows).collect()
    assert {(r.season_year, r.team_id): (r.points, r.open_matches) for r in got} == {(2024, 1): (3, 3), (2024, 2): (6, 2), (2024, 3): (1, 2), (2024, 4): (1, 1)}
    assert {r.team_id: r.title_chance for r in got} == pytest.approx(expected, abs=0.015)


def test_no_match_gives_no_rows(spark):
    none = season(spark, (1, 2, None)).limit(0)
    assert forecasts.team_strength(none).isEmpty() and forecasts.season_forecast(none).isEmpty()


def test_without_played_matches_all_ends_are_alike(spark):
    got = forecasts.season_forecast(season(spark, (1, 2, None))).collect()
    assert [r.title_chance for r in got] == pytest.approx([0.5, 0.5], abs=0.015)
