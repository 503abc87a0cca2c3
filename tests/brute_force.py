"""Brute-force reference implementations used to verify the library's results."""

import math
from collections import Counter, defaultdict

from panewright.operators.triggers import Trigger
from tests.builders import SECOND


def replay_window(
    rows: list, trigger: Trigger, window_end: float, allowed_lateness: int = 0
) -> list[tuple]:
    """Replay (arrival, seq, value) rows through a trigger using a simulated clock.

    Returns (index, reason, time, rows, total, running rows, running total) per pane.
    """
    panes, pending, emitted = [], [], []
    expiry = window_end + allowed_lateness * SECOND

    def fire(reason: str, fire_time: int) -> None:
        values = [value for _, _, value in pending]
        emitted.extend(values)
        panes.append(
            (
                len(panes),
                reason,
                fire_time,
                len(values),
                sum(values),
                len(emitted),
                sum(emitted),
            )
        )
        pending.clear()

    def get_deadline() -> float:
        return pending[0][0] + trigger.delay * SECOND if trigger.delay else math.inf

    def advance_clock(now: float) -> None:
        if pending and get_deadline() <= now and get_deadline() < window_end:
            if not trigger.require_both or len(pending) >= trigger.count:
                fire("delay", get_deadline())
        if pending and pending[0][0] < window_end <= now:
            fire("close", window_end)
        if pending and expiry <= now:
            fire("expiry", expiry)

    for row in sorted(rows):
        now = row[0]
        advance_clock(now)
        if now < expiry:
            pending.append(row)
            if now >= window_end:
                if len(pending) == trigger.late_count:
                    fire("late_count", now)
            elif trigger.count and len(pending) >= trigger.count:
                if not trigger.require_both or now >= get_deadline():
                    fire("count", now)
    advance_clock(math.inf)
    return panes[:1] if trigger.once else panes


def split_sessions(rows: list[tuple], gap: int) -> list[list[tuple]]:
    """Sessionize (timestamp, ...) rows, splitting after at least `gap` seconds of inactivity."""
    sessions = []
    for row in sorted(rows):
        if not sessions or row[0] - sessions[-1][-1][0] >= gap * SECOND:
            sessions.append([])
        sessions[-1].append(row)
    return sessions


def filter_valid_matchups(pairs) -> list[tuple]:
    """Return the (winner, loser, ...) tuples whose winner and loser are non-empty and distinct."""
    return [pair for pair in pairs if pair[0] and pair[1] and pair[0] != pair[1]]


def fit_player_strengths(pairs: list[tuple], n_iterations: int) -> list[tuple]:
    """Return (player, wins, losses, Bradley-Terry strength) from (winner, loser) pairs."""
    wins, losses = (Counter(pair[side] for pair in pairs) for side in (0, 1))
    strengths = dict.fromkeys([*wins, *losses], 1.0)
    for _ in range(n_iterations):
        denominators = {
            player: 2 / (strength + 1) for player, strength in strengths.items()
        }
        for pair in pairs:
            for player in pair:
                denominators[player] += 1 / (strengths[pair[0]] + strengths[pair[1]])
        strengths = {
            player: (wins[player] + 1) / denominators[player] for player in strengths
        }
    return [
        (player, wins[player], losses[player], strength)
        for player, strength in strengths.items()
    ]


def hourly_ratings(battles: list[tuple]) -> list[tuple]:
    """Return (team, hour, wins, losses, Elo rating) from (winner, loser, arrival) battles."""
    sides_by_hour = defaultdict(list)
    ratings = defaultdict(lambda: 1500.0)
    results = []
    for winner, loser, arrival in battles:
        sides_by_hour[arrival - arrival % (3600 * SECOND)] += [
            (winner, loser, 1),
            (loser, winner, 0),
        ]
    for hour, sides in sorted(sides_by_hour.items()):
        outcomes_by_team = defaultdict(list)
        for team, opponent, score in sides:
            expected = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            outcomes_by_team[team].append((score, expected))
        for team, outcomes in outcomes_by_team.items():
            ratings[team] += (
                32
                * sum(score - expected for score, expected in outcomes)
                / len(outcomes)
            )
            wins = sum(score for score, _ in outcomes)
            results.append((team, hour, wins, len(outcomes) - wins, ratings[team]))
    return results
