"""Hiding small groups of a report, against the same rules applied one cell at a time; all groups are made up."""

import random

import pytest

from scoreloom.operators.publication import publishable_equity_gap

SCHEMA = "school_name string, cohort_year long, race_ethnicity string, race_avg_total_score double, score_gap_vs_school_average double, students_in_group long"


def _hidden(cells, least=10):
    """Round in which each cell is hidden, and the totals that stay unsafe."""
    hidden = {c: 0 for c, n in cells.items() if n < least}
    totals = {}
    for school, year, race in cells:
        totals.setdefault(("school", school, year), []).append((school, year, race))
        totals.setdefault(("race", race, year), []).append((school, year, race))

    def unsafe(members):
        held = [cells[c] for c in members if c in hidden]
        return len(held) == 1 or 1 <= sum(held) < least

    def rank(cell):
        return cells[cell], *((part is not None, part or "") for part in (cell[2], cell[0]))

    number = 0
    while True:
        number += 1
        shown = [[c for c in members if c not in hidden] for members in totals.values() if unsafe(members)]
        chosen = {min(left, key=rank) for left in shown if left}
        if not chosen:
            return hidden, {t for t, members in totals.items() if unsafe(members)}
        hidden |= dict.fromkeys(chosen, number)


@pytest.mark.parametrize("seed", range(2))
def test_small_groups_stay_hidden(spark, seed):
    rng = random.Random(seed)
    keys = [(s, y, r) for s in (None, "Ash", "Elm", "Éire", "ash") for y in (None, 2024) for r in ("Asian", "White", "Other", None) if rng.random() < 0.85]
    cells = {k: rng.choice((1, 4, 9, 10, 11, 11, 30, 80)) for k in keys}
    rows = [(*k, 1000.5, -2.25, n) for k, n in cells.items()]
    hidden, unsafe = _hidden(cells)
    got = publishable_equity_gap(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(cells)
    for r in got:
        cell = (r.school_name, r.cohort_year, r.race_ethnicity)
        assert r.hidden_in_round == hidden.get(cell)
        assert tuple(r)[4:7] == ((None,) * 3 if cell in hidden else (cells[cell], 1000.5, -2.25))
        assert r.school_total_safe == (("school", *cell[:2]) not in unsafe)
        assert r.race_total_safe == (("race", cell[2], cell[1]) not in unsafe)
    assert max(hidden.values()) > 0


def test_nothing_to_publish(spark):
    assert publishable_equity_gap(spark.createDataFrame([], SCHEMA)).count() == 0
