"""Random games: Spark results against plain-Python versions of the same rules.

All games here are generated at random for the tests.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hardwood import schemas
from hardwood.operators.scoring import lead_changes, largest_leads
from hardwood.operators.staging import stage_plays

TYPES = ["Made Shot", "Missed Shot", "Rebound", "Turnover", "Foul", "Free Throw", "Substitution", "", "period"]
TRICODE = {0: "", 10: "HOM", 20: "AWY", None: None}


@st.composite
def games(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows, number = [], 0
    for aid in range(1, n + 1):
        number += draw(st.sampled_from([0, 1, 1, 2]))
        team = draw(st.sampled_from([0, 10, 20, 10, 20, None]))
        loc = draw(st.sampled_from(["h", "v", "", None])) if team in (0, None) else ("h" if team == 10 else "v")
        typ = draw(st.sampled_from(TYPES))
        desc = draw(st.sampled_from(["MISS x", "x", "BLOCK", "STEAL", "Steal x"]))
        home = draw(st.sampled_from(["", "", "0", "2", "10", "7", "21"]))
        away = draw(st.sampled_from(["", "", "0", "3", "12", "9"]))
        quarter = draw(st.integers(min_value=1, max_value=5))
        minute = draw(st.integers(min_value=0, max_value=11))
        rows.append((aid, number, quarter, minute, team, loc, typ, desc, home, away))
    return rows


def landed(spark, rows, game="0022400001"):
    data = [
        (game, num, aid, f"PT{mm:02d}M00.00S", q, team, TRICODE[team], 0, "", 0, 0, 0, "", 0,
         sh, sa, loc, desc, typ, "", 2 if typ == "Made Shot" else 0, "2024-25", "regular_season", "2024-11-01")
        for (aid, num, q, mm, team, loc, typ, desc, sh, sa) in rows
    ]
    return spark.createDataFrame(data, schemas.LANDED_PLAY_WITH_PATH)


def _repaired(typ, desc):
    if typ != "":
        return typ
    if any(m in desc for m in ("BLOCK", "Block", "BLK")):
        return "Block"
    if any(m in desc for m in ("STEAL", "Steal", "STL")):
        return "Steal"
    return ""


def _ahead(values, i, k):
    return values[i + k] if i + k < len(values) else None


def brute_flags(rows):
    """The possession rules applied row by row, with SQL NULL comparisons."""
    rows = sorted(rows, key=lambda r: (r[1], r[0]))

    def first_team(idx):
        shown = [r for r in rows if r[idx] not in ("0", "", None)]
        return min(shown, key=lambda r: (r[idx], r[1], r[0]))[4] if shown else None

    home, away = first_team(8), first_team(9)

    def eq(a, b):
        return None if a is None or b is None else a == b

    out = {}
    types = [_repaired(r[6], r[7]) for r in rows]
    oreb = []
    for i, r in enumerate(rows):
        prev_loc = rows[i - 1][5] if i else None
        prev_type = types[i - 1] if i else None
        prev_tri = TRICODE[rows[i - 1][4]] if i else None
        is_oreb = 0
        if types[i] == "Rebound" and eq(r[5], prev_loc):
            if prev_type == "Missed Shot" or (prev_type == "Free Throw" and prev_tri is not None):
                is_oreb = 1
        oreb.append(is_oreb)
    for i, r in enumerate(rows):
        team, loc, typ = r[4], r[5], types[i]
        if team == 0 and loc is not None:
            team = home if loc == "h" else away if loc == "v" else None
        n_type, n_loc = _ahead(types, i, 1), _ahead([x[5] for x in rows], i, 1)
        n2_type, n2_loc = _ahead(types, i, 2), _ahead([x[5] for x in rows], i, 2)
        n_oreb = oreb[i + 1] if i + 1 < len(rows) else None
        other_foul = n_type == "Foul" and eq(n_loc, loc) is False
        if typ == "Made Shot" and other_foul and n2_type == "Turnover" and eq(n2_loc, loc) is False:
            end = 1
        elif typ == "Made Shot" and other_foul:
            end = 0
        elif typ in ("Made Shot", "Turnover"):
            end = 1
        elif typ == "Missed Shot" and n_oreb == 0:
            end = 1
        elif typ == "Free Throw":
            if n_type in ("Turnover", "Made Shot", "Missed Shot") and eq(n_loc, loc):
                end = 0
            elif n_oreb == 0 and n_type is not None and n_type not in ("Free Throw", "Substitution"):
                end = 1
            else:
                end = 0
        else:
            end = 0
        clutch = 1 if r[2] == 4 and r[3] < 5 else 0
        out[r[0]] = (team, oreb[i], 1 if eq(team, home) else 0, clutch, end)
    return out


def brute_margins(rows):
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    scored = [int(r[8]) - int(r[9]) for r in rows if r[8] not in ("", None) and r[9] not in ("", None)]
    if not scored:
        return None
    changes, ties, last_sign, prev = 0, 0, None, None
    for m in scored:
        sign = (m > 0) - (m < 0)
        if sign != 0 and last_sign is not None and sign != last_sign:
            changes += 1
        if m == 0 and prev is not None and prev != 0:
            ties += 1
        if sign != 0:
            last_sign = sign
        prev = m
    return changes, ties, max(max(scored), 0), max(max(-m for m in scored), 0)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=games())
def test_lead_changes_and_leads_match_brute_force(spark, rows):
    stg = stage_plays(landed(spark, rows))
    expected = brute_margins(rows)
    lc = lead_changes(stg).collect()
    ll = largest_leads(stg).collect()
    if expected is None:
        assert lc == [] and ll == []
        return
    assert (lc[0]["lead_changes"], lc[0]["times_tied"]) == expected[:2]
    assert (ll[0]["home_largest_lead"], ll[0]["away_largest_lead"]) == expected[2:]
