"""Brute-force, single-process versions of the jobs, used as test oracles.

They read the raw tables with pyarrow and walk documents with the json
module, following the documented rules row by row. They are slow and meant
only for the small test tables.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def parse(text):
    if text is None:
        return None
    try:
        return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None


def to_int(x):
    """Lenient integer: numbers (truncated), numeric strings, booleans."""
    if x is None:
        return None
    if isinstance(x, bool):
        return int(x)
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return int(x) if math.isfinite(x) else None
    if isinstance(x, str):
        s = x.strip()
        if re.fullmatch(r"[+-]?\d+", s):
            return int(s)
        try:
            f = float(s)
            return int(f) if math.isfinite(f) else None
        except ValueError:
            return None
    return None


def to_str(x):
    if x is None or isinstance(x, (dict, list)):
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    return str(x)


def path(doc, *keys):
    cur = doc
    for k in keys:
        if isinstance(k, int):
            if not isinstance(cur, list) or k >= len(cur):
                return None
            cur = cur[k]
        else:
            if not isinstance(cur, dict):
                return None
            cur = cur.get(k)
        if cur is None:
            return None
    return cur


def arr(doc, *keys):
    x = path(doc, *keys)
    return x if isinstance(x, list) else None


def valid_detail(r):
    if r["http_status"] != 200 or r["payload"] is None:
        return None
    if not re.match(r"^\s*\{", r["payload"]):
        return None
    d = parse(r["payload"])
    if not isinstance(d, dict):
        return None
    if to_int(d.get("id")) != r["game_id"]:
        return None
    return d


def earliest_valid(docs):
    best = {}
    for r in docs:
        d = valid_detail(r)
        if d is None:
            continue
        k = (r["fetched_at"], r["fetch_id"])
        if r["game_id"] not in best or k < best[r["game_id"]][0]:
            best[r["game_id"]] = (k, r, d)
    return best


def land_game_details(root):
    lnd = earliest_valid(rows(root, "landing_docs"))
    box = earliest_valid(rows(root, "boxscore_docs"))
    out = {}
    for gid in lnd.keys() & box.keys():
        (_, lr, ld), (_, br, bd) = lnd[gid], box[gid]
        out[gid] = {"game_id": gid, "season": to_int(ld.get("season")), "game_type": to_int(ld.get("gameType")),
                    "home_team": to_str(path(ld, "homeTeam", "abbrev")),
                    "away_team": to_str(path(ld, "awayTeam", "abbrev")),
                    "home_score": to_int(path(ld, "homeTeam", "score")),
                    "away_score": to_int(path(ld, "awayTeam", "score")),
                    "game_state": to_str(ld.get("gameState")),
                    "loaded_at": max(lr["fetched_at"], br["fetched_at"]), "_l": ld, "_b": bd}
    return out


def silver_games(detail):
    out = {}
    for gid, r in detail.items():
        d = r["_l"]
        if to_int(d.get("gameType")) != 2 or to_str(d.get("gameState")) not in ("OFF", "FINAL"):
            continue
        home, away = to_str(path(d, "homeTeam", "abbrev")), to_str(path(d, "awayTeam", "abbrev"))
        if home is None or away is None:
            continue
        out[gid] = {"game_id": gid, "season": to_int(d.get("season")), "home_team": home, "away_team": away,
                    "home_score": to_int(path(d, "homeTeam", "score")),
                    "away_score": to_int(path(d, "awayTeam", "score")),
                    "home_sog": to_int(path(d, "homeTeam", "sog")), "away_sog": to_int(path(d, "awayTeam", "sog")),
                    "last_period_type": to_str(path(d, "periodDescriptor", "periodType")),
                    "venue": to_str(path(d, "venue", "default")), "game_state": to_str(d.get("gameState"))}
    return out


def silver_goals(detail, games):
    out = {}
    for gid in games:
        d = detail[gid]["_l"]
        for per in arr(d, "summary", "scoring") or []:
            period = to_int(path(per, "periodDescriptor", "number"))
            for g in arr(per, "goals") or []:
                eid = to_int(path(g, "eventId"))
                if eid is None or (gid, eid) in out:
                    continue
                out[(gid, eid)] = {"period": period, "team_abbrev": to_str(path(g, "teamAbbrev", "default")),
                                   "scorer_id": to_int(path(g, "playerId")),
                                   "assist1_id": to_int(path(g, "assists", 0, "playerId")),
                                   "assist2_id": to_int(path(g, "assists", 1, "playerId")),
                                   "strength": to_str(path(g, "strength")),
                                   "time_in_period": to_str(path(g, "timeInPeriod"))}
    return out


def silver_penalties(detail, games):
    out = []
    for gid in games:
        d = detail[gid]["_l"]
        for per in arr(d, "summary", "penalties") or []:
            for p in arr(per, "penalties") or []:
                out.append((gid, to_int(path(per, "periodDescriptor", "number")), to_str(path(p, "type")),
                            to_int(path(p, "duration")), to_str(path(p, "teamAbbrev", "default")),
                            to_int(path(p, "drawnBy", "sweaterNumber"))))
    return out


def roster(detail_row, groups):
    d = detail_row["_b"]
    for side_key, tag in (("homeTeam", "H"), ("awayTeam", "A")):
        team = to_str(path(d, side_key, "abbrev"))
        for g in groups:
            for e in arr(d, "playerByGameStats", side_key, g) or []:
                yield tag, team, g, e


def silver_skaters(detail, games):
    out = {}
    for gid in games:
        for tag, team, g, e in roster(detail[gid], ("forwards", "defense")):
            pid = to_int(path(e, "playerId"))
            if pid is None or (gid, pid) in out:
                continue
            out[(gid, pid)] = {"team_abbrev": team, "home_away": tag,
                               "goals": to_int(path(e, "goals")) or 0, "assists": to_int(path(e, "assists")) or 0,
                               "shots_on_goal": to_int(path(e, "sog")) or 0,
                               "plus_minus": to_int(path(e, "plusMinus")) or 0, "pim": to_int(path(e, "pim")) or 0,
                               "power_play_goals": to_int(path(e, "powerPlayGoals")) or 0,
                               "sweater_no": to_int(path(e, "sweaterNumber"))}
    return out


def shots_of(split):
    m = re.fullmatch(r"\s*(\d+)\s*/\s*(\d+)\s*", split) if isinstance(split, str) else None
    return int(m.group(2)) if m else None


def silver_goalies(detail, games):
    out = {}
    for gid in games:
        for tag, team, g, e in roster(detail[gid], ("goalies",)):
            pid = to_int(path(e, "playerId"))
            if pid is None or (gid, pid) in out:
                continue
            st = path(e, "starter")
            starter = st if isinstance(st, bool) else (True if st == 1 else False if st == 0 else None)
            out[(gid, pid)] = {"starter": starter, "saves": to_int(path(e, "saves")) or 0,
                               "shots_against": to_int(path(e, "shotsAgainst")) or 0,
                               "es_shots_against": shots_of(path(e, "evenStrengthShotsAgainst")),
                               "toi": to_str(path(e, "toi"))}
    return out


def silver_players(detail):
    cols = defaultdict(lambda: defaultdict(list))
    for gid, r in detail.items():
        for tag, team, g, e in roster(r, ("forwards", "defense", "goalies")):
            pid = to_int(path(e, "playerId"))
            if pid is None:
                continue
            full = to_str(path(e, "name", "default"))
            full = full.strip() if full is not None else None
            c = cols[pid]
            c["full_name"].append(full)
            c["last_name"].append(None if full is None else full.rsplit(" ", 1)[-1])
            c["first_name"].append(None if full is None or " " not in full else full.rsplit(" ", 1)[0])
            c["position"].append("G" if g == "goalies" else to_str(path(e, "position")))
            c["sweater_no"].append(to_int(path(e, "sweaterNumber")))

    def mx(v):
        v = [x for x in v if x is not None]
        return max(v) if v else None
    return {pid: {k: mx(v) for k, v in c.items()} for pid, c in cols.items()}


def team_season_summary(games):
    agg = defaultdict(lambda: defaultdict(int))
    for g in games.values():
        for team, gf, ga in ((g["home_team"], g["home_score"], g["away_score"]),
                             (g["away_team"], g["away_score"], g["home_score"])):
            a = agg[(team, g["season"])]
            a["games_played"] += 1
            if gf is not None and ga is not None:
                a["wins"] += gf > ga
                a["losses"] += gf < ga
                a["ot_losses"] += (gf < ga) and g["last_period_type"] in ("OT", "SO")
            a["goals_for"] += gf or 0
            a["goals_against"] += ga or 0
    return agg


def player_season_stats(games, skaters, players):
    agg = defaultdict(lambda: defaultdict(int))
    for (gid, pid), s in skaters.items():
        if pid not in players:
            continue
        a = agg[(pid, games[gid]["season"])]
        a["games_played"] += 1
        for k in ("goals", "assists", "shots_on_goal", "plus_minus", "pim", "power_play_goals"):
            a[k] += s[k]
    return agg
