"""The column rules against direct Python statements of them, over generated strings."""

from __future__ import annotations

import datetime
import random
import re

import pytest

from edrlens.functions import (
    is_success_code,
    is_successful_reply,
    is_valid_int,
    mime_base,
    normalize_mime,
    parse_text_time,
    url_domain,
)

ALPHABET = ['/', '/', ';', '"', ' ', 'A', 'a', 'b', '.', ':', '?', '=', '0', '2', '9', '+', '-', 'é']


def generated(seed: int, n: int = 3000) -> list[str]:
    rng = random.Random(seed)
    out = ["", "/", "//", "///", ";", '"', '""', "+", "-"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))))
    return out


def domain_rule(url: str) -> str:
    pieces = url.split("/")
    return pieces[2] if len(pieces) > 2 else ""


def base_rule(ct: str) -> str:
    return ct.lower().split(";", 1)[0]


def type_rule(ct: str) -> str:
    b = base_rule(ct)
    if b.startswith('"'):
        b = b[1:]
    if b.endswith('"'):
        b = b[:-1]
    return b


def int_rule(code: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", code, flags=re.ASCII) is not None and -(2**31) <= int(code) < 2**31


def success_rule(code: str) -> bool:
    return int_rule(code) and 200 <= int(code) < 300


def hit_rule(code: str) -> bool:
    return re.fullmatch(r"2[0-9][0-9]", code, flags=re.ASCII) is not None


@pytest.mark.parametrize("seed", [1, 2])
def test_text_rules_match_their_statements(spark, seed):
    values = generated(seed)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        "v",
        url_domain("v").alias("d"),
        mime_base("v").alias("b"),
        normalize_mime("v").alias("t"),
        is_valid_int("v").alias("i"),
        is_success_code("v").alias("s"),
        is_successful_reply("v").alias("h"),
    ).collect()
    for r in got:
        assert r.d == domain_rule(r.v), r.v
        assert r.b == base_rule(r.v), r.v
        assert r.t == type_rule(r.v), r.v
        assert r.i == int_rule(r.v), r.v
        assert r.s == success_rule(r.v), r.v
        assert bool(r.h) == hit_rule(r.v), r.v


def test_codes_near_the_32_bit_limits(spark):
    codes = ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0000000200", "00299", "0300"]
    got = dict(spark.createDataFrame([(c,) for c in codes], "v string").select("v", is_valid_int("v")).collect())
    assert got == {c: int_rule(c) for c in codes}


def test_text_times_match_strptime(spark):
    rng = random.Random(3)
    values = []
    for _ in range(2000):
        m, d, y = rng.randint(0, 13), rng.randint(0, 32), rng.randint(1999, 2030)
        hh, mm, ss = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        pad = rng.random() < 0.9
        fmt = "{:02d}/{:02d}/{:04d} {:02d}:{:02d}:{:02d}" if pad else "{}/{}/{} {}:{:02d}:{:02d}"
        values.append(fmt.format(m, d, y, hh, mm, ss))

    def rule(s: str):
        if re.fullmatch(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}", s) is None:
            return None
        try:
            return datetime.datetime.strptime(s, "%m/%d/%Y %H:%M:%S")
        except ValueError:
            return None

    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", parse_text_time("v").alias("t")).collect()
    for r in got:
        assert r.t == rule(r.v), r.v


def top_sets_rule(rows, n):
    """Per group and measure, the members whose dense rank (largest first, NULL last) is <= n."""
    groups = {}
    for g, m, *vals in rows:
        groups.setdefault(g, []).append((m, vals))
    out = {}
    for g, members in groups.items():
        sets = []
        for i in range(len(members[0][1])):
            values = sorted({v[i] for _, v in members if v[i] is not None}, reverse=True)
            rank = {v: k + 1 for k, v in enumerate(values)}
            null_rank = len(values) + 1
            chosen = {
                m for m, v in members
                if m is not None and (rank[v[i]] if v[i] is not None else null_rank) <= n
            }
            sets.append(sorted(chosen))
        out[g] = tuple(sets)
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_top_n_forms_match_a_direct_ranking(spark, seed):
    from edrlens.operators import join_rankings, top_n_members, top_n_members_fused, top_n_members_stacked

    rng = random.Random(seed)
    rows = []
    for g in range(6):
        for m in range(rng.randint(1, 40)):
            member = None if rng.random() < 0.05 else f"m{m}"
            vals = [None if rng.random() < 0.1 else rng.randint(0, 8) for _ in range(3)]
            rows.append((g, member, *vals))
    df = spark.createDataFrame(rows, "g int, m string, a bigint, b bigint, c bigint")
    want = top_sets_rule(rows, 3)
    measures = ["a", "b", "c"]
    stacked = {r[0]: tuple(r[1:]) for r in top_n_members_stacked(df, ["g"], "m", measures, 3).collect()}
    fused = {r[0]: tuple(r[1:]) for r in top_n_members_fused(df, ["g"], "m", measures, 3).collect()}
    branched = join_rankings([top_n_members(df, ["g"], "m", x, 3) for x in measures], ["g"])
    joined = {r[0]: tuple(r[1:]) for r in branched.collect()}
    assert stacked == want and fused == want and joined == want
