"""Name search ignores case, accents and spacing: checked against a brute-force scan of the
roster with Python's own Unicode tables."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
import pytest

from feed_tables import data_root
from courtside import jobs
from courtside.plans.players import normalize_name


def brute_force(roster: pd.DataFrame, query: str) -> set[int]:
    def norm(text):
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
        return " ".join(text.casefold().split())
    q = norm(query)
    return {int(r.PERSON_ID) for r in roster.itertuples() if q in norm(r.DISPLAY_FIRST_LAST)}


def test_normalize_name_folds_case_accents_and_space():
    assert normalize_name("  José   ÁLVAREZ ") == "jose alvarez"
    assert normalize_name("Straße") == "strasse"
    assert normalize_name(None) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", ["", "a", "  E ", "ö", "ANN", "zz-no-such-name"])
def test_player_search_matches_brute_force(spark, scale, query):
    tables_dir = os.path.join(data_root(), scale)
    roster = pd.read_parquet(os.path.join(tables_dir, "roster.parquet"))
    got = {r.person_id for r in jobs.player_search(spark, tables_dir, query).collect()}
    assert got == brute_force(roster, query)


def test_player_search_accent_and_case_of_query_do_not_matter(spark):
    tables_dir = os.path.join(data_root(), "odd")
    roster = pd.read_parquet(os.path.join(tables_dir, "roster.parquet"))
    accented = [n for n in roster.DISPLAY_FIRST_LAST if normalize_name(n) != n.lower()]
    name = (accented or list(roster.DISPLAY_FIRST_LAST))[0]
    plain = normalize_name(name).upper()
    a = {r.person_id for r in jobs.player_search(spark, tables_dir, name).collect()}
    b = {r.person_id for r in jobs.player_search(spark, tables_dir, plain).collect()}
    assert a == b and a
