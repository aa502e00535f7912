from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

from tests.support import read_input, collect_sorted_rows
from zonecast.plans import tables
from zonecast.sources.tables import FORECASTS


def test_maps_each_variant_to_the_most_frequent_spelling(spark, data_dir):
    variants_by_key = defaultdict(Counter)
    for _, _, text, _, _ in read_input(data_dir, FORECASTS):
        if text and text.strip(" "):
            normalized = unicodedata.normalize("NFD", text.strip(" ").lower())
            variants_by_key[
                "".join(char for char in normalized if not unicodedata.combining(char))
            ][text] += 1
    expected = []
    for variant_counts in variants_by_key.values():
        canonical = min(variant_counts, key=lambda text: (-variant_counts[text], text))
        expected += [
            (text, canonical, n)
            for text, n in variant_counts.items()
            if text != canonical
        ]

    assert collect_sorted_rows(tables.conditions_spellings(spark, data_dir)) == sorted(
        expected
    )
