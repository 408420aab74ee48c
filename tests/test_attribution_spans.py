"""For which look-back windows a sale counts, on made-up clients."""

from __future__ import annotations

from adfunnel.operators.attribution import MIN_GAP, NEAREST_PRIOR, attribution_spans
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.matching import matched_leads
from test_journeys import ads, leads, purchases


def test_a_lead_sent_with_two_days_changes_its_purchase(spark):
    ran = ads(spark, ("2023-01-01", "101", "1", "2023-01-02"), ("2023-01-10", "101", "1", "2023-01-11"))
    came = leads(spark, ("2023-01-01", "L1", "yandex", "101", "C1", "2023-01-01"), ("2023-01-10", "L1", "yandex", "101", "C1", "2023-01-10"))
    bought = purchases(
        spark,
        ("2023-01-05", "P1", "C1", "10", "2023-01-05"),
        ("2023-01-10", "P2", "C1", "20", "2023-01-10"),
        ("2023-01-12", "P3", "C1", "30", "2023-01-12"),
        ("2023-03-01", "P4", "C1", "40", "2023-03-01"),
    )
    matched = matched_leads(ran, clean_leads(came))

    def spans(mode):
        return sorted(tuple(r) for r in attribution_spans(matched, bought, 30, mode).select("purchase_id", "from_days", "until_days").collect())

    assert spans(NEAREST_PRIOR) == [("P1", 4, 31), ("P2", 0, 4)]
    assert spans(MIN_GAP) == [("P2", 0, 31)]
