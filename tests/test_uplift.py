"""Tests for bonus uplift estimates, using synthetic merchant spend with a known treatment effect."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tablekeeper.plans.rewards.queries import campaign_spend_uplift, pilot_spend_uplift
from tests.building import NOW

DAY = datetime(2021, 1, 13)


def numbered(purchases):
    return [
        (i, merchant, Decimal(amount), timestamp)
        for i, (merchant, amount, timestamp) in enumerate(purchases)
    ]


def award(merchant, invoice_date):
    return {
        "customer_number": merchant,
        "merchant_id": merchant,
        "invoice_date": invoice_date,
        "point_status": "A",
    }


@pytest.mark.parametrize("effect", [0, 400])
def test_uplift_recovers_effect_with_new_accounts_and_reused_controls(
    spark, tables, effect
):
    rng = random.Random(1)
    customers = []
    purchases = []
    awards = []
    for merchant in range(900):
        is_treated = merchant % 3 == 0
        award_week = rng.randrange(3)
        first_week = rng.choice([-6, -1, 0])
        baseline_spend = rng.randrange(600, 900) + 60 * is_treated * (first_week < 0)
        customers.append((merchant, DAY + timedelta(weeks=first_week)))
        for week in range(first_week, 8):
            amount = (
                baseline_spend
                + rng.randrange(-20, 20)
                + effect // 4 * (is_treated and week > award_week)
            )
            purchases.append((merchant, amount, DAY + timedelta(weeks=week)))
        awards += [award(merchant, DAY + timedelta(weeks=award_week))] * is_treated
    excluded_awards = [
        award(1000, None),
        award(1001, NOW - timedelta(3)),
        award(1002, DAY - timedelta(300)),
    ]
    folder = tables(
        customers=customers,
        contacts=[(merchant, merchant) for merchant, _ in customers],
        invoices=numbered(purchases),
        award_tracker=awards * 2 + excluded_awards,
    )
    (overall,) = (
        campaign_spend_uplift(spark, folder).filter("award_month IS NULL").collect()
    )
    assert overall[1:7] == (303, 1, 1, 1, 300, 600) and overall.caution is None
    assert abs(overall.uplift_per_merchant - effect) < 3 * overall.standard_error < 40


def test_uplift_is_not_confounded_by_award_day_spend(spark, tables):
    rng, purchases, awards = random.Random(3), [], []
    for merchant in range(1500):
        award_day_spend = rng.randrange(50, 3000)
        post_spend = 2000 - award_day_spend // 2 + rng.randrange(-100, 100)
        prior_purchases = [
            (merchant, rng.randrange(100, 300), DAY - timedelta(days))
            for days in (56, 10)
        ]
        purchases += [
            *prior_purchases,
            (merchant, award_day_spend, DAY),
            (merchant, post_spend, DAY + timedelta(10)),
        ]
        # Revoke the awards of merchants whose post-period spend is lower than expected.
        status = {
            "point_status": "E" if post_spend < 2000 - award_day_spend // 2 else "A"
        }
        awards += [award(merchant, DAY) | status] * (
            rng.random() < award_day_spend / 4000
        )
    contacts = [(merchant, merchant) for merchant in range(1500)]
    folder = tables(
        contacts=contacts, invoices=numbered(purchases), award_tracker=awards
    )
    (overall,) = (
        campaign_spend_uplift(spark, folder).filter("award_month IS NULL").collect()
    )
    assert overall.matched_merchants == len(awards) and overall.caution is None
    assert abs(overall.uplift_per_merchant) < 3 * overall.standard_error < 15
    assert abs(overall.placebo_uplift) < 3 * overall.placebo_error < 15


def test_placebo_detects_pre_period_difference_missed_by_matching(spark, tables):
    rng, purchases = random.Random(4), []
    for merchant in range(200):
        extra_spend = 300 * (merchant % 2)
        seasonal = [
            (merchant, extra_spend + rng.randrange(1, 50), DAY + timedelta(days))
            for days in (-56, 9)
        ]
        purchases += [*seasonal, (merchant, 600, DAY)]
    folder = tables(
        contacts=[(merchant, merchant) for merchant in range(200)],
        invoices=numbered(purchases),
        award_tracker=[award(merchant, DAY) for merchant in range(1, 200, 2)],
    )
    overall = campaign_spend_uplift(spark, folder).first()
    assert overall.placebo_uplift == pytest.approx(300, abs=10)
    assert overall.caution == "the sides already differed in earlier weeks"


def test_uplift_warns_about_small_control_group(spark, tables):
    folder = tables(
        contacts=[(merchant, merchant) for merchant in range(5)],
        invoices=numbered([(merchant, 600, DAY) for merchant in range(5)]),
        award_tracker=[award(0, DAY), award(1, DAY)],
    )
    assert (
        campaign_spend_uplift(spark, folder).first().caution
        == "the comparison rests on very few merchants"
    )


def test_pilot_uplift_is_not_biased_by_regression_to_the_mean(spark, tables):
    rng = random.Random(2)
    enrolled = datetime(2020, 7, 1)
    merchants = []
    purchases = []
    awards = []
    for merchant in range(1600):
        campaign = ("east", "WEST ")[merchant % 2]
        pre_spend = rng.randrange(100, 2000)
        is_treated = rng.random() < pre_spend / 2500
        post_spend = (
            500 + rng.randrange(-50, 50) + 200 * (is_treated and campaign == "east")
        )
        merchants.append((merchant, campaign, datetime(2019, 1, 1), enrolled))
        purchases += [
            (merchant, pre_spend, enrolled - timedelta(30)),
            (merchant, post_spend, enrolled + timedelta(30)),
        ]
        awards.append((merchant, merchant, "A" if is_treated else None))
    folder = tables(
        pilot_merchants=merchants,
        pilot_contacts=[(merchant, merchant) for merchant in range(1600)],
        pilot_awards=awards,
        pilot_invoices=numbered(purchases),
    )
    estimates = {
        row.campaign: row for row in pilot_spend_uplift(spark, folder).collect()
    }
    for campaign, effect in {"east": 200, "west": 0}.items():
        assert (
            abs(estimates[campaign].uplift_per_merchant - effect)
            < 3 * estimates[campaign].standard_error
            < 10
        )
