"""Tests that sketches stay within their error bounds and sampling is uniform and reproducible."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import rand

from stockwire import insurance, sales
from stockwire.sources.tables import open_tables
from tests.builders import NOON, PharmacyBuilder
from tests.support import (
    run_reference_sql,
    connect_duckdb,
    sort_rows,
    collect_sorted,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write synthetic data with too many distinct buyers and prices for sketches to be exact."""
    shop, rng = PharmacyBuilder(), random.Random(3)
    for _ in range(60_000):
        timestamp = NOON.replace(month=rng.randint(1, 3))
        bill_id = shop.claim(
            yb_id_card=f"P{rng.randrange(40_000)}", busi_date=timestamp
        )
        shop.line(doc_id=bill_id, unit_price=f"{rng.lognormvariate(3, 1):.4f}")
    shop.line(goods_id=shop.goods("C2"), unit_price="-99999999999999.9999")
    return write_tables(tmp_path_factory.mktemp("crowded"), shop)


@pytest.fixture(params=["sample", "messy", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_buyer_counts_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql("""
        SELECT tenant, date_trunc('month', busi_date)::DATE AS month, count(*),
               count(DISTINCT yb_id_card)
        FROM bill_docs
        WHERE family = 'sale' AND resa_type = 1 AND yb_pay_flag AND busi_date IS NOT NULL
          AND yb_id_card <> ''
        GROUP BY CUBE (tenant, month)
        """)
    assert collect_sorted(insurance.approx_insured_buyers(spark, folder)) == [
        (*group, pytest.approx(buyer_count, rel=0.05, abs=2))
        for *group, buyer_count in sort_rows(exact_counts.fetchall())
    ]


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, folder
):
    grouped_prices = run_reference_sql("sale_prices", folder).aggregate(
        "goods_code, list_sort(list(unit_price))"
    )
    prices_by_code = dict(grouped_prices.fetchall())
    quantile_rows = collect_sorted(sales.approx_price_quantiles(spark, folder))
    assert [code for code, *_ in quantile_rows] == sorted(prices_by_code)
    for code, line_count, *estimates in quantile_rows:
        assert line_count == len(prices_by_code[code]) and estimates == sorted(
            estimates
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = math.floor((quantile - 0.01) * line_count)
            max_rank = math.ceil((quantile + 0.01) * line_count) + 1
            assert estimate in prices_by_code[code][max(min_rank - 1, 0) : max_rank]


def test_sample_has_up_to_twenty_distinct_bills_per_store(spark, folder):
    bills_by_store = connect_duckdb(folder).sql("""
        SELECT (tenant, retail_id), list((id, busi_date)) FROM bill_docs
        WHERE family = 'sale' AND yb_pay_flag AND retail_id IS NOT NULL GROUP BY ALL
        """)
    populations = dict(bills_by_store.fetchall())
    samples = {}
    for tenant, store, draw_no, population, *bill in collect_sorted(
        insurance.audit_sample(spark, folder)
    ):
        samples.setdefault((tenant, store), set()).add(tuple(bill))
        assert (draw_no, population) == (
            len(samples[tenant, store]),
            len(populations[tenant, store]),
        )
    for store, population in populations.items():
        assert samples[store] <= set(population) and len(samples[store]) == min(
            20, len(population)
        )


def test_sample_depends_on_seed_but_not_row_order(spark, sample):
    tables = open_tables(spark, sample)
    reordered_tables = tables.replace(bill_docs=tables.bill_docs.orderBy(rand(1)))
    sampled_rows = collect_sorted(insurance.audit_sample(spark, tables))
    assert (
        collect_sorted(insurance.audit_sample(spark, reordered_tables)) == sampled_rows
    )
    assert collect_sorted(insurance.audit_sample(spark, tables, seed=2)) != sampled_rows


def test_sample_is_uniform_within_store(spark, source):
    shop = PharmacyBuilder()
    for i in range(10_000):
        shop.claim(id=i, retail_id=i // 10)
    sampled_rows = collect_sorted(
        insurance.audit_sample(spark, source(shop), size=3), "doc_id"
    )
    counts_by_position = Counter(doc_id % 10 for (doc_id,) in sampled_rows)
    assert [counts_by_position[i] for i in range(10)] == pytest.approx(
        [300] * 10, abs=60
    )
