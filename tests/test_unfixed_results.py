"""Jobs whose exact output is not fixed: checked against brute force, tolerances or properties."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from price_warehouse import catalog as C
from price_warehouse import schemas as S


def test_quantiles_are_values_of_the_group_within_one_percent_of_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = {r.commodity_code: r for r in C.price_quantiles_approx(spark, data_dir).collect()}
    prices = {}
    for r in C.upsert_prices(spark, data_dir).where("modal_price IS NOT NULL").collect():
        prices.setdefault(r.commodity_code, []).append(r.modal_price)
    assert set(got) == set(prices)
    for code, values in prices.items():
        values.sort()
        n = len(values)
        assert got[code].n == n
        for q, value in ((0.5, got[code].p50), (0.9, got[code].p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_distinct_keys_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.state: r.approx_keys for r in C.distinct_keys_approx(spark, data_dir).collect()}
    exact = {r.state: r.n for r in C.type_records(spark, data_dir)
             .join(spark.read.parquet(os.path.join(data_dir, "feed_pages.parquet")).select("fetch_id", "pipeline_name"),
                   "fetch_id")
             .where((F.col("pipeline_name") == S.CURRENT_PIPELINE) & (F.size("invalid_fields") == 0))
             .select(*S.PRICE_KEY).distinct().groupBy("state").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_anomaly_scores_cover_priced_rows_and_flag_by_threshold(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    scores = C.price_anomaly_scores(spark, data_dir)
    priced = C.upsert_prices(spark, data_dir).where("modal_price IS NOT NULL").count()
    assert scores.count() == priced
    assert scores.where("is_anomaly != (anomaly_score > 3.5)").count() == 0
    assert scores.where("anomaly_score < 0").count() == 0


def test_cointegration_separates_a_shared_trend_from_an_independent_walk(spark):
    import random
    from datetime import date, timedelta
    from decimal import Decimal

    from price_warehouse.operators.analytics import cointegrated_neighbours

    # Made-up prices: markets A-D share one random-walk trend plus their own stationary
    # noise; the markets of state T follow independent random walks.
    rng = random.Random(11)
    trend, walks, rows = 1000.0, [1000.0] * 21, []
    for day in range(150):
        trend += rng.gauss(0, 25)
        walks = [walk + rng.gauss(0, 25) for walk in walks]
        d = date(2024, 1, 1) + timedelta(days=day)
        prices = {("S", m): trend + 40 * i + rng.gauss(0, 10) for i, m in enumerate("ABCD")}
        prices |= {("T", f"{i:02}"): walk for i, walk in enumerate(walks)}
        for (state, market), price in prices.items():
            rows.append((state, "D", market, "Onion", "V", "FAQ", d, None, None, Decimal(f"{price:.2f}"), 1, 1))
    rows.append(("S", "D", "F", "Onion", "V", "FAQ", date(2024, 1, 1), None, None, Decimal("5"), 1, 1))
    found = cointegrated_neighbours(spark.createDataFrame(rows, S.BRONZE)).collect()
    result = {r.market + r.other_market: r for r in found if r.state == "S"}
    assert set(result) == {"AB", "BC", "CD", "DF"}
    assert all(result[p].cointegrated and 0.8 < result[p].beta < 1.2 and result[p].n_days == 150 for p in ("AB", "BC", "CD"))
    assert (result["DF"].status, result["DF"].n_days, result["DF"].adf_stat) == ("few_days", 1, None)
    # One in twenty independent pairs passes a test at the 5 % level by chance.
    independent = [r for r in found if r.state == "T"]
    assert len(independent) == 20 and all(r.status == "tested" for r in independent)
    assert sum(r.cointegrated for r in independent) <= 4


def test_cointegration_pairs_pass_over_markets_without_common_days(spark):
    from datetime import date, timedelta
    from decimal import Decimal

    from price_warehouse.operators.analytics import cointegrated_neighbours

    # Made-up prices: B has few days, C and E trade in another season than A, D and F.
    days = {"A": range(40), "B": range(5), "C": range(100, 140), "D": range(40), "E": range(100, 140), "F": range(40)}
    rows = [("S", "D", market, "Onion", "V", "FAQ", date(2024, 1, 1) + timedelta(days=day), None, None,
             Decimal(100 + day * (7 + i) % 13), 1, 1) for i, (market, own) in enumerate(days.items()) for day in own]
    found = cointegrated_neighbours(spark.createDataFrame(rows, S.BRONZE)).collect()
    assert {(r.market + r.other_market, r.n_days, r.status) for r in found} == {
        ("AD", 40, "tested"), ("BC", 0, "few_days"), ("CE", 40, "tested"), ("DF", 40, "tested"), ("EF", 0, "few_days")}


def test_cointegration_joins_whole_series_instead_of_days(spark, capsys):
    import re
    from datetime import date, timedelta
    from decimal import Decimal

    from price_warehouse.operators.analytics import cointegrated_neighbours

    # Made-up prices of two markets.
    rows = [("S", "D", market, "Onion", "V", "FAQ", date(2024, 1, 1) + timedelta(days=day), None, None, Decimal(100 + day % 7), 1, 1)
            for market in "AB" for day in range(40)]
    cointegrated_neighbours(spark.createDataFrame(rows, S.BRONZE)).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not re.search(r"Join \[[^\]]*arrival_date", plan)


def test_legacy_current_diff_statuses(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    diff = C.legacy_current_diff(spark, data_dir)
    statuses = {r.status for r in diff.select("status").distinct().collect()}
    assert statuses <= {"same", "values_differ", "legacy_rejects", "current_rejects", "both_reject", "text_differs"}
    assert "text_differs" not in statuses
    assert diff.count() == diff.select("pos").distinct().count()


def test_silver_load_log_second_load_inserts_no_dimension_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    log = {r.run_id: r for r in C.silver_load_log(spark, data_dir).collect()}
    bronze_rows = C.upsert_prices(spark, data_dir).count()
    first, second = log[1], log[2]
    assert first.status == second.status == "SUCCESS" and first.error_message is None
    assert first.rows_dim_commodity > 0 and first.rows_dim_market > 0 and first.rows_dim_date > 0
    assert (second.rows_dim_commodity, second.rows_dim_market, second.rows_dim_variety, second.rows_dim_date) == \
        (0, 0, 0, 0)
    assert first.rows_fact_prices == second.rows_fact_prices == bronze_rows - C.fact_rejects(spark, data_dir).count()
    assert all(r.run_finished_at >= r.run_started_at for r in log.values())
