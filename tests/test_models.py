"""Tests for model quality on held-out data and for data leakage."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lobbyledger.models import agendas, engagements, forecast, labels, outreach, themes
from lobbyledger.queries import estimates, models
from lobbyledger.sources.tables import Tables
from tests import rows
from tests.rows import activity, filing, make_df, raw_filing, collect_sorted_tuples

QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


@pytest.fixture(scope="module")
def large(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.1")


def agenda_vectors(filings):
    counts = Counter(
        (company, code)
        for company, codes in filings.select("company", "issue_codes")
        .dropna()
        .collect()
        for code in set(filter(None, codes))
    )
    count_matrix = pd.Series(counts).unstack(fill_value=0)
    return count_matrix.div(np.linalg.norm(count_matrix, axis=1), axis=0)


def peer_precision(peers_df, filings):
    vectors = agenda_vectors(filings)
    similarities = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(similarities, -1)
    peers = peers_df.toPandas().sort_values(["company", "peer_rank"])
    company_idx, peer_idx = (
        vectors.index.get_indexer(peers[column]) for column in ("company", "peer")
    )
    k = min(5, len(vectors) - 1)
    assert peers.peer_rank.tolist() == list(range(1, k + 1)) * len(vectors)
    assert not peers.duplicated(["company", "peer"]).any()
    assert np.allclose(
        peers.similarity, similarities[company_idx, peer_idx], rtol=0, atol=1e-12
    )
    assert (peers.groupby("company").similarity.diff().dropna() <= 0).all()
    return (peers.similarity >= np.sort(similarities)[company_idx, -k] - 0.01).mean()


def test_approximate_peers_meet_precision_threshold(spark, any_dir):
    peers_df = estimates.approx_company_peers(spark, any_dir)
    assert peer_precision(peers_df, Tables(spark, any_dir).filings) >= 0.95


@pytest.mark.parametrize("block_size", [512, 64])
def test_peers_are_found_across_many_blocks(large, block_size):
    peers_df = agendas.find_company_peers(large.filings, block_size=block_size)
    assert peer_precision(peers_df, large.filings) >= 0.9


def test_small_input_returns_all_other_companies_as_peers(spark):
    filings = make_df(
        spark, "filings", [filing(name, issue_codes=[name]) for name in "ABC"]
    )
    assert peer_precision(agendas.find_company_peers(filings), filings) == 1
    assert agendas.find_company_peers(filings.limit(1)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_clusters_are_compact_with_correct_centroid_distances(
    spark, data_root, awkward_dir, scale
):
    input_dir = awkward_dir if scale == "awkward" else f"{data_root}/{scale}"
    vectors = agenda_vectors(Tables(spark, input_dir).filings)
    assignments = (
        models.company_strategy_clusters(spark, input_dir)
        .toPandas()
        .set_index("company")
    )
    assert (
        sorted(assignments.index) == sorted(vectors.index)
        and assignments.cluster.between(0, 7).all()
    )
    assignments = assignments.loc[vectors.index]
    centroids = vectors.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(assignments)), centroids.index.get_indexer(assignments.cluster)
    ]
    assert np.allclose(assignments.distance, assigned_distances, rtol=0, atol=1e-6)
    assert (assignments.n_codes == (vectors > 0).sum(axis=1)).all()
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.8 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


def test_rare_codes_separate_clusters_at_high_cardinality(spark):
    common_codes = [f"C{n}" for n in range(1100)]
    filings = [
        filing(f"{group}{member}", issue_codes=codes)
        for group in "ABCDEFGH"
        for member in range(3)
        for codes in [common_codes, *[[group]] * 40]
    ]
    assignments = agendas.cluster_by_agenda(
        make_df(spark, "filings", filings)
    ).collect()
    assert len({(row.company[0], row.cluster) for row in assignments}) == 8
    assert (
        len({row.cluster for row in assignments}) == 8
        and max(row.distance for row in assignments) < 1e-6
    )


@pytest.mark.parametrize("n_agendas", [1, 2, 3])
def test_clustering_handles_fewer_distinct_agendas_than_clusters(spark, n_agendas):
    codes = [[f"C{n}" for n in range(30 + company % n_agendas)] for company in range(3)]
    filings = [
        filing(f"N{n}", issue_codes=codes[n]) for n in range(3) for _ in range(n + 1)
    ]
    assignments = agendas.cluster_by_agenda(
        make_df(spark, "filings", filings)
    ).collect()
    assert (
        len(assignments) == 3 and len({row.cluster for row in assignments}) == n_agendas
    )


def test_clusters_are_independent_of_partitioning(tables, request):
    expected = collect_sorted_tuples(
        agendas.cluster_by_agenda(tables.filings), "company", "cluster"
    )
    request.getfixturevalue("spread_out")
    repartitioned_result = agendas.cluster_by_agenda(tables.filings.repartition(5))
    assert collect_sorted_tuples(repartitioned_result, "company", "cluster") == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    ("query", "least"),
    [(models.predict_sector, 0.65), (models.predict_issue_code, 0.7)],
)
def test_held_out_accuracy_meets_threshold(
    spark, data_root, out_dir, scale, query, least
):
    predictions = query(spark, f"{data_root}/{scale}", out_dir).collect()
    assert all(row[-1] is not None for row in predictions)
    is_correct = [row[-2] == row[-1] for row in predictions if row[-2] is not None]
    assert np.mean(is_correct) >= least
    assert rows.report(out_dir) == {
        "held_out": len(is_correct),
        "accuracy": pytest.approx(np.mean(is_correct)),
    }


@pytest.mark.parametrize("own_sector", ["Tech", "Farm", "Unique", None])
def test_sector_prediction_has_no_label_leakage(spark, own_sector):
    codes = {"T1": ["TEC"], "T2": ["TEC"], "T3": ["TEC"], "F1": ["FRM"], "F2": ["FRM"]}
    codes["Mute"] = None
    codes["Self"] = ["FRM", *(f"only its own {n}" for n in range(3))]
    filings = make_df(
        spark, "filings", [filing(name, issue_codes=codes[name]) for name in codes] * 9
    )
    sector_rows = rows.sectors(
        T1="Tech", T2="Tech", T3="Tech", F1="Farm", F2="Farm", Self=own_sector
    )
    predictions = labels.predict_sectors(
        filings, make_df(spark, "company_sectors", sector_rows)
    )
    predicted_sectors = dict(
        collect_sorted_tuples(predictions, "company", "predicted_sector")
    )
    assert (predicted_sectors["Self"], predicted_sectors["Mute"]) == ("Farm", "Tech")


@pytest.mark.parametrize("only_sector", ["Tech", None])
def test_sector_prediction_handles_zero_or_one_label(spark, only_sector):
    filings = make_df(spark, "filings", [filing("Acme"), filing("Zed"), filing(None)])
    sectors = make_df(
        spark, "company_sectors", rows.sectors(Acme=only_sector, Absent="Other")
    )
    expected = [("Acme", only_sector, only_sector), ("Zed", None, only_sector)]
    assert collect_sorted_tuples(labels.predict_sectors(filings, sectors)) == expected


def test_issue_code_model_trains_only_on_labelled_texts_up_to_cutoff(spark):
    train_activities = [
        activity("trd", "steel tariffs"),
        activity("TAX", "levy rates"),
        activity("", "LEVY"),
    ]
    held_out_activities = [
        None,
        activity("NEW", "Steel TARIFFS"),
        activity("TAX", ""),
        activity(None, "?!"),
    ]
    archive = [
        raw_filing(year="2023", lobbying_activities=train_activities),
        *[
            raw_filing(
                year="2024", lobbying_activities=held_out_activities, ingest_seq=2
            )
        ]
        * 2,
        raw_filing(year="FY24", lobbying_activities=held_out_activities),
    ]
    raw_df = make_df(spark, "raw_filings", archive)
    *rows_with_tokens, row_without_tokens = collect_sorted_tuples(
        labels.predict_issue_codes(raw_df, train_until=2023)
    )
    assert rows_with_tokens == [(1, 3, None, "TAX"), (2, 2, "NEW", "TRD")]
    assert row_without_tokens[:3] == (2, 4, None) and row_without_tokens[3] in (
        "TAX",
        "TRD",
    )
    untrained_predictions = labels.predict_issue_codes(raw_df, train_until=2000)
    assert (
        collect_sorted_tuples(untrained_predictions, "predicted_code") == [(None,)] * 5
    )


def quarterly_rows(filings):
    pdf = (
        filings.drop("issue_codes", "agencies", "posted_at")
        .toPandas()
        .dropna(subset="company")
    )
    pdf = pdf[pdf.filing_year.between(2020, 2025) & pdf.filing_period.isin(QUARTERS)]
    quarter = pdf.filing_period.str[1].map(int)
    return pdf.assign(year=pdf.filing_year.astype(int), quarter=quarter)


def until(filings, year, quarter):
    cutoff = F.struct(F.lit(year), F.lit(quarter))
    return filings.where(F.struct("filing_year", "filing_period") <= cutoff)


def test_forecasts_use_actual_first_half_spend(spark, any_dir):
    quarterly_pdf = quarterly_rows(
        Tables(spark, any_dir).filings.where("lobbying_spend > 0")
    )
    full_year_spend = quarterly_pdf.groupby(["company", "year"]).lobbying_spend.sum()
    first_half_pdf = quarterly_pdf.query("quarter <= 2 and year >= 2024")
    first_half_spend = first_half_pdf.groupby(["company", "year"]).lobbying_spend.sum()
    forecasts = collect_sorted_tuples(models.forecast_full_year_spend(spark, any_dir))
    assert [row[:4] for row in forecasts] == [
        (*key, float(usd), float(full_year_spend[key]) if key[1] == 2024 else None)
        for key, usd in first_half_spend.items()
    ]
    assert all(
        first_half_usd <= forecast_usd < np.inf
        for _, _, first_half_usd, _, forecast_usd in forecasts
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_outperform_doubling_baseline(spark, data_root, out_dir, scale):
    forecasts = models.forecast_full_year_spend(
        spark, f"{data_root}/{scale}", out_dir
    ).toPandas()
    forecast_mape = (forecasts.forecast_usd / forecasts.actual_usd - 1).abs().mean()
    baseline_mape = (
        (forecasts.first_half_usd * 2 / forecasts.actual_usd - 1).abs().mean()
    )
    assert forecast_mape < 0.9 * baseline_mape
    metrics = rows.report(out_dir)
    assert metrics["forecast_error"] == pytest.approx(forecast_mape)
    assert metrics["doubling_error"] == pytest.approx(baseline_mape)


def test_future_filings_do_not_leak_into_forecasts(tables):
    with_future, without_future = (
        collect_sorted_tuples(
            forecast.forecast_full_year(filings).where("year = 2024"),
            "company",
            "forecast_usd",
        )
        for filings in (tables.filings, until(tables.filings, 2024, "Q2"))
    )
    assert with_future == without_future != []


def test_engagement_outcomes_match_brute_force(spark, any_dir):
    pdf = quarterly_rows(Tables(spark, any_dir).filings.where("registrant_name <> ''"))
    active_quarters = set(
        zip(pdf.company, pdf.registrant_name, pdf.year * 4 + pdf.quarter - 1)
    )
    expected = []
    for company, firm, quarter_idx in sorted(active_quarters):
        ended = active_quarters.isdisjoint(
            {(company, firm, quarter_idx + 1), (company, firm, quarter_idx + 2)}
        )
        year, quarter = divmod(quarter_idx, 4)
        if year >= 2024:
            expected.append(
                (company, firm, year, quarter + 1, ended if year == 2024 else None)
            )
    predictions = collect_sorted_tuples(models.predict_engagement_end(spark, any_dir))
    assert [row[:5] for row in predictions] == expected
    assert all(0 <= row[5] <= 1 for row in predictions)


def test_engagement_end_auc_meets_threshold(spark, large):
    predictions = (
        models.predict_engagement_end(spark, large.folder)
        .where("year = 2024")
        .toPandas()
    )
    ranks = predictions.end_probability.rank()[predictions.ended]
    n_ended = predictions.ended.sum()
    roc_auc = (ranks.mean() - (n_ended + 1) / 2) / (len(predictions) - n_ended)
    assert roc_auc >= 0.65


def test_future_filings_do_not_leak_into_engagement_scores(tables):
    first_quarter_filter = "year = 2024 AND quarter = 1"
    with_future, without_future = (
        collect_sorted_tuples(
            engagements.predict_engagement_end(filings, 2023).where(
                first_quarter_filter
            )
        )
        for filings in (tables.filings, until(tables.filings, 2024, "Q1"))
    )
    assert [row[5] for row in with_future] == pytest.approx(
        [row[5] for row in without_future], abs=1e-9
    )


def contacts(tables, condition):
    directory = dict(tables.agency_directory.collect())
    agencies_by_company = defaultdict(set)
    for row in tables.filings.where(f"company IS NOT NULL AND {condition}").collect():
        for name in {
            name.strip() for name in row.agencies or [] if name
        } & directory.keys():
            agencies_by_company[row.company].add(name)
    return agencies_by_company


def test_recommendations_are_new_distinct_and_ranked(spark, any_dir):
    tables = Tables(spark, any_dir)
    train_contacts = contacts(tables, "filing_year <= 2023")
    future_contacts = contacts(tables, "filing_year > 2023")
    candidates = set().union(*train_contacts.values())
    recommendations = defaultdict(list)
    for row in sorted(models.recommend_agencies(spark, any_dir).collect()):
        recommendations[row.company].append(row)
        assert row.contacted_later == (
            row.agency in future_contacts[row.company]
        ) and np.isfinite(row.score)
    assert recommendations.keys() <= train_contacts.keys()
    for company, contacted in train_contacts.items():
        expected_count = min(5, len(candidates - contacted))
        assert [row.agency_rank - 1 for row in recommendations[company]] == list(
            range(expected_count)
        )
        assert (
            len(
                {row.agency for row in recommendations[company]}
                & (candidates - contacted)
            )
            == expected_count
        )
        assert recommendations[company] == sorted(
            recommendations[company], key=lambda row: -row.score
        )


def test_recommendations_outperform_popularity_baseline_without_leakage(spark, large):
    train_contacts = contacts(large, "filing_year <= 2023")
    future_contacts = contacts(large, "filing_year > 2023")
    popularity = Counter(name for names in train_contacts.values() for name in names)
    ranked_agencies = sorted(popularity, key=lambda name: (-popularity[name], name))
    baseline_hits = [
        name in future_contacts[company]
        for company, contacted in train_contacts.items()
        for name in [name for name in ranked_agencies if name not in contacted][:5]
    ]
    recommendations = collect_sorted_tuples(
        models.recommend_agencies(spark, large.folder)
    )
    assert np.mean([row[4] for row in recommendations]) >= 1.25 * np.mean(baseline_hits)
    without_future = outreach.recommend_agencies(
        large.filings.where("filing_year <= 2023"),
        large.agency_directory,
        train_until=2023,
    )
    assert [row[:4] for row in collect_sorted_tuples(without_future)] == [
        row[:4] for row in recommendations
    ]


def test_recommendations_support_large_agency_directory(spark):
    names = [f"Body {n}" for n in range(2500)]
    filings = [filing(f"N{n}", agencies=names[n : n + 5]) for n in range(0, 2500, 5)]
    filings += [
        filing("Last", agencies=names[-1:]),
        filing("Last", 2024, agencies=names[-2:-1]),
    ]
    directory = make_df(spark, "agency_directory", [{"agency": name} for name in names])
    recommendations = outreach.recommend_agencies(
        make_df(spark, "filings", filings), directory, 2023
    ).collect()
    assert len(recommendations) == 501 * 5
    positive_score_rows = sorted(
        (row.agency, row.contacted_later) for row in recommendations if row.score > 0
    )
    assert positive_score_rows == [(name, name == names[-2]) for name in names[-5:-1]]


def test_every_text_is_assigned_a_theme_with_large_vocabulary(spark):
    words = ["x" + "".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    texts = [" ".join(words[start : start + 50]) for start in range(0, len(words), 50)]
    filings = [
        filing(year=year, specific_issues=text)
        for text in texts
        for year in (2020, 2021)
    ]
    theme_rows = themes.discover_themes(
        make_df(spark, "filings", filings), n_themes=3
    ).collect()
    assert len(words) > 25_000 and all(
        row.theme is not None and row.top_words for row in theme_rows
    )
    assert sum(row.n_filings for row in theme_rows) == len(filings)


def test_synthetic_themes_are_recovered_by_year(spark):
    vocabularies = {
        2020: "tariff quota steel customs import export border duty".split(),
        2024: "vaccine clinic nurse patient dosage hospital surgery pharmacy".split(),
    }
    rng = random.Random(0)
    filings = [
        filing(
            year=year, specific_issues="Comments on " + " ".join(rng.sample(words, 5))
        )
        for year, words in vocabularies.items()
        for _ in range(150)
    ]
    themes_df = themes.discover_themes(
        make_df(spark, "filings", filings), n_themes=2, max_word_share=0.6
    )
    dominant_themes = collect_sorted_tuples(
        themes_df.where("spend_share > 0.8"), "year", "top_words", "n_filings"
    )
    assert [
        (year, set(words.split(", ")), n) for year, words, n in dominant_themes
    ] == [(year, set(words), 150) for year, words in vocabularies.items()]


def test_theme_totals_reconcile_with_filing_counts_and_spend(spark, any_dir):
    filings = Tables(spark, any_dir).filings
    filings_with_text = filings.where(
        "specific_issues <> '' AND filing_year IS NOT NULL"
    )
    total_spend = F.sum("lobbying_spend").cast("double")
    expected = filings_with_text.groupBy("filing_year").agg(F.count("*"), total_spend)
    themes_df = models.discover_issue_themes(spark, any_dir)
    actual = themes_df.groupBy("year").sum("n_filings", "spend_usd")
    assert np.allclose(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected), rtol=1e-9
    )
