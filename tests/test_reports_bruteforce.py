"""Reports without a SQL statement, checked against straightforward pandas / NumPy versions
computed from the same small tables, on sf0.01 and on the copy with odd rows."""

from __future__ import annotations

import math
import os
import re
import time
import uuid

import numpy as np
import pandas as pd
import pytest

from tessera.plans import advertising, life_expectancy, orders, people, people_models, story

FOLDERS = ["sf0.01", "odd"]


def folder_of(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def py_upper(s: str) -> str:
    return s.upper()


def py_title_words(s: str) -> str:
    return " ".join((w[:1].upper() + w[1:].lower()) for w in s.split(" "))


@pytest.mark.parametrize("name", FOLDERS)
def test_people_string_functions(spark, name):
    folder = folder_of(name)
    got = {r.row_no: r for r in people.people_string_functions(spark, folder).collect()}
    src = table(folder, "people")
    assert len(got) == len(src)
    for row in src.itertuples():
        g = got[row.row_no]
        name_, city = row.name, row.city
        assert g.name_city == (None if city is None or name_ is None else f"{name_} - {city}")
        assert g.name_length == len(name_)
        parts = name_.split(" ")
        assert g.name_parts == parts
        assert g.last_part == (parts[1] if len(parts) > 1 else None)
        assert g.name_caps == " ".join(w[:1].upper() + w[1:] for w in parts)
        assert g.name_clean == re.sub(" +", " ", name_)
        if row.monthly_income is None or math.isnan(row.monthly_income):
            assert g.income_text is None
        else:
            assert float(g.income_text.replace(",", "")) == pytest.approx(round(row.monthly_income, 2))


@pytest.mark.parametrize("name", FOLDERS)
def test_clean_people(spark, name):
    folder = folder_of(name)
    got = {r.row_no: r for r in people.clean_people(spark, folder).collect()}
    src = table(folder, "people")
    assert len(got) == len(src)
    for row in src.itertuples():
        g = got[row.row_no]
        assert g.name == py_title_words(row.name.strip(" "))
        gender = row.gender
        assert g.gender == ("Bilinmiyor" if gender is None or gender.strip(" ") == "" else gender)
        city = row.city
        assert g.city == ("Bilinmiyor" if city is None or city.strip(" ") == "" else py_upper(city.strip(" ")))
        assert g.job == row.job and g.assets == row.assets


@pytest.mark.parametrize("name", FOLDERS)
def test_story_word_count_clean(spark, name):
    folder = folder_of(name)
    got = {r.word: r["count"] for r in story.story_word_count_clean(spark, folder).collect()}
    want: dict[str, int] = {}
    for v in table(folder, "story_lines")["value"]:
        for w in v.lower().split(" "):
            if w not in ("", " ", "bir"):
                want[w] = want.get(w, 0) + 1
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_story_char_counts(spark, name):
    folder = folder_of(name)
    got = {r.ch: r["count"] for r in story.story_char_counts(spark, folder).collect()}
    want: dict[str, int] = {}
    for v in table(folder, "story_lines")["value"]:
        for ch in v.upper():
            want[ch] = want.get(ch, 0) + 1
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_story_line_forms(spark, name):
    folder = folder_of(name)
    got = {r.line_id: r for r in story.story_line_forms(spark, folder).collect()}
    for row in table(folder, "story_lines").itertuples():
        g = got[row.line_id]
        assert g.upper == row.value.upper()
        assert g.lower == row.value.lower()
        assert g.title == py_title_words(row.value)
        assert g.length == len(row.value)
        assert g.trimmed == row.value.strip(" ")


@pytest.mark.parametrize("name", FOLDERS)
def test_order_item_product_pairs(spark, name):
    folder = folder_of(name)
    got = orders.order_item_product_pairs(spark, folder).collect()
    items, products = table(folder, "order_items"), table(folder, "products")
    merged = items.merge(products, left_on="order_item_product_id", right_on="product_id")
    assert len(got) == len(merged)
    assert sorted(r.item.order_item_id for r in got) == sorted(merged["order_item_id"])
    assert all(r.item.order_item_product_id == r.product.product_id for r in got)
    assert list(got[0].item.asDict()) == list(items.columns)
    assert list(got[0].product.asDict()) == list(products.columns)


def test_order_items_sample_bounds(spark):
    folder = folder_of("sf0.01")
    n = len(table(folder, "order_items"))
    sample = orders.order_items_sample(spark, folder)
    count = sample.count()
    assert abs(count - 0.1 * n) <= 5 * math.sqrt(0.1 * n)
    ids = set(table(folder, "order_items")["order_item_id"])
    assert {r.order_item_id for r in sample.select("order_item_id").collect()} <= ids


def ols(x: np.ndarray, y: np.ndarray):
    """Least squares with intercept last; returns estimates, standard errors, t values."""
    a = np.column_stack([x, np.ones(len(y))])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    resid = y - a @ beta
    dof = len(y) - a.shape[1]
    sigma2 = resid @ resid / dof
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(a.T @ a)))
    return beta, se, beta / se, resid


def keyed_train(keys: list[str]) -> np.ndarray:
    import hashlib

    return np.array([int(hashlib.md5(k.encode()).hexdigest()[:8], 16) / 2**32 < 0.8 for k in keys])


@pytest.mark.parametrize("name", FOLDERS)
def test_ad_models_match_numpy(spark, name):
    folder = folder_of(name)
    ads = table(folder, "ad_spend").dropna(subset=["tv", "radio", "sales"])
    train = ads[keyed_train([f"142:{i}" for i in ads["id"]])]
    beta, se, t, resid = ols(train[["tv", "radio"]].to_numpy(), train["sales"].to_numpy())
    got = advertising.ad_multiple_regression(spark, folder).first()
    assert got.n_train == len(train)
    assert [got.b_tv, got.b_radio, got.intercept] == pytest.approx(list(beta), rel=1e-6)
    assert got.rmse == pytest.approx(math.sqrt(np.mean(resid ** 2)), rel=1e-6)
    sst = np.sum((train["sales"] - train["sales"].mean()) ** 2)
    r2 = 1 - np.sum(resid ** 2) / sst
    assert got.r2 == pytest.approx(r2, rel=1e-6)
    assert got.adj_r2 == pytest.approx(1 - (1 - r2) * (len(train) - 1) / (len(train) - 3), rel=1e-6)

    full = table(folder, "ad_spend").dropna(subset=["tv", "radio", "newspaper", "sales"])
    train3 = full[keyed_train([f"142:{i}" for i in full["id"]])]
    beta3, se3, t3, _ = ols(train3[["tv", "radio", "newspaper"]].to_numpy(), train3["sales"].to_numpy())
    table3 = {r.term: r for r in advertising.ad_coefficient_table(spark, folder).collect()}
    for i, term in enumerate(["tv", "radio", "newspaper", "intercept"]):
        assert table3[term].estimate == pytest.approx(beta3[i], rel=1e-6)
        assert table3[term].std_error == pytest.approx(se3[i], rel=1e-5)
        assert table3[term].t_value == pytest.approx(t3[i], rel=1e-5)
    ps = [r.p_value for r in advertising.ad_coefficient_table(spark, folder).collect()]
    assert ps == sorted(ps, reverse=True)

    held = ads[~keyed_train([f"142:{i}" for i in ads["id"]])]
    res = {r.id: r for r in advertising.ad_holdout_residuals(spark, folder).collect()}
    assert set(res) == set(held["id"])
    for row in held.itertuples():
        pred = beta[2] + beta[0] * row.tv + beta[1] * row.radio
        assert res[row.id].prediction == pytest.approx(pred, rel=1e-6)
        assert res[row.id].residual == pytest.approx(row.sales - pred, rel=1e-5, abs=1e-6)


def test_backward_elimination_laws(spark):
    folder = folder_of("sf0.01")
    ad = advertising.ad_backward_elimination(spark, folder).collect()
    assert {r.term for r in ad} >= {"intercept"}
    assert all(r.p_value <= 0.05 for r in ad if r.term != "intercept")
    assert len({r.rounds for r in ad}) == 1 and ad[0].rounds == 4 - len(ad)
    life = life_expectancy.life_expectancy_elimination(spark, folder).collect()
    assert all(r.p_value <= 0.05 for r in life if r.term != "intercept")
    assert life[0].rounds == 21 - len(life)


def test_life_expectancy_regression_matches_numpy(spark):
    folder = folder_of("sf0.01")
    rows = table(folder, "life_expectancy").dropna()
    mode = rows["status"].value_counts().sort_index().sort_values(ascending=False, kind="stable").index[0]
    rows = rows.assign(status_slot=(rows["status"] == mode).astype(float))
    train = rows[keyed_train([f"142:{c}:{y}" for c, y in zip(rows["country"], rows["year"])])]
    cols = life_expectancy.PREDICTORS
    beta, se, t, resid = ols(train[cols].to_numpy(), train["life_expectancy"].to_numpy())
    got = {r.term: r for r in life_expectancy.life_expectancy_regression(spark, folder).collect()}
    for i, term in enumerate(cols + ["intercept"]):
        assert got[term].estimate == pytest.approx(beta[i], rel=1e-4, abs=1e-8)
        assert got[term].t_value == pytest.approx(t[i], rel=1e-4, abs=1e-6)
    assert got["intercept"].rmse == pytest.approx(math.sqrt(np.mean(resid ** 2)), rel=1e-6)


def test_grid_search_reports_every_point(spark):
    got = life_expectancy.life_expectancy_grid_search(spark, folder_of("sf0.01")).collect()
    assert len(got) == 16 and sum(r.is_best for r in got) == 1
    assert len({round(r.cv_rmse, 9) for r in got}) >= 12  # the settings give different models
    best = min(got, key=lambda r: r.cv_rmse)
    assert best.is_best and best.train_rmse is not None and best.train_r2 > 0.5


def test_concurrent_fits_of_the_grid_do_not_share_job_properties(spark, monkeypatch):
    sc, fit, kept = spark.sparkContext, life_expectancy.Pipeline.fit, []

    def marked_fit(self, dataset, params=None):
        mark = uuid.uuid4().hex
        sc.setLocalProperty("test.fit", mark)
        time.sleep(0.1)  # long enough for the other fits to set theirs
        kept.append(sc.getLocalProperty("test.fit") == mark)
        return fit(self, dataset, params)

    monkeypatch.setattr(life_expectancy.Pipeline, "fit", marked_fit)
    try:
        life_expectancy.life_expectancy_grid_search(spark, folder_of("sf0.01"), {"regParam": [0.003, 0.03, 0.3, 1.0]})
    finally:
        sc.setLocalProperty("test.fit", None)
    assert len(kept) == 4 * 5 + 1 and all(kept)


@pytest.mark.parametrize("name", FOLDERS)
def test_people_feature_vectors_match_pandas(spark, name):
    folder = folder_of(name)
    src = table(folder, "people").dropna(subset=["age", "monthly_income", "city"])

    def order(col):
        counts = src[col].value_counts()
        return sorted(counts.index, key=lambda v: (-counts[v], v))

    jobs, cities = order("job"), order("city")
    parts = []
    for v, levels in ((src["job"], jobs), (src["city"], cities)):
        parts.append(np.array([[1.0 if x == lvl else 0.0 for lvl in levels[:-1]] for x in v]).reshape(len(v), -1))
    raw = np.column_stack(parts + [src["age"].to_numpy(float), src["monthly_income"].to_numpy(float)])
    sd = raw.std(axis=0, ddof=1)
    want = np.where(sd > 0, raw / np.where(sd > 0, sd, 1), 0.0)
    got = {r.row_no: r for r in people_models.people_feature_vectors(spark, folder).collect()}
    assert len(got) == len(src)
    text = np.where(src["monthly_income"] > 7000, "iyi", "kötü")
    freq = pd.Series(text).value_counts()
    labels = sorted(freq.index, key=lambda v: (-freq[v], v))
    for i, row_no in enumerate(src["row_no"]):
        g = got[row_no]
        assert g.label_text == text[i]
        assert g.label == float(labels.index(text[i]))
        assert np.allclose(g.features, want[i], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_income_classifier_held_out_accuracy(spark, name):
    got = people_models.people_income_classifier(spark, folder_of(name)).collect()
    assert got
    accuracy = sum(r.label == r.prediction for r in got) / len(got)
    assert accuracy >= 0.95
    split = {r.row_no: r.part for r in people.people_keyed_split(spark, folder_of(name)).collect()}
    assert all(split[r.row_no] == "test" for r in got)


@pytest.mark.parametrize("name", FOLDERS)
def test_capitalized_names_sql(spark, name):
    folder = folder_of(name)
    got = {r.row_no: r for r in people.capitalized_names_sql(spark, folder).collect()}
    src = table(folder, "people")
    assert len(got) == len(src)
    for row in src.itertuples():
        g = got[row.row_no]
        assert g.name_caps == " ".join(w[:1].upper() + w[1:] for w in row.name.split(" "))
        assert g.name_title == py_title_words(row.name.strip(" "))


@pytest.mark.parametrize("name", FOLDERS)
def test_people_csv_roundtrip_returns_every_row(spark, name):
    folder = folder_of(name)
    got = people.people_csv_roundtrip(spark, folder)
    src = table(folder, "people")
    assert got.columns == list(src.columns)
    back = {r.row_no: r for r in got.collect()}
    assert sorted(back) == sorted(src["row_no"])
    for row in src.itertuples():
        assert back[row.row_no].job == row.job
        assert back[row.row_no].name == row.name


def test_kafka_publish_batch_matches_encoding(spark):
    from tessera.plans import messages

    folder = folder_of("sf0.01")
    batch = messages.kafka_publish_ad_spend(spark, folder).collect()
    encoded = messages.ad_spend_messages(spark, folder).collect()
    assert sorted((bytes(r.key), None if r.value is None else bytes(r.value)) for r in batch) == sorted(
        (r.key.encode(), None if r.value is None else r.value.encode()) for r in encoded)
    assert {r.topic for r in batch} == {"ad-spend"}


def test_kept_model_scores_like_the_fitted_one(spark):
    from pyspark.ml import PipelineModel

    from tessera.models.regression import fit_least_squares, keep_model
    from tessera.session import fresh_dir

    ads = spark.read.parquet(f"{folder_of('sf0.01')}/ad_spend.parquet").dropna()
    model = fit_least_squares(ads, ["tv", "radio"], "sales")
    path = fresh_dir(spark, "kept_model")
    keep_model(model, path)
    again = PipelineModel.load(path)
    a = [r.prediction for r in model.transform(ads).orderBy("id").collect()]
    b = [r.prediction for r in again.transform(ads).orderBy("id").collect()]
    assert a == b
