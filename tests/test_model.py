"""The close-price model: closed form against MLlib, slot statistics, and degenerate inputs."""

import math

import pytest
from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bursa.model.features import NoTrainingRows, TooFewCategories, scored_slots, slot_layout, training_rows
from bursa.model.regression import fit_price_model, fit_top_k_model
from bursa.model.stages import fit_features, stock_selector, vector_width
from bursa.plans import price_model
from bursa.schemas import STOCK_DOCS
from bursa.sources.collections import read_keyed_collection
from bursa.sources.tables import table_path
from tests.conftest import data_dir


def _train(spark, folder="sf0.01"):
    docs = read_keyed_collection(spark, table_path(data_dir(folder), "stock_docs"))
    return training_rows(docs).persist()


def test_mllib_elastic_net_agrees_with_closed_form(spark):
    train = _train(spark)
    closed = fit_price_model(train)
    mllib = fit_top_k_model(train, k=1)
    assert mllib.slots[0].slot == closed.slot.slot
    got = mllib.transform(train).select("_id", "prediction").toPandas().set_index("_id")["prediction"]
    want = train.select("_id", closed.prediction().alias("p")).toPandas().set_index("_id")["p"]
    assert ((got - want.loc[got.index]).abs() <= 1e-4 * want.abs().clip(lower=1)).all()


def test_mllib_pipeline_has_same_slots_and_scales(spark):
    train = _train(spark)
    layout = slot_layout(train)
    model = fit_features(train)
    out = model.transform(train)
    assert vector_width(out, "vectorAssembly") == layout.width
    assert vector_width(out, "tickerOneHot") == layout.ticker_size
    scaler = model.stages[-1]
    scores = scored_slots(train, layout)[0].select("slot", "scale").toPandas().set_index("slot")["scale"]
    for slot, std in enumerate(scaler.std.toArray()):
        assert math.isclose(std, scores[slot], rel_tol=1e-9, abs_tol=1e-12)


def test_p_value_pick_matches_mllib_selector(spark):
    tables = data_dir("sf0.01")
    train = _train(spark)
    scaled = fit_features(train).transform(train)
    chosen = stock_selector().fit(scaled).selectedFeatures[0]
    ours = price_model.select_top_feature_by_pvalue(spark, tables).first()
    assert ours["slot"] == chosen


def test_f_scores_of_indicators_match_direct_correlation(spark):
    train = _train(spark)
    layout = slot_layout(train)
    scores = scored_slots(train, layout)[0].where(F.col("source") == "ticker").orderBy("slot").limit(3).collect()
    n = layout.rows
    for row in scores:
        x = F.when(F.col("ticker") == row["category"], 1.0).otherwise(0.0)
        r = train.select(F.corr(x, F.col("close"))).first()[0]
        assert math.isclose(row["f_score"], r * r * (n - 2) / (1 - r * r), rel_tol=1e-9)


def _docs(spark, rows):
    return spark.createDataFrame(rows, STOCK_DOCS)


def test_no_training_rows_is_an_error(spark):
    docs = _docs(spark, [("A_2023-07-01", "A", "2023-07-01", 1.0, 2.0, 0.5, 1.5, 10)])
    with pytest.raises(NoTrainingRows, match="no rows matched"):
        slot_layout(training_rows(docs))


def test_single_ticker_is_an_error_naming_the_column(spark):
    docs = _docs(
        spark,
        [
            ("A_2023-06-01", "A", "2023-06-01", 1.0, 2.0, 0.5, 1.5, 10),
            ("A_2023-06-02", "A", "2023-06-02", 2.0, 3.0, 1.5, 2.5, 10),
        ],
    )
    with pytest.raises(TooFewCategories, match="'ticker'"):
        fit_price_model(training_rows(docs))


def test_constant_price_scores_zero_and_null_prices_are_left_out(spark):
    rows = [
        ("A_2023-06-01", "A", "2023-06-01", 5.0, 2.0, 0.5, 1.0, 10),
        ("A_2023-06-02", "A", "2023-06-02", 5.0, 3.0, 1.5, 2.0, 10),
        ("B_2023-06-01", "B", "2023-06-01", 5.0, 4.0, 2.5, 3.5, 10),
        ("B_2023-06-02", "B", "2023-06-02", 5.0, 5.0, 2.0, 4.0, 10),
        ("B_2023-06-05", "B", "2023-06-05", None, 5.0, 2.0, 4.0, 10),
        ("C_2023-07-05", "C", "2023-07-05", 1.0, 5.0, 2.0, 4.0, 10),
    ]
    train = training_rows(_docs(spark, rows))
    layout = slot_layout(train)
    assert (layout.rows, layout.tickers, layout.dates) == (4, 2, 2)
    scores = {r["source"]: r for r in scored_slots(train, layout)[0].collect()}
    assert scores["open"]["f_score"] == 0.0
    assert scores["open"]["scale"] == 0.0
    model = fit_price_model(train)
    assert model.slot.source != "open"


def test_coefficients_follow_the_closed_form(spark):
    row = price_model.price_model_coefficients(spark, data_dir("sf0.01")).first()
    train = _train(spark)
    src = row["source"]
    x = F.col(src) if src in ("open", "high", "low") else F.when(F.col(src) == row["category"], 1.0).otherwise(0.0)
    s = train.select(
        F.covar_pop(x, "close").alias("c"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop("close").alias("sy"),
        F.stddev_samp(x).alias("s"),
        F.avg(x).alias("mx"),
        F.avg("close").alias("my"),
    ).first()
    b = math.copysign(1, s["c"]) * max(abs(s["c"]) / s["sx"] - 0.24, 0) / (1 + 0.06 / s["sy"]) / s["sx"]
    assert math.isclose(row["weight"], b * s["s"], rel_tol=1e-9)
    assert math.isclose(row["intercept"], s["my"] - b * s["mx"], rel_tol=1e-9, abs_tol=1e-9)


def test_whole_mllib_pipeline_matches_the_closed_form(spark):
    from bursa.model.stages import price_pipeline, prediction_report
    from bursa.plans.price_model import score_training_rows

    train = _train(spark)
    fitted = price_pipeline().fit(train)
    got = prediction_report(fitted.transform(train)).toPandas().set_index("_id")
    want = score_training_rows(train, fit_price_model(train)).toPandas().set_index("_id").loc[got.index]
    assert ((got.feature - want.feature).abs() <= 1e-9 * want.feature.abs().clip(lower=1)).all()
    assert ((got.prediction - want.prediction).abs() <= 1e-4 * want.prediction.abs().clip(lower=1)).all()


def test_rank_by_p_value_follows_the_stock_selector(spark):
    train = _train(spark)
    scaled = fit_features(train).transform(train)
    chosen = stock_selector().fit(scaled).selectedFeatures[0]
    assert fit_price_model(train, rank_by="p_value").slot.slot == chosen
    with pytest.raises(ValueError):
        fit_price_model(train, rank_by="chi2")


def _brute_force_scores(rows):
    """Slot scales and F scores computed directly from the rows with numpy."""
    import numpy as np

    rows = [r for r in rows if all(v is not None for v in r[1:7]) and "2023-06" in r[2]]
    tickers = sorted({r[1] for r in rows})
    dates = sorted({r[2] for r in rows})
    y = np.array([r[6] for r in rows], dtype=float)
    n = len(rows)
    slots = [np.array([1.0 if r[1] == t else 0.0 for r in rows]) for t in tickers[:-1]]
    slots += [np.array([1.0 if r[2] == d else 0.0 for r in rows]) for d in dates[:-1]]
    slots += [np.array([r[i] for r in rows], dtype=float) for i in (3, 4, 5)]
    out = []
    for x in slots:
        scale = x.std(ddof=1)
        if x.std() == 0 or y.std() == 0:
            out.append((scale, 0.0))
            continue
        r2 = np.cov(x, y, ddof=0)[0, 1] ** 2 / (x.var() * y.var())
        out.append((scale, math.inf if r2 >= 1 - 1e-12 else r2 * (n - 2) / (1 - r2)))
    return out


price = st.integers(min_value=0, max_value=40).map(lambda v: None if v == 0 else float(v % 7 if v > 30 else v))
doc_rows = st.lists(
    st.tuples(st.sampled_from(["AAAA", "BBBB", "cccc", "BBBB "]), st.sampled_from(["2023-06-01", "2023-06-02", "2023-06-05 09:00", "2023-07-03"]), price, price, price, price),
    min_size=4,
    max_size=20,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.filter_too_much])
@given(data=doc_rows)
def test_slot_scores_match_brute_force(spark, data):
    rows = [(f"k{i}", t, d, o, h, lo, c, 1) for i, (t, d, o, h, lo, c) in enumerate(data)]
    kept = [r for r in rows if all(v is not None for v in r[1:7]) and "2023-06" in r[2]]
    assume(len(kept) >= 3 and len({r[1] for r in kept}) >= 2 and len({r[2] for r in kept}) >= 2)
    want = _brute_force_scores(rows)
    train = training_rows(_docs(spark, rows))
    layout = slot_layout(train)
    got = scored_slots(train, layout)[0].orderBy("slot").collect()
    assert len(got) == len(want)
    for row, (scale, f) in zip(got, want):
        assert math.isclose(row["scale"], scale, rel_tol=1e-9, abs_tol=1e-12)
        if math.isinf(f):
            assert math.isinf(row["f_score"])
        else:
            assert math.isclose(row["f_score"], f, rel_tol=1e-6, abs_tol=1e-9)
