"""Tests that models beat their baselines on held-out sales, avoid data leakage and handle very small inputs."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, when

from tests.support import (
    append_rows,
    make_dataframe,
    records,
    make_sale,
    sending,
    collect_sorted_tuples,
)
from tillhouse.plans.models.categories import category_imputation, predict_categories
from tillhouse.plans.models.forecast import backtest_forecast, demand_forecast
from tillhouse.plans.models.recommendations import product_recommendations, recommend
from tillhouse.plans.models.repurchase import backtest_repurchase, repurchase_prediction
from tillhouse.plans.models.segments import customer_segments, segment_customers
from tillhouse.schemas import PRODUCTS, SALES
from tillhouse.sources.datasets import (
    ARCHIVE,
    CATALOGUE,
    REVIEWED_EVENTS,
    STORE_LIST,
    TILL_EVENTS,
)
from tillhouse.streaming.fraud import SCORES_TABLE_NAME, unusual_sale_scores

MODEL_JOBS = [
    category_imputation,
    customer_segments,
    demand_forecast,
    product_recommendations,
    repurchase_prediction,
    unusual_sale_scores,
]


@pytest.fixture(scope="module")
def archive(spark, tables) -> pd.DataFrame:
    sales_pdf = (
        ARCHIVE.read(spark, tables["sf0.1"]).toArrow().to_pandas(date_as_object=False)
    )
    return sales_pdf.assign(
        edad=(sales_pdf.fecha_compra.max() - sales_pdf.fecha_compra).dt.days,
        importe=sales_pdf.unidades * sales_pdf.precio_unitario_gtq,
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("model_job", MODEL_JOBS)
def test_models_handle_empty_and_edge_case_inputs(spark, tables, model_job):
    assert model_job(spark, tables["empty"]).count() == 0
    rows = records(model_job(spark, tables["awkward"]).drop("total_gtq"))
    numeric_values = pd.DataFrame(rows).filter(regex="^(?!id_)").select_dtypes("number")
    assert rows and np.isfinite(numeric_values).all(axis=None)


def test_segments_explain_spending_profile_variance(spark, tables, archive):
    result = (
        customer_segments(spark, tables["sf0.1"])
        .toPandas()
        .set_index("id_cliente")
        .sort_index()
    )
    spend = archive.pivot_table(
        "importe", "id_cliente", "categoria", "sum", fill_value=0
    )
    profiles = spend.div(spend.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.segmento.to_numpy()).transform("mean")
    assert sorted(set(result.segmento)) == list(range(6))
    assert np.allclose(result.gasto_gtq, spend.sum(axis=1))
    assert np.allclose(
        result.distancia, ((profiles - centroids) ** 2).sum(axis=1), rtol=0, atol=1e-12
    )
    assert (
        result.distancia.sum()
        <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_segments_separate_profiles_differing_only_in_low_spend_categories(spark):
    rows = [
        make_sale(
            1000 * customer_id + index, id_cliente=customer_id, categoria=category
        )
        for customer_id in range(60)
        for index, category in enumerate(
            [*(f"común {n}" for n in range(146)), f"gusto {customer_id % 6}"]
        )
    ]
    result = collect_sorted_tuples(
        segment_customers(make_dataframe(spark, SALES, rows)),
        "id_cliente",
        "segmento",
        "distancia",
    )
    assert len({(customer_id % 6, segment) for customer_id, segment, _ in result}) == 6
    assert len({segment for _, segment, _ in result}) == 6
    assert max(distance for *_, distance in result) < 1e-12


def test_segments_do_not_depend_on_row_order(spark, tables):
    sales_df = ARCHIVE.read(spark, tables["sf0.01"])
    assert collect_sorted_tuples(
        segment_customers(sales_df), "id_cliente", "segmento"
    ) == collect_sorted_tuples(
        segment_customers(sales_df.repartition(5)), "id_cliente", "segmento"
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(("profiles", "segments"), [(2, 2), (5, 3)])
def test_near_identical_profiles_yield_expected_segment_count(
    spark, profiles, segments
):
    rows = [
        make_sale(
            0,
            id_cliente=2 * n + replica,
            categoria=category,
            precio_unitario_gtq=price,
            unidades=1 + replica,
        )
        for n in range(profiles)
        for replica in (0, 1)
        for category, price in (("A", 1e7), ("B", (n + 1) / 100))
    ]
    labels = [
        label
        for _, label in collect_sorted_tuples(
            segment_customers(make_dataframe(spark, SALES, rows), 3),
            "id_cliente",
            "segmento",
        )
    ]
    assert labels[::2] == labels[1::2]
    assert len(set(labels)) == segments


def test_forecast_beats_trailing_mean_baseline(spark, tables, archive):
    result = demand_forecast(spark, tables["sf0.1"]).toPandas()
    valid_sales = archive.dropna(subset=["pais", "categoria"])
    assert (
        len(result)
        == 28
        * valid_sales[valid_sales.edad >= 28].groupby(["pais", "categoria"]).ngroups
    )
    assert (
        result.unidades_reales.sum()
        == valid_sales[valid_sales.edad < 28].unidades.sum()
    )
    assert result.referencia.sum() == pytest.approx(
        valid_sales[valid_sales.edad.between(28, 55)].unidades.sum()
    )
    squared_errors = {
        name: ((result[name] - result.unidades_reales) ** 2).sum()
        for name in ("pronostico", "referencia")
    }
    assert squared_errors["pronostico"] < 0.95 * squared_errors["referencia"]
    assert result.pronostico.min() >= 0


def test_forecast_does_not_leak_holdout_data(spark, tables):
    sales_df = ARCHIVE.read(spark, tables["sf0.001"])
    is_holdout = col("fecha_compra") > date_sub(
        sales_df.agg(F.max("fecha_compra")).scalar(), 28
    )
    inflated_df = sales_df.withColumn(
        "unidades", when(is_holdout, 999).otherwise(col("unidades"))
    )
    before, after = (
        collect_sorted_tuples(
            backtest_forecast(df), "pais", "categoria", "fecha", "pronostico"
        )
        for df in (sales_df, inflated_df)
    )
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


def test_forecast_selects_half_life_from_validation_periods(spark):
    def compute_mean_forecast(units_fn):
        start = date(2022, 1, 1)
        sales = [
            make_sale(day, fecha_compra=start + timedelta(day), unidades=units_fn(day))
            for day in range(728)
        ]
        return (
            backtest_forecast(make_dataframe(spark, SALES, sales))
            .toPandas()
            .pronostico.mean()
        )

    # A linear trend selects the shortest half-life; the second shortest would give 1674.44.
    assert compute_mean_forecast(lambda day: 1000 + day) == pytest.approx(
        1681.22, abs=0.01
    )
    # Demand that alternates every four weeks selects the longest half-life; the second longest would give 982.61.
    assert compute_mean_forecast(
        lambda day: 1100 if day // 28 % 2 else 900
    ) == pytest.approx(990.87, abs=0.01)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, tables, archive
):
    result = (
        product_recommendations(spark, tables["sf0.1"])
        .toPandas()
        .sort_values(["id_cliente", "puesto"])
    )
    catalogue = set(CATALOGUE.read(spark, tables["sf0.1"]).toPandas().producto)
    catalogue_sales = archive[archive.producto.isin(catalogue)]
    train_purchases, holdout_purchases = (
        split.groupby("id_cliente").producto.agg(set)
        for split in (
            catalogue_sales[catalogue_sales.edad >= 90],
            catalogue_sales[catalogue_sales.edad < 90],
        )
    )
    products_by_popularity = list(
        train_purchases.explode()
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    baseline_hits = 0
    assert set(result.id_cliente) == set(train_purchases.index)
    for customer_id, rows in result.groupby("id_cliente"):
        train_products, holdout_products = train_purchases.loc[
            customer_id
        ], holdout_purchases.get(float(customer_id), set())
        assert list(rows.puesto) == [1, 2, 3, 4, 5][: len(catalogue - train_products)]
        assert len(set(rows.producto) & (catalogue - train_products)) == len(rows)
        assert rows.puntuacion.is_monotonic_decreasing
        assert list(rows.acierto) == [
            product in holdout_products for product in rows.producto
        ]
        baseline_hits += len(
            holdout_products
            & set(
                [
                    product
                    for product in products_by_popularity
                    if product not in train_products
                ][:5]
            )
        )
    assert result.acierto.sum() > 1.1 * baseline_hits


def test_recommends_all_unpurchased_products_from_small_catalogue(spark):
    catalogue_df = make_dataframe(
        spark, PRODUCTS, [(name, "Despensa", 1.0) for name in "abc"]
    )
    rows = [
        make_sale(0, id_cliente=customer_id, producto=name)
        for customer_id, names in ((1, "abc"), (2, "a?"))
        for name in names
    ]
    recommendations_df = recommend(
        make_dataframe(spark, SALES, rows), catalogue_df, groups=2
    )
    assert collect_sorted_tuples(
        recommendations_df, "id_cliente", "puesto", "producto"
    ) == [(2, 1, "b"), (2, 2, "c")]


def test_repurchase_model_meets_auc_and_calibration_thresholds(spark, tables, archive):
    result = (
        repurchase_prediction(spark, tables["sf0.1"])
        .toPandas()
        .set_index("id_cliente")
        .sort_index()
    )
    assert list(result.recencia_dias) == list(
        archive[archive.edad >= 90].groupby("id_cliente").edad.min() - 90
    )
    assert list(result.volvio) == list(
        result.index.isin(archive[archive.edad < 90].id_cliente)
    )
    positive_count = result.volvio.sum()
    ranks = result.probabilidad.rank()
    auc = (ranks[result.volvio].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * (len(result) - positive_count)
    )
    assert auc >= 0.8
    assert abs(result.probabilidad.mean() - result.volvio.mean()) < 0.1


def test_repurchase_model_does_not_leak_holdout_labels(spark, tables):
    sales_df = ARCHIVE.read(spark, tables["sf0.001"])
    is_holdout = col("fecha_compra") > date_sub(
        sales_df.agg(F.max("fecha_compra")).scalar(), 90
    )
    masked_df = sales_df.withColumn("id_cliente", when(~is_holdout, col("id_cliente")))
    before, after = (
        dict(
            collect_sorted_tuples(backtest_repurchase(df), "id_cliente", "probabilidad")
        )
        for df in (sales_df, masked_df)
    )
    assert after == pytest.approx(before)


def test_repurchase_probability_defaults_to_half_with_insufficient_history(spark):
    rows = [
        make_sale(1, fecha_compra=date(2024, 1, 1)),
        make_sale(2, fecha_compra=date(2024, 1, 1) + timedelta(days=90)),
    ]
    assert collect_sorted_tuples(
        backtest_repurchase(make_dataframe(spark, SALES, rows))
    ) == [(7, 0, True, 0.5)]


def test_imputed_categories_match_catalogue(spark, tables):
    rows = records(category_imputation(spark, tables["sf0.01"]))
    assert (
        len(rows)
        == ARCHIVE.read(spark, tables["sf0.01"])
        .where("categoria IS NULL AND producto IS NOT NULL")
        .count()
    )
    assert (
        np.mean(
            [
                row["categoria_predicha"] == row["categoria_catalogo"]
                for row in rows
                if row["categoria_catalogo"]
            ]
        )
        >= 0.95
    )


def test_predicts_categories_for_unseen_and_misspelled_product_names(spark, tables):
    holdout_categories = dict(
        collect_sorted_tuples(
            CATALOGUE.read(spark, tables["sf0.01"]), "producto", "categoria"
        )[::8]
    )
    train_df = ARCHIVE.read(spark, tables["sf0.01"]).where(
        ~col("producto").isin(list(holdout_categories))
    )
    # Synthetic inputs: drop the last character of each held-out name and add one out-of-vocabulary name.
    expected = {name[:-1]: category for name, category in holdout_categories.items()}
    predicted = dict(
        collect_sorted_tuples(
            predict_categories(
                make_dataframe(
                    spark, "producto string", [(n,) for n in [*expected, "§"]]
                ),
                train_df,
            )
        )
    )
    assert (
        np.mean([predicted[name] == category for name, category in expected.items()])
        >= 0.9
    )
    assert predicted["§"] in expected.values()


def test_each_anomaly_type_increases_score_and_is_reported_as_reason(
    spark, runner, tmp_path
):
    typical_sales = [
        make_sale(n, precio_unitario_gtq=10 + n % 3 / 10) for n in range(200)
    ]
    other_customer_sales = [
        make_sale(
            1000 + n,
            id_cliente=8,
            sucursal="Puerto",
            canal_venta="Web",
            metodo_pago="Vale",
        )
        for n in range(200)
    ]
    anomalies = {
        "precio": {"precio_unitario_gtq": 1.0},
        "unidades": {"unidades": 90},
        "sucursal": {"sucursal": "N2"},
        "canal": {"canal_venta": "Web"},
        "pago": {"metodo_pago": "Vale"},
        "producto": {"producto": "Yate"},
    }
    append_rows(tmp_path, ARCHIVE, typical_sales + other_customer_sales)
    append_rows(tmp_path, REVIEWED_EVENTS, [])
    append_rows(
        tmp_path, STORE_LIST, [("N1", "Norte", "Centro"), ("N2", "Norte", "Puerto")]
    )
    data_dir = append_rows(
        tmp_path,
        TILL_EVENTS,
        [
            sending(n, **overrides)
            for n, overrides in enumerate([{}, *anomalies.values()])
        ],
    )
    unusual_sale_scores(spark, data_dir, runner.warehouse.root.path)
    (_, baseline_score, _), *anomalous_rows = collect_sorted_tuples(
        runner.table(SCORES_TABLE_NAME).read(), "id_envio", "puntuacion", "motivo"
    )
    assert [reason for *_, reason in anomalous_rows] == list(anomalies)
    assert min(score for _, score, _ in anomalous_rows) > baseline_score + 2


def test_holdout_fraud_ranks_high_without_label_leakage(spark, tables, tmp_path):
    reviews = records(REVIEWED_EVENTS.read(spark, tables["sf0.1"]))
    holdout_start = max(row["fecha_revision"] for row in reviews) - timedelta(days=13)
    holdout_ids = {
        row["id_envio"]
        for row in reviews
        if row["fecha_revision"] >= holdout_start and row["fraude"] is not None
    }
    scores_df = unusual_sale_scores(spark, tables["sf0.1"]).where("origen = 'reviewed'")
    holdout_pdf = pd.DataFrame(
        [row for row in records(scores_df) if row["id_envio"] in holdout_ids]
    )
    fraud_count = holdout_pdf.fraude.sum()
    ranks = holdout_pdf.puntuacion.rank()
    auc = (
        (ranks[holdout_pdf.fraude].sum() - fraud_count * (fraud_count + 1) / 2)
        / fraud_count
        / (len(holdout_pdf) - fraud_count)
    )
    assert (
        auc >= 0.85
        and holdout_pdf.nlargest(fraud_count, "puntuacion").fraude.mean() >= 0.4
    )

    for dataset in (ARCHIVE, STORE_LIST):
        Path(dataset.path(str(tmp_path))).symlink_to(dataset.path(tables["sf0.1"]))
    append_rows(tmp_path, TILL_EVENTS, [])
    flipped_reviews = [
        row | {"fraude": not row["fraude"]} if row["id_envio"] in holdout_ids else row
        for row in reviews
    ]
    rescored_df = unusual_sale_scores(
        spark, append_rows(tmp_path, REVIEWED_EVENTS, flipped_reviews)
    )
    assert collect_sorted_tuples(
        rescored_df, "id_envio", "puntuacion"
    ) == collect_sorted_tuples(scores_df, "id_envio", "puntuacion")


def test_unseen_store_channel_or_payment_method_increases_score_for_any_customer(
    spark, tables, tmp_path
):
    for dataset in (ARCHIVE, STORE_LIST, REVIEWED_EVENTS):
        Path(dataset.path(str(tmp_path))).symlink_to(dataset.path(tables["sf0.01"]))
    stores_df = STORE_LIST.read(spark, tables["sf0.01"]).withColumnRenamed(
        "nombre", "sucursal"
    )
    archive_rows = records(
        ARCHIVE.read(spark, tables["sf0.01"])
        .dropna()
        .join(stores_df, ["pais", "sucursal"])
        .limit(20)
    )
    other_customer_ids = [archive_rows[0]["id_cliente"], -1, None]
    baseline_rows = [
        row | {"id_cliente": customer_id}
        for row in archive_rows
        for customer_id in (row["id_cliente"], *other_customer_ids)
    ]
    variants = [
        {},
        {"sucursal": "nueva"},
        {"canal_venta": "nuevo"},
        {"metodo_pago": "nuevo"},
    ]
    events = [
        row | {"sucursal": f" {row['codigo']}"} | variant
        for row in baseline_rows
        for variant in variants
    ]
    data_dir = append_rows(
        tmp_path,
        TILL_EVENTS,
        [sending(event_id) | row for event_id, row in enumerate(events)],
    )
    live_rows = collect_sorted_tuples(
        unusual_sale_scores(spark, data_dir).where("origen = 'live'"),
        "id_envio",
        "puntuacion",
    )
    scores = np.array(live_rows)[:, 1].reshape(-1, len(variants))
    assert (scores[:, 1:] > scores[:, :1]).all()
