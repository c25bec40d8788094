import json
import random
from collections import Counter

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    encounter,
    create_df,
    get_single_data_file,
    run_sql,
    collect_tuples,
)
from wardline.models import queries
from wardline.models.communities import code_communities, propagate_labels
from wardline.models.odds_ratios import (
    COUNT_PREDICTORS,
    PREDICTORS,
    compute_odds_ratios,
)
from wardline.models.predictors import LengthOfStayPredictor, ReadmissionRiskPredictor
from wardline.models.segments import FEATURES, SEGMENT_COUNT_COLUMNS, segment_patients
from wardline.models.unusual import compute_anomaly_scores
from wardline.operators.clustering import run_lloyd_iterations
from wardline.sources.tables import read_bronze
from wardline.statements import prepend_ctes


def area_under_roc(scores, labels):
    n_positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def split_by_holdout_patients(scores, sql, data_dir):
    """Run a query and split its rows into training and holdout sets using the patient split in `scores`."""
    assert scores.groupby("patient_nbr", dropna=False).held_out.nunique().max() == 1
    assert 0.15 < scores.drop_duplicates("patient_nbr").held_out.mean() < 0.25
    pdf = run_sql(prepend_ctes(sql), data_dir).to_pandas()
    assert len(pdf) == len(scores)
    pdf = pdf.merge(scores[["patient_nbr", "held_out"]].drop_duplicates()).dropna(
        subset="y"
    )
    return pdf[~pdf.held_out], pdf[pdf.held_out]


def test_risk_model_is_calibrated_and_outperforms_prior_admissions_baseline(
    spark, medium_data, tmp_path
):
    scores = (
        ReadmissionRiskPredictor(str(tmp_path))
        .train(read_bronze(spark, medium_data))
        .toPandas()
    )
    sql = "SELECT patient_nbr, coalesce(n_number_inpatient, 0) AS x, readmitted_30d_flag AS y FROM cleaned"
    _, baseline = split_by_holdout_patients(scores, sql, medium_data)
    holdout = scores[scores.held_out].dropna(subset="readmitted_30d_flag")
    auc = area_under_roc(holdout.risk, holdout.readmitted_30d_flag)

    assert scores.risk.between(0, 1).all()
    assert abs(holdout.risk.mean() - holdout.readmitted_30d_flag.mean()) < 0.03
    assert auc > area_under_roc(baseline.x, baseline.y)
    assert json.loads(get_single_data_file(tmp_path / "metrics").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_length_of_stay_model_outperforms_linear_medication_baseline(
    spark, medium_data, tmp_path
):
    scores = (
        LengthOfStayPredictor(str(tmp_path))
        .train(read_bronze(spark, medium_data))
        .toPandas()
    )
    sql = """SELECT patient_nbr, coalesce(n_num_medications, 0) AS x,
                    if(n_time_in_hospital BETWEEN 1 AND 14, n_time_in_hospital, NULL) AS y FROM cleaned"""
    training, baseline = split_by_holdout_patients(scores, sql, medium_data)
    linear_model = np.polynomial.Polynomial.fit(training.x, training.y, 1)
    rmse = np.sqrt(
        ((scores.expected_days - scores.los_days)[scores.held_out] ** 2).mean()
    )

    assert scores.expected_days.between(1, 14).all()
    assert rmse < np.sqrt(((linear_model(baseline.x) - baseline.y) ** 2).mean())
    assert json.loads(get_single_data_file(tmp_path / "metrics").read_text())[
        "root_mean_squared_error"
    ] == pytest.approx(rmse)


@pytest.mark.parametrize("predictor", [ReadmissionRiskPredictor, LengthOfStayPredictor])
def test_saved_model_scores_new_data_without_id_or_outcome_leakage(
    spark, awkward_data, tmp_path, predictor
):
    predictor(str(tmp_path)).train(read_bronze(spark, awkward_data))
    new_rows = [
        encounter(encounter_id="1", patient_nbr="1", readmitted="NO"),
        encounter(encounter_id="2", patient_nbr="2", readmitted="<30"),
        encounter(
            encounter_id="3", admission_type_id="never seen", number_inpatient="9" * 18
        ),
        {"encounter_id": "4"},
    ]
    scored_df = predictor(str(tmp_path)).score(create_df(spark, "encounters", new_rows))
    predictions = [
        prediction
        for _, prediction in collect_tuples(
            scored_df, "encounter_id", predictor.estimate
        )
    ]
    low, high = predictor.target_range
    assert predictions[0] == predictions[1] and all(
        low <= prediction <= high for prediction in predictions
    )


@pytest.mark.parametrize("predictor", [ReadmissionRiskPredictor, LengthOfStayPredictor])
@pytest.mark.parametrize(
    "rows",
    [[{}], [encounter(patient_nbr=str(n)) for n in range(9)]],
    ids=["none", "constant"],
)
def test_model_scores_with_null_or_constant_training_data(
    spark, tmp_path, predictor, rows
):
    scores = collect_tuples(
        predictor(str(tmp_path)).train(create_df(spark, "encounters", rows)),
        predictor.estimate,
    )
    low, high = predictor.target_range
    assert len(scores) == len(rows) and all(
        low <= prediction <= high for (prediction,) in scores
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_odds_ratios_match_maximum_likelihood_estimates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    count_columns = ", ".join(f"n_{name}" for name in COUNT_PREDICTORS)
    sql = f"SELECT {count_columns}, coalesce(t_insulin IN ('Up', 'Down'), false), 1, readmitted_30d_flag FROM cleaned"
    rows = run_sql(prepend_ctes(sql), data_dir).to_pandas().dropna().to_numpy(float)
    x = rows[:, :-1]
    y = rows[:, -1]
    coefficients = np.zeros(7)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))

    actual = queries.readmission_odds_ratios(spark, data_dir).collect()
    expected = dict(zip((*PREDICTORS, "intercept"), np.exp(coefficients)))
    assert {row.term: row.odds_ratio for row in actual} == pytest.approx(
        expected, rel=1e-9
    )
    assert {row.n_rows for row in actual} == {len(rows)}


@pytest.mark.parametrize(
    "outcomes", [[], ["<30"], ["NO", "NO"], ["NO", "<30"], ["NO", "<30", "NO"]]
)
def test_odds_ratios_include_all_terms_without_unique_maximum(spark, outcomes):
    rows = [
        encounter(**dict.fromkeys(COUNT_PREDICTORS, str(n)), readmitted=label)
        for n, label in enumerate(outcomes)
    ]
    assert (
        collect_tuples(
            compute_odds_ratios(create_df(spark, "encounters", rows)), "n_rows"
        )
        == [(len(rows),)] * 7
    )


def test_odds_ratios_converge_with_extreme_outlier(spark, small_data):
    def fit_with_outliers(*outcomes):
        outlier = encounter(**dict.fromkeys(COUNT_PREDICTORS, "1")) | {
            "number_inpatient": str(10**15)
        }
        outliers_df = create_df(
            spark,
            "encounters",
            [outlier | {"readmitted": outcome} for outcome in outcomes],
        ).coalesce(1)
        return dict(
            collect_tuples(
                compute_odds_ratios(
                    read_bronze(spark, small_data).unionByName(outliers_df)
                ),
                "term",
                "odds_ratio",
            )
        )

    # Any positive coefficient fits a readmitted outlier perfectly; a non-readmitted one forces the coefficient to zero.
    baseline = fit_with_outliers()
    assert baseline["number_inpatient"] > 1.1 and fit_with_outliers(
        "<30"
    ) == pytest.approx(baseline, rel=1e-9)
    assert fit_with_outliers("NO")["number_inpatient"] == pytest.approx(1, rel=1e-9)


def squared_distances(points, segments):
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in np.unique(segments)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segmentation_converges_near_optimum_and_is_deterministic(
    spark, medium_data, tmp_path, configure
):
    outlier = encounter(
        patient_nbr="outlier", **dict.fromkeys(SEGMENT_COUNT_COLUMNS, "1")
    ) | {"number_emergency": "5000"}
    bronze_df = read_bronze(spark, medium_data).unionByName(
        create_df(spark, "encounters", [outlier])
    )
    segmented_df = segment_patients(bronze_df, str(tmp_path / "first"))
    patients = segmented_df.toPandas()
    points, segments = patients[list(FEATURES)].to_numpy(), patients.segment.to_numpy()
    points = points / points.std(axis=0)
    distances = squared_distances(points, segments)

    def compute_random_init_cost(seed):
        initial_indices = [
            points[:, -1].argmax(),
            *np.random.default_rng(seed).choice(len(points), 4),
        ]
        trial_distances = ((points[:, None] - points[initial_indices]) ** 2).sum(axis=2)
        for _ in range(60):
            trial_distances = squared_distances(points, trial_distances.argmin(axis=1))
        return trial_distances.min(axis=1).sum()

    assert sorted(set(segments)) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances[np.arange(len(points)), segments].sum() <= 1.03 * min(
        map(compute_random_init_cost, range(8))
    )
    centroids_df = spark.read.parquet(str(tmp_path / "first/centres"))
    assert collect_tuples(centroids_df, "segment", "n_patients") == list(
        enumerate(np.bincount(segments))
    )

    configure({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    assert_same_rows(
        segment_patients(bronze_df.repartition(5), str(tmp_path / "second")),
        segmented_df,
    )


@pytest.mark.parametrize("n_profiles", [0, 1, 3, 5])
def test_few_distinct_profiles_get_one_segment_each(spark, tmp_path, n_profiles):
    rows = [
        encounter(
            patient_nbr=f"{days}-{copy}", **dict.fromkeys(SEGMENT_COUNT_COLUMNS, "1")
        )
        | {"time_in_hospital": str(days)}
        for days in range(n_profiles)
        for copy in range(1 + 20 * days)
    ]
    pairs = set(
        collect_tuples(
            segment_patients(create_df(spark, "encounters", rows), str(tmp_path)),
            FEATURES[0],
            "segment",
        )
    )
    assert sorted(segment for _, segment in pairs) == list(range(n_profiles))


def test_extreme_outlier_does_not_collapse_other_segments(spark, tmp_path):
    stay_lengths = ["1", "2", "3", "4", "5", "9" * 18]
    base_row = encounter(**dict.fromkeys(SEGMENT_COUNT_COLUMNS, "1"))
    rows = [
        base_row | {"patient_nbr": days, "time_in_hospital": days}
        for days in stay_lengths
    ]
    segmented_df = segment_patients(create_df(spark, "encounters", rows), str(tmp_path))
    assert {row.segment for row in segmented_df.collect()} == set(range(5))


def test_empty_cluster_is_reinitialised(spark):
    points_df = spark.createDataFrame(
        [(x,) for x in (0.0, 1.0, 10.0, 11.0, 30.0)], "x double"
    ).coalesce(1)
    cluster_col = run_lloyd_iterations(
        points_df, ["x"], np.ones(1), np.array([[0.0], [500.0], [900.0]])
    )
    assert collect_tuples(points_df.select("x", cluster_col)) == [
        (0, 0),
        (1, 0),
        (10, 2),
        (11, 2),
        (30, 1),
    ]


def run_label_propagation(spark, edges):
    rows = [*edges, *((b, a, weight) for a, b, weight in edges)]
    return dict(
        collect_tuples(
            propagate_labels(
                spark.createDataFrame(
                    rows, "code int, other int, weight long"
                ).coalesce(1)
            )
        )
    )


def has_converged(labels, edges):
    adjacency = {
        code: [(a + b - code, weight) for a, b, weight in edges if code in (a, b)]
        for code in labels
    }
    for code, neighbours in adjacency.items():
        votes = Counter({labels[code]: max(weight for _, weight in neighbours)})
        for neighbour, weight in neighbours:
            votes[labels[neighbour]] += weight
        if min(votes, key=lambda label: (-votes[label], label)) != labels[code]:
            return False
    return True


def test_label_propagation_converges_on_long_chain(spark):
    chain = [(code, code + 1, 1) for code in range(23)]
    assert run_label_propagation(spark, chain) == dict.fromkeys(range(24), 0)


def test_label_propagation_does_not_oscillate(spark):
    # With synchronous updates, the nodes of the cycle 2-4-3-5 oscillate between two labels.
    edges = [(0, 1, 1), (1, 2, 1), (2, 4, 1), (2, 5, 1), (3, 4, 1), (3, 5, 1)]
    assert has_converged(run_label_propagation(spark, edges), edges)


def test_detects_planted_communities_in_noisy_data(spark):
    rng = random.Random(6)
    code_groups = [[f"{prefix}{n:02}" for n in range(8)] for prefix in range(1, 6)]
    all_codes = [code for group in code_groups for code in group]
    diagnoses = [
        rng.sample(rng.choice([*code_groups, all_codes]), 3) for _ in range(3_000)
    ]
    diagnoses += [["V01", "v02 ", None]] * 6 + [["E900", "E900", " ? "]]
    rows = (
        encounter(diag_1=first, diag_2=second, diag_3=third)
        for first, second, third in diagnoses
    )
    actual = code_communities(create_df(spark, "encounters", rows)).toPandas()
    assert sorted(actual.groupby("community").diag_code.agg(sorted)) == [
        *code_groups,
        ["E900"],
        ["V01", "V02"],
    ]
    assert (
        actual.groupby("community").diag_code.transform("size") == actual.community_size
    ).all()
    assert actual.cohesion.isna().sum() == 1 and actual.cohesion.min() > 0.9


def test_anomaly_scores_flag_implausible_combinations_not_rare_values(spark):
    rng = random.Random(7)

    def make_encounter(encounter_id, days, insulin):
        diabetes_med = "No" if insulin == "No" else "Yes"
        counts = {
            "time_in_hospital": str(days),
            "num_medications": str(days * 4 + rng.randrange(4)),
        }
        return encounter(
            encounter_id=encounter_id,
            insulin=insulin,
            diabetesmed=diabetes_med,
            number_emergency="0",
            **counts,
        )

    rows = [
        make_encounter("usual", rng.randint(1, 14), rng.choice(["No", "Steady"]))
        for _ in range(3_000)
    ] + [
        make_encounter("rushed", 1, "No") | {"num_medications": "55"},
        make_encounter("contradictory", 5, "Steady") | {"diabetesmed": "No"},
        make_encounter("merely rare", 5, "No") | {"number_emergency": "40"},
        make_encounter("merely misspelt", 5, "STEADY"),
        make_encounter("breaks a rule", 20, "No"),
    ]
    scores = (
        compute_anomaly_scores(create_df(spark, "encounters", rows))
        .toPandas()
        .set_index("encounter_id")
    )
    assert len(scores) == len(rows) - 1 and "breaks a rule" not in scores.index
    assert set(scores.score.nlargest(2).index) == {"rushed", "contradictory"}
    assert scores.worst_pair["rushed"] == "time_in_hospital|num_medications"
    assert scores.score["merely rare"] < 1 and scores.score["merely misspelt"] < 1


def test_anomaly_scores_flag_conflicts_in_secondary_diagnoses_and_rare_drugs(spark):
    rng = random.Random(8)

    def make_encounter(encounter_id):
        code = rng.choice(["410", "480", "530"])
        alternatives = [("glipizide", "glyburide"), ("acarbose", "miglitol")]
        drugs = {
            rng.choice(drug_pair): rng.choice(["No", "Steady"])
            for drug_pair in alternatives
        }
        return encounter(encounter_id=encounter_id, diag_2=code, diag_3=code, **drugs)

    rows = [make_encounter("usual") for _ in range(2_000)] + [
        make_encounter("diagnoses") | {"diag_2": "410", "diag_3": "530"},
        encounter(encounter_id="drugs", glipizide="Steady", glyburide="Steady"),
    ]
    top_anomalies = (
        compute_anomaly_scores(create_df(spark, "encounters", rows))
        .toPandas()
        .nlargest(2, "score")
    )
    assert set(zip(top_anomalies.encounter_id, top_anomalies.worst_pair)) == {
        ("diagnoses", "diag_2|diag_3"),
        ("drugs", "glipizide|glyburide"),
    }
