"""Fourteen hand-made ICU stays with results worked out by hand from the study rules.

Stay n has admission 100 + n, ICU admission 2150-01-01 10:30, ICU discharge five
days later, hospital discharge ten days later, age 60, both first-stay flags,
no renal failure, height 200 cm, weight 80 kg, both stages 0 and no dialysis,
except where a case changes it.  A reading ``h: v`` is charted at 10:05 plus
``h`` hours, which lies in clock hour ``h`` of the stay.  All data is made up.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cohortflow.plans import study
from tests.tables import at, rows_of, write_tables

INTIME = dt.datetime(2150, 1, 1, 10, 30)

URINE = {
    1: {-2: [100], 1: [60, 40], 24: [760], 25: [480], 60: [0], 168: [192], 169: [10]},
    2: {1: [948], 2: [948]},
    4: {3: [240]},
    **{n: {1: [960], 2: [960]} for n in range(5, 13)},
    13: {-24: [100], 1: [100]},
    14: {-2: [100], 0: [100]},
}
CREATININE = {
    1: {-30: [1.0], 2: [1.25, 1.75], 48: [2.0], 49: [3.0], 50: [20.0], 169: [5.0]},
    3: {60: [2.0], 70: [1.0]},
    4: {1: [25.0], 2: [30.0]},
    13: {1: [1.0, 2.0]},
    14: {-5: [1.0], 0: [1.0]},
}


def golden_tables() -> dict[str, list[dict]]:
    stays, comorb, adm, hw, units, s48, s7, rrt, urine, labs, sofa, aps = ([] for _ in range(12))
    for n in range(1, 15):
        stay = dict(
            icustay_id=n, subject_id=1000 + n, hadm_id=100 + n, gender="F", admission_age=60.0,
            ethnicity="WHITE", admission_type="EMERGENCY", los_hospital=10.0, los_icu=5.0,
            intime=INTIME, outtime=INTIME + dt.timedelta(days=5), hospstay_seq=1, icustay_seq=1,
            first_hosp_stay=True, first_icu_stay=True,
        )
        if n == 5:
            stay.update(admission_age=18.0, outtime=dt.datetime(2150, 1, 1, 14, 0))
        if n == 6:
            stay.update(outtime=dt.datetime(2150, 1, 1, 13, 59))
        if n == 7:
            stay.update(admission_age=90.0)
        if n == 8:
            stay.update(first_icu_stay=False)
        if n == 9:
            stay.update(first_hosp_stay=False)
        stays.append(stay)
        if n != 11:
            comorb.append(dict(hadm_id=100 + n, renal_failure=1 if n == 10 else 0))
        if n != 4:
            disch = INTIME + dt.timedelta(days=10)
            adm.append(dict(hadm_id=100 + n, subject_id=1000 + n, dischtime=disch,
                            deathtime=disch if n == 3 else None))
        weight = {2: None, 3: 400.0, 4: 20.0}.get(n, 80.0)
        hw.append(dict(icustay_id=n, height=0.0 if n == 4 else 200.0, weight=weight))
        units.append(dict(icustay_id=n, hadm_id=100 + n, first_careunit="MICU"))
        sofa.append(dict(icustay_id=n, sofa=n))
        aps.append(dict(icustay_id=n, apsiii=10 * n))
        if n != 3:
            s2, s7_ = {1: (2, 3), 2: (None, None), 4: (1, 3)}.get(n, (0, 0))
            s48.append(dict(icustay_id=n, aki_stage_48hr=s2))
            s7.append(dict(icustay_id=n, aki_stage_7day=s7_))
        for h, values in URINE.get(n, {}).items():
            for v in values:
                urine.append(dict(icustay_id=n, charttime=at(h), itemid=1, value=float(v)))
        for h, values in CREATININE.get(n, {}).items():
            for v in values:
                labs.append(dict(hadm_id=100 + n, icustay_id=n, charttime=at(h), creatinine=v))
    for h in (5, 9):
        rrt.append(dict(icustay_id=2, charttime=at(h), dialysis_present=1, dialysis_active=1))
    rrt.append(dict(icustay_id=12, charttime=dt.datetime(2150, 1, 1, 10, 45),
                    dialysis_present=1, dialysis_active=1))
    return dict(
        icustay_detail=stays, elixhauser_quan=comorb, admissions=adm, heightweight=hw,
        icustays=units, kdigo_stages_48hr=s48, kdigo_stages_7day=s7, pivoted_rrt=rrt,
        urineoutput=urine, pivoted_lab=labs, sofa=sofa, apsiii=aps,
    )


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    inputs = write_tables(spark, str(root / "in"), golden_tables())
    return study.Study(spark, inputs, str(root / "out"))


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_cohort_labels_and_body_size(golden):
    got = rows_of(
        golden.job("cohort_demographics"),
        "icustay_id", "dialysis_flag", "dialysis_starttime", "death_hosp", "bmi",
    )
    assert got == [
        (1, 0, None, 0, 20.0),
        (2, 1, 5, 0, None),
        (3, 0, None, 1, 100.0),
        (4, 0, None, None, None),
        (5, 0, None, 0, 20.0),
    ]


def test_urine_series(golden):
    got = rows_of(golden.job("urine_series"))
    assert got == sorted([
        (1, -2, 100.0, 100.0, 1.0), (1, 1, 100.0, 100.0, 1.0), (1, 24, 760.0, 100.0, 7.6),
        (1, 25, 480.0, 100.0, 4.8), (1, 168, 192.0, 100.0, 1.92), (1, 169, 10.0, 100.0, 0.1),
        (2, 1, 948.0, 948.0, 1.0), (2, 2, 948.0, 948.0, 1.0),
        (4, 3, 240.0, 240.0, 1.0),
        (5, 1, 960.0, 960.0, 1.0), (5, 2, 960.0, 960.0, 1.0),
    ], key=repr)


def test_creatinine_series(golden):
    got = rows_of(golden.job("creatinine_series"))
    assert got == sorted([
        (1, -30, 1.0, 1.0, 1.0), (1, 2, 1.5, 1.0, 1.5), (1, 48, 2.0, 1.0, 2.0),
        (1, 49, 3.0, 1.0, 3.0), (1, 169, 5.0, 1.0, 5.0),
        (3, 60, 2.0, 2.0, 1.0), (3, 70, 1.0, 2.0, 0.5),
    ], key=repr)


def test_model_features(golden):
    df = golden.job("model_features")
    assert df.columns == study.MODEL_COLUMNS
    got = {r["icustay_id"]: r for r in df.collect()}
    expected = {
        1: (0, 0, 0, 2.0, 1.0, 2.0, 3.0, 2.0, 3.0, 0.25, 0.1),
        2: (1, 0, 1, None, None, None, None, None, None, 1.0, 1.0),
        3: (0, 1, 1, None, None, None, 2.0, 0.0, 1.0, None, None),
        4: (0, None, 1, None, None, None, None, None, None, 0.5, 0.5),
        5: (0, 0, 0, None, None, None, None, None, None, 1.0, 1.0),
    }
    assert sorted(got) == sorted(expected)
    cols = ["dialysis_flag", "death_hosp", "dialysis_or_death", *study.FEATURE_COLUMNS]
    for stay, want in expected.items():
        for col, w in zip(cols, want):
            assert close(got[stay][col], w), (stay, col, got[stay][col], w)


def test_stages_and_histogram(golden):
    got = rows_of(golden.job("stage_outcomes"), "icustay_id", "dialysis_or_death", "kidgo_2d", "kidgo_7d")
    assert got == [(1, 0, 2, 3), (2, 1, 0, 0), (3, 1, None, None), (4, 1, 1, 3), (5, 0, 0, 0)]
    hist = golden.job("stage_histogram")
    assert [tuple(r) for r in hist.collect()] == [
        (0, 1 / 3544), (1, 0.0), (2, 0.0), (3, 1 / 3544)
    ]


def test_run_resumes_without_redoing_saved_results(golden):
    first = {r["job"]: r["row_count"] for r in golden.run().collect()}
    before = {name: golden.store.versions(name) for name in study.SAVED_JOBS}
    again = {r["job"]: r["row_count"] for r in golden.run().collect()}
    after = {name: golden.store.versions(name) for name in study.SAVED_JOBS}
    assert first == again
    assert before == after
    assert first == {
        "cohort_demographics": 5, "urine_series": 11, "creatinine_series": 7,
        "model_features": 5, "stage_outcomes": 5, "stage_histogram": 4,
    }
