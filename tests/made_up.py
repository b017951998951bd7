"""Small synthetic service tables for the tests. Many rows are deliberately corrupted."""

import hashlib
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmon.income import INCOME_CONTRACT
from sparkmon.sources.tables import SCHEMAS

START = datetime(2025, 3, 9, tzinfo=UTC)
CORE_MODEL_NAME = "income-core"
BOUNDS = {
    "age": (17, 90),
    "education_num": (1, 16),
    "capital_gain": (0, 99_999),
    "capital_loss": (0, None),
    "hours_per_week": (1, 99),
}
LEVELS = {
    "workclass": ["Private", "Self-emp-inc", "Public"],
    "marital_status": ["Single", "Married"],
    "occupation": ["Sales", "Exec-managerial", "Baker's \\ ${mate}"],
    "relationship": ["Alone", "Partner"],
    "race": ["A", "B", "1"],
    "sex": ["Female", "Male"],
    "native_country": ["Here", "There", "Île"],
}
NULLABLE_FEATURES = ("workclass", "occupation", "native_country")
VALID_FEATURES = {
    name: LEVELS[name][0] if name in LEVELS else BOUNDS[name][0] + 3
    for name in INCOME_CONTRACT.names
}

_random = random.Random(7)


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, schema: str, rows):
    """Create a DataFrame from dicts or tuples. ``schema`` is a table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    columns = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records))


def collect_sorted_rows(df, *sort_columns: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def write(data_dir, **tables: list[dict]) -> str:
    """Append rows to the tables in ``data_dir``, writing one new Parquet file per table."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def make_respondent(**overrides) -> dict:
    features = {name: _random.choice(levels) for name, levels in LEVELS.items()} | {
        "age": _random.randint(17, 75),
        "education_num": _random.randint(6, 16),
        "capital_gain": _random.choice([0] * 8 + [_random.randint(1, 20_000)]),
        "capital_loss": 0,
        "hours_per_week": _random.choice(
            [40, 40, 34, 35, 44, 45, _random.randint(1, 99)]
        ),
    }
    logit = (
        -9
        + 0.55 * features["education_num"]
        + 2.5 * (features["marital_status"] == "Married")
    )
    return (
        features
        | {
            "income": (
                ">50K" if _random.random() < 1 / (1 + math.exp(-logit)) else "<=50K"
            )
        }
        | overrides
    )


def body(*records) -> str:
    return json.dumps({"records": list(records)})


def make_predict_call(
    call_id: int, payload: str | None, version: str | None = "3"
) -> dict:
    return {
        "call_id": call_id,
        "request_id": f"r{call_id % 5}",
        "received_at": at(minutes=call_id),
        "model_name": CORE_MODEL_NAME,
        "model_version": version,
        "body": payload,
    }


def _generate_feature_specs():
    for ordinal, feature in reversed(list(enumerate(INCOME_CONTRACT.features, 1))):
        minimum, maximum = BOUNDS.get(feature.name, (None, None))
        yield {
            "feature": feature.name,
            "ordinal": ordinal,
            "kind": feature.kind,
            "minimum": minimum,
            "maximum": maximum,
            "allowed": LEVELS.get(feature.name, []),
            "allows_missing": feature.name in NULLABLE_FEATURES,
            "bucket_edges": [1, 10, 40] if maximum else [],
        }


def _generate_model_versions():
    tag_values = [
        "0.9",
        " 8.1e-01\t",
        "91%",
        "0,7",
        "",
        None,
        "1e999",
        "NaN",
        "-.5",
        "1d",
    ]
    versions = [
        (CORE_MODEL_NAME, "1"),
        (CORE_MODEL_NAME, "2"),
        (CORE_MODEL_NAME, "3"),
        (CORE_MODEL_NAME, "10"),
        ("side", "1"),
        ("side", "2"),
        ("idle", "1"),
    ]
    for i, (name, version) in enumerate(versions):
        terms = [
            {"feature": "education_num", "level": None, "weight": 0.125 * (i + 1)},
            {"feature": "age", "level": None, "weight": 0.03125 * (i == 0)},
            {"feature": "marital_status", "level": "Married", "weight": 0.75 * i},
            {
                "feature": "occupation",
                "level": LEVELS["occupation"][i % 3],
                "weight": -0.25,
            },
        ]
        tags = [
            {"key": f"{k}_f1", "value": value} for k, value in enumerate(tag_values)
        ] + [{"key": "F1", "value": "1"}]
        yield {
            "model_name": name,
            "model_version": version,
            "created_at": at(days=-9 + i // 3),
            "intercept": -5.0,
            "terms": [] if name == "idle" else terms,
            "tags": [tags, [], None][i % 3],
        }


def _generate_registry_actions():
    for action_id in _random.sample(range(1, 200), 60):
        started_at = at(minutes=_random.randint(0, 30) * 97, seconds=59)
        yield {
            "action_id": action_id,
            "model_name": _random.choice(
                [CORE_MODEL_NAME, CORE_MODEL_NAME, "side", "unknown"]
            ),
            "action": _random.choice(
                ["promote", "promote", "rollback", "rollback", "Promote"]
            ),
            "target_version": _random.choice([None, None, "1", "2", "3", "10", "99"]),
            "started_at": started_at,
            "ended_at": started_at
            + timedelta(seconds=_random.choice([0, 2, 7_200, -30, 10**9])),
        }


def _generate_census_files():
    def make_line(**overrides) -> str:
        fields = [
            str(value)
            for value in map(make_respondent(**overrides).get, INCOME_CONTRACT.columns)
        ]
        return ", ".join([*fields[:2], "7", "grade", *fields[2:]])

    edge_case_lines = [
        "",
        " \t, starts empty",
        "too, short",
        make_line() + ", too long",
        make_line(
            age="+039",
            education_num="nine",
            capital_gain="9" * 20,
            capital_loss="1.0",
            hours_per_week="",
        ),
        make_line(
            workclass="?", sex="?", race="", relationship="two  words", income=">50K.. "
        ),
        "\t " + make_line().replace(", ", " \t,\v ") + " \f",
    ]
    files = {
        "a.data": (
            "development",
            "\n".join(
                [make_line() for _ in range(400)] + edge_case_lines + edge_case_lines
            )
            + "\n",
        ),
        "B é.test": (
            "test",
            "\r\n".join(
                [make_line()] + [make_line() + "." for _ in range(60)] + edge_case_lines
            ),
        ),
        "empty.test": ("test", ""),
        "gone.data": ("development", None),
        "altered.data": ("development", make_line()),
    }
    for name, (role, content) in files.items():
        checksum = hashlib.sha256(
            ((content or "") + "\n" * name.startswith("altered")).encode()
        ).hexdigest()
        yield {
            "file_name": name,
            "role": role,
            "pinned_sha256": checksum,
            "content": content,
        }


def _generate_respondents():
    valid_rows = [make_respondent() for _ in range(400)]
    invalid_rows = [
        make_respondent(age=150, workclass="private", income=None),
        make_respondent(
            age=16, sex="__missing__", native_country="__missing__", income=">50K."
        ),
        make_respondent(
            age=None, capital_gain=-5, hours_per_week=None, race=None, income=""
        ),
        make_respondent(capital_gain=None, capital_loss=10**9, race=""),
        dict.fromkeys(INCOME_CONTRACT.columns),
        *(
            make_respondent(native_country=f"{letter}\U0001f30d{i}")
            for i in range(12)
            for letter in "aｚ"
        ),
    ]
    extracts = [
        ("development", valid_rows),
        ("development", valid_rows[:30] + invalid_rows),
        ("development", valid_rows[:20] * 2),
        ("development", [make_respondent(income="<=50K") for _ in range(10)]),
        (
            "development",
            [
                row | {"age": 20 if row["income"] == ">50K" else 60}
                for row in valid_rows[:40]
            ],
        ),
        (
            "development",
            [
                row | {"sex": LEVELS["sex"][row["income"] == ">50K"]}
                for row in valid_rows[40:80]
            ],
        ),
        (
            "development",
            [make_respondent(income=">50K") for _ in range(9)]
            + [make_respondent(income="<=50K")],
        ),
        (
            "test",
            [make_respondent() for _ in range(250)]
            + valid_rows[:5]
            + [valid_rows[5] | {"income": "?"}]
            + invalid_rows[:5],
        ),
        ("test", valid_rows[:20][::-1] * 2),
        ("test", valid_rows[:20]),
    ]
    rows = [
        row | {"extract_id": i, "role": role}
        for i, (role, extract) in enumerate(extracts)
        for row in extract
    ]
    return [row | {"record_id": 3 * i} for i, row in enumerate(rows)]


def _generate_predictions():
    for i in range(900):
        day = i // 300 if i < 890 else 7
        model_name = (
            "late"
            if day == 2 and i % 10 == 0
            else _random.choice([CORE_MODEL_NAME, CORE_MODEL_NAME, "side"])
        )
        features = make_respondent()
        if day == 1:
            features |= {
                "age": features["age"] + 20.5,
                "capital_gain": _random.random(),
                "race": f"new{i % 40}",
            }
        if day == 2:
            features |= {
                "occupation": None,
                "hours_per_week": _random.choice([None, 40, -0.0, 500]),
            }
        delay_seconds = _random.choice([0] * 9 + [600, 601, 9_000])
        yield features | {
            "id": 2 * i,
            "request_id": _random.choice(["shared", f"r{i // 3}"]),
            "ts": at(
                days=day,
                seconds=i % 300 // 2 * 575 - (delay_seconds if i % 300 > 40 else 0),
            ),
            "model_name": model_name,
            "model_version": _random.choice(["1", "2", "10"]),
            "probability": (
                _random.choice([0.0, 0.5, 1.0])
                if model_name == "side"
                else _random.random() ** (3 - day % 3)
            ),
            "prediction": _random.randint(0, 1),
            "latency_ms": _random.choice([None, 0.0, 0.0, 9 * _random.random()]),
            "batch_size": _random.choice([1, 1, 2, None]),
        }


def _generate_outcomes():
    rows = [
        {
            "outcome_id": i,
            "prediction_id": _random.choice(
                [8, _random.randint(0, 1_500), 2 * _random.randint(0, 750)]
            ),
            "income": _random.choice([">50K", "<=50K", "<=50K", None, ">50k"]),
            "observed_at": at(days=_random.randint(10, 13)),
        }
        for i in range(900)
    ]
    return rows + rows[::9]


def _generate_request_log():
    rows = []
    for i in range(700):
        started_at = at(
            seconds=_random.choice(
                [300 * _random.randint(0, 40), _random.randint(0, 170_000)]
            )
        )
        duration_us = _random.choice(
            [0, 2_500, 15_000, 50_000, -7, 3 * 10**9, _random.randint(1, 120_000)]
        )
        load_test_fields = (
            {
                "load_run": i % 2,
                "load_scenario": _random.choice(['c1, "b1"', " c8", None]),
            }
            if i % 5 == 0
            else {}
        )
        rows.append(
            {
                "log_id": i,
                "request_id": _random.choice(["shared", f"r{i // 3}"]),
                "model_name": _random.choice(
                    [CORE_MODEL_NAME, CORE_MODEL_NAME, "side"]
                ),
                "endpoint": _random.choice(["/predict"] * 6 + ["/Predict", "/é"]),
                "method": "POST",
                "status_code": _random.choice([200] * 5 + [-1, 422, 503, 600]),
                "error_type": _random.choice([None, "", "timeout"]),
                "started_at": started_at,
                "ended_at": started_at + timedelta(microseconds=duration_us),
                "batch_size": _random.choice([1, 1, 0, 32, None]),
                "model_version": _random.choice(["1", "10", "2", "", None]),
                "warmup": _random.choice([None, False, True]),
            }
            | load_test_fields
        )
    long_running_request = {
        "log_id": 700,
        "request_id": "shared",
        "endpoint": "/predict",
        "ended_at": at(days=2_000_000),
    }
    return rows + rows[::7] + [rows[3]] * 300 + [rows[1] | long_running_request]


def _generate_service_events():
    for i in range(150):
        yield {
            "id": i,
            "ts": at(
                days=_random.choice([0, 0, 7]),
                seconds=_random.choice([86_000, 300 * _random.randint(0, 30)]),
            ),
            "model_name": _random.choice(
                [CORE_MODEL_NAME, CORE_MODEL_NAME, "side", "unknown"]
            ),
            "request_id": _random.choice([None, "shared", f"r{i}"]),
            "kind": _random.choice(
                ["model_reload_failed", "model_reload_failed", "inference_error"]
            ),
            "status_code": _random.choice([None, 422, 500]),
            "detail": _random.choice([None, "two\nlines"]),
        }


def _generate_training_runs():
    valid_params = (
        '{"C": 0.25, "n": 200, "x": 1.0, "on": false, "S": "l2 \\"7\\"", "z": null}'
    )
    param_variants = [valid_params, "{}", '{"C": 1', "[1]", None]
    for i in range(160):
        evidence = {
            "n_drifted": _random.choice([None, 0, 2, 2]),
            "n_schema_failures": _random.choice([None, 0, 1]),
            "forced": _random.choice([None, False, True]),
            "fit_error": _random.choice([None] * 9 + [""]),
            "validation_errors": _random.choice([None, 0, 0, 3]),
            "candidate_auc": _random.choice(
                [None, 0.1, 0.85, 0.92, 0.921, 0.922, 0.95]
            ),
            "incumbent_auc": _random.choice([None, 0.92, 0.92]),
        } | {
            f"{role}_{percentile}_ms": _random.choice([None, 0.0, 3.0, 4.5, 51.0])
            for role in ("candidate", "incumbent")
            for percentile in ("p50", "p95")
        }
        yield {
            "run_id": f"{_random.choice('aBé')}{i}",
            "experiment": _random.choice(
                [CORE_MODEL_NAME, CORE_MODEL_NAME, f"sweep{i % 9}"]
            ),
            "run_name": _random.choice([None, f"run {i}"]),
            "estimator": _random.choice([None, "logistic_regression"]),
            "status": _random.choice(["FINISHED", "FINISHED", "FAILED"]),
            "start_time": at(hours=_random.randint(0, 3)),
            "random_state": _random.choice([None, 42]),
            "params": _random.choice(param_variants),
            "train_rows": _random.choice([None, 4_999, 5_000, 5_000]),
            "validation_roc_auc": _random.choice([None, 0.8, 0.9]),
            "evidence": evidence if i % 8 else None,
        }


def _generate_result_files():
    metrics = {
        "n_rows": 10,
        "roc_auc": 0.9,
        "f1": "0.5",
        "recall": None,
        "brier": True,
        "accuracy": 1,
    }
    runs = [
        {
            "run_name": "a",
            "training_seconds": 2,
            "evaluations": {"train": metrics, "validation": {"roc_auc": 0.8}},
        },
        {
            "run_name": "b",
            "training_seconds": "slow",
            "evaluations": {"other": metrics, "test": None},
        },
        {"evaluations": {}},
        None,
    ]
    decision = {
        "decision": "reject",
        "failed_criteria": ["b", "a"],
        "candidate_holdout_metrics": {"roc_auc": 0.8},
        "incumbent_holdout_metrics": {"roc_auc": 0.9},
        "candidate_latency": {"p95_ms": "n/a"},
    }
    details = {
        "full": {
            "triggered": True,
            "drift": {"n_drifted": 2, "schema_failures": [{}]},
            "decision": decision,
        },
        "bare": {"triggered": False, "decision": None, "error": "boom"},
        "text": {"triggered": "true"},
        "list": [1],
    }
    trials_header = "scenario,expect_drift,input_drift_detected,n_drifted_features,max_psi,roc_auc,scorable\n"
    load_test_header = "batch_size,throughput_rps,scenario,concurrency,server_thread_pin,requests_failed,host_busy_before_run,x\n"
    notes = [
        "It is Production-Ready and battle-tested.",
        *(
            "",
            "",
            "Is it zero downtime?",
            "  | zero downtime | **No** |",
            "Fully reproducible on one machine.",
        ),
        *(
            "fully reproducible",
            "",
            "",
            "enterprise-grade",
            "",
            "but never so",
            "state-of-the-art",
            "",
            "",
        ),
        "infinitely scalable, or not",
    ]
    files = [
        ("one", "training", json.dumps({"selected_run": "a", "runs": runs}, indent=2)),
        ("one", "retraining", json.dumps({"details": details}, indent=2)),
        ("one", "rollback", '{"overall_traffic": {"failed": 3}}'),
        (
            "one",
            "load_test",
            load_test_header
            + "1,9.5,b,1,1,2,False,0\n1,9.5,a,1,1,n/a,true\n\n1,9.5,,1,1\n",
        ),
        ("one", "load_test", load_test_header + "32,99,c,1,1,1.5,True\n"),
        ("one", "load_test", "scenario,cold_start_seconds\nd,1e0\nd,1e0\nd,inf"),
        (
            "one",
            "drift_trials",
            trials_header
            + "no_drift,False,True,1,.3,.9,True\nno_drift,False,False,0,,.8,True\n,True\n",
        ),
        (
            "one",
            "drift_latency",
            "windows_to_detection,scenario\n3.0,no_drift\n,no_drift\nx,no_drift\n1.0,other\n",
        ),
        ("one", "notes", "\r\n".join(notes) + "\r\n"),
        ("two", "training", json.dumps({"selected_run": "a", "runs": runs})[:-1]),
        ("two", "smoke", "[]"),
        ("two", "drift", "{} {}"),
        ("two", "load_test", load_test_header),
        (
            "two",
            "drift_trials",
            trials_header + "big,True,True,3,2,0.6,\nbig,,True,3,2,0.7,True",
        ),
        ("two", "notes", None),
        ("three", "training", '{"runs": {"a": 1}}'),
        ("three", "load_test", None),
    ]
    for i, (study, kind, content) in enumerate(files):
        yield {
            "path": f"{study}/{kind}_{i}",
            "study": study,
            "kind": kind,
            "content": content,
        }


TABLES = {
    "feature_specs": list(_generate_feature_specs()),
    "model_versions": list(_generate_model_versions()),
    "registry_actions": list(_generate_registry_actions()),
    "census_files": list(_generate_census_files()),
    "respondents": _generate_respondents(),
    "predict_calls": [
        *[make_predict_call(1, body(VALID_FEATURES))] * 20,
        make_predict_call(
            2,
            json.dumps(
                {
                    "records": [
                        VALID_FEATURES,
                        VALID_FEATURES | {"native_country": "Île"},
                    ]
                },
                indent=1,
                sort_keys=True,
            ),
        ),
        make_predict_call(
            3,
            body(
                VALID_FEATURES
                | {
                    "age": "39",
                    "education_num": 9.0,
                    "occupation": LEVELS["occupation"][2],
                }
            ),
        ),
        make_predict_call(4, body(VALID_FEATURES), version=None),
        make_predict_call(5, body(VALID_FEATURES), version="99"),
        make_predict_call(6, body(*[VALID_FEATURES] * 512)),
        make_predict_call(7, body(*[VALID_FEATURES] * 513), version="99"),
        make_predict_call(
            8,
            body(
                VALID_FEATURES,
                VALID_FEATURES | {"age": 91, "hours_per_week": 0, "sex": "female"},
            ),
        ),
        make_predict_call(9, body({}, {}, 7)),
        make_predict_call(
            10,
            body(
                VALID_FEATURES
                | {
                    "age": "3.5",
                    "race": 1,
                    "sex": None,
                    "b": 1,
                    "A": 2,
                    "income": ">50K",
                }
            ),
        ),
        make_predict_call(
            11,
            body(
                VALID_FEATURES | {"age": "old", "race": True},
                VALID_FEATURES | {"age": [1], "race": False},
            ),
        ),
        make_predict_call(12, body()),
        make_predict_call(13, body(VALID_FEATURES)[:-1]),
        make_predict_call(14, None),
        make_predict_call(15, json.dumps({"records": [VALID_FEATURES], "trace": 1})),
        make_predict_call(16, body(None, VALID_FEATURES)),
    ],
    "predictions": list(_generate_predictions()),
    "outcomes": _generate_outcomes(),
    "request_log": _generate_request_log(),
    "service_events": list(_generate_service_events()),
    "training_runs": list(_generate_training_runs()),
    "result_files": list(_generate_result_files()),
}
