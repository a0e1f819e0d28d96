"""Generate small input tables with many ties, duplicates, missing values and outliers.

All data here, including the malformed JSON and the chat questions, is synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tablecontext.plans.housing import FEATURES, SIGNATURE
from tests.support import add_rows

NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
N_BLOCKS = 260

# Daylight saving time starts on this day in New York, the test session's time zone: 02:00 jumps to 03:00.
START_TIME = datetime(2025, 3, 9)

CONTEXT_SIZES = {
    "house_value": {1: 12, 2: 1, 3: 0, 9: 30, 10: 62},
    "house_value_bagged": {1: 5, 2: 120},
    "dwelling_type": {4: 25},
    "flat_model": {1: 6, 5: 6},
    "empty_model": {2: 0},
    "idle_model": {1: 3},
}
ORPHAN_CONTEXT_SIZES = {("house_value", 11): 7, ("ghost_model", 1): 4}

ENDPOINTS = [
    ("current", "house_value", "10", "9", "READY", "Large", True),
    ("outdated", "house_value", "9", None, "READY", "Medium", True),
    ("no-context", "house_value", "3", None, "READY", None, None),
    ("first", "house_value", "1", "2", "NOT_READY", "Small", True),
    ("ahead", "house_value", "11", None, "READY", "Small", False),
    ("unserved", "dwelling_type", None, None, "READY", None, True),
    ("starting", "house_value_bagged", None, "1", "NOT_READY", None, None),
    ("flat", "flat_model", "5", None, "ready", "Small", True),
    ("ghost", "ghost_model", "1", None, "READY", "Small", True),
    ("hollow", "empty_model", "2", None, "READY", "Small", False),
    ("linear", "house_value_linear", "2", None, "READY", "Small", False),
]

EDGE_CASE_BODIES = (
    None,
    "",
    "ping",
    "{}",
    "[1]",
    "null",
    '{"MEMBER":null}',
    '{"MEMBER":[]}',
    '{"MEMBER":"[1]"}',
    '{"MEMBER":{"MedInc":1}}',
    '[{"MEMBER":[1]}]',
    '{"other":{"MEMBER":[1]}}',
    '{"MEMBER":[1,2',
    '{"MEMBER":[1]} and more',
    '{"MEMBER":[1]}}',
    '{"MEMBER":[1]}]',
    '{"MEMBER":[1]},"x":1',
    '{"MEMBER":[1]}},{"y":2',
    '{"MEMBER":[1]}}]]]} junk',
    '{"MEMBER":[1]}{"MEMBER":[1]}',
    "{'MEMBER':[1]}",
    '{"MEMBER":[{"MedInc":1}]',
    '{"MEMBER":[{"MedInc":1}]}}',
    '{"MEMBER":[{"MedInc":1}],"note":oops}',
    '{"MEMBER":[{"MedInc":1,"HouseAge":"4',
    '{"MedInc":1,"HouseAge":2,"AveRooms":3,"AveOccup":4',
    '{"MedInc":1,"HouseAge":2,"AveRooms":3,"AveOccup":4} and more',
    ' {"note":"],[", "MEMBER" : ["a,b", [1,2], 4.1e1, "{\\"MedInc\\":1}"]}\n',
)
EDGE_CASE_NUMBERS = (" 2 ", "+.5", "5.", "-1E-2", "007")
EDGE_CASE_CELLS = (
    None,
    "",
    "  ",
    *EDGE_CASE_NUMBERS,
    "1e999",
    "-Inf",
    "nAn",
    "3,5",
    "３",
    "1d",
    "0x10",
    "2\n",
    ".",
)


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir: Path) -> str:
        for generator in (
            self.block_groups,
            self.block_updates,
            self.upload_rows,
            self.task_rows,
            self.model_versions,
            self.model_contexts,
            self.endpoints,
            self.serving_log,
            self.stored_forecasts,
            self.check_cases,
            self.run_entries,
            self.tool_calls,
            self.network_weights,
        ):
            rows = list(generator())
            self.random.shuffle(rows)
            for part in (rows[::2], rows[1::2]):
                add_rows(output_dir, generator.__name__, part)
        return str(output_dir)

    def network_weights(self):
        shapes = {
            "embed": (6, 4),
            "readout": (4, 1),
            "query": (4, 2),
            "key": (4, 2),
            "value": (4, 4),
        }
        for name, (n_rows, n_cols) in (
            shapes | {"gate": (4, 3), "up": (4, 3), "down": (3, 4)}
        ).items():
            for row_no in range(n_rows):
                row_key = {
                    "layer": int(name not in ("embed", "readout")),
                    "matrix": name,
                    "row_no": row_no,
                }
                yield row_key | {
                    "weights": [self.random.gauss(0, 0.3) for _ in range(n_cols)]
                }

    def sometimes(self, probability: float, edge_cases, default):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def number(self, missing_rate: float = 0.0) -> float | None:
        return self.sometimes(
            missing_rate,
            NULL_AND_NON_FINITE_VALUES,
            round(self.random.uniform(0.5, 9), 3),
        )

    def features(self, missing_rate: float = 0.03) -> dict:
        return {
            name: self.sometimes(0.01, (-4e3, 0.0, 5e3), self.number(missing_rate))
            for name in FEATURES
        }

    def moment(self) -> datetime:
        """Return a timestamp, usually on the half hour so ties and gaps of exactly 30 minutes or 7 days are common."""
        offset = timedelta(
            days=self.pick((-9, -7, 0, 0, 1, 7)),
            minutes=30 * self.random.randrange(-2, 9),
        )
        return (
            START_TIME
            + offset
            + timedelta(microseconds=self.sometimes(0.2, (-1, 1), 0))
        )

    def block_id(self) -> int:
        return self.sometimes(1 / 3, (7,), self.random.randrange(-5, N_BLOCKS + 10))

    def version(self) -> dict:
        versions = [("house_value", version) for version in (1, 2, 3, 9, 9, 10, 10, 11)]
        versions += [
            ("flat_model", 1),
            ("flat_model", 5),
            ("ghost_model", 1),
            ("House_Value", 9),
        ]
        name, version = self.pick(versions)
        return {"model_name": name, "model_version": str(version)}

    def copies(self, row: dict) -> list[dict]:
        return [row] * self.sometimes(0.1, (2, 3, 20), 1)

    def record(self):
        record = {
            self.sometimes(
                0.02, (feature.column, "other"), feature.key
            ): self.sometimes(
                0.05, (None, "4.1", "NaN", True, [1], {"MedInc": 2}, 41), self.number()
            )
            for feature in SIGNATURE
        }
        return self.sometimes(0.05, (None, 5, "text", [record], {}), record)

    def body(self, field_name: str, elements: list) -> str | None:
        template = self.sometimes(
            0.2, EDGE_CASE_BODIES, json.dumps({"MEMBER": elements})
        )
        return template and template.replace("MEMBER", field_name)

    def block_groups(self):
        duplicate_features = self.features(0)
        for block_id in range(N_BLOCKS):
            yield self.sometimes(1 / 3, (duplicate_features,), self.features()) | {
                "block_id": block_id,
                "district_id": self.pick((None, 1, 1, 1, 1, 2, 3, 100 + block_id)),
                "latitude": self.number(0.1),
                "medhouseval": self.number(0.12),
                "dwelling": self.pick(
                    (None, "flat", "flat", "Flat", "étage", "house", "house")
                ),
            }

    def block_updates(self):
        for update_id in range(420):
            row = {
                "update_id": update_id,
                "block_id": self.block_id(),
                "district_id": self.pick((None, 2, *[1] * 8)),
            }
            timestamps = {"observed_at": self.moment(), "received_at": self.moment()}
            yield from self.copies(
                row | timestamps | self.features() | {"medhouseval": self.number(0.1)}
            )

    def upload_rows(self):
        for row_id in range(150):
            cells = {
                name: self.sometimes(0.25, EDGE_CASE_CELLS, str(self.number()))
                for name in FEATURES
            }
            yield cells | {
                "row_id": row_id,
                "file_name": self.pick(("a.csv", "b.csv")),
                "remark": 'one\n"two"',
            }

    def task_rows(self):
        for row_id in range(700):
            task_id = self.pick((1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 100 + row_id))
            n_features = self.sometimes(0.1, (0, 1), {4: 500, 5: 501}.get(task_id, 3))
            features = [
                0.1 if position == 1 else self.number(0.08 / n_features)
                for position in range(n_features)
            ]
            labels = {
                "target_value": self.number(0.05) if task_id != 2 else None,
                "target_class": (
                    self.pick(("a", "A", "á")) if task_id in (2, 3) else None
                ),
            }
            row = {
                "row_id": row_id,
                "task_id": task_id,
                "features": self.sometimes(0.05, (None,), features),
            }
            yield row | self.sometimes(1 if task_id == 6 else 0.2, ({},), labels)

    def model_versions(self):
        def make_signature(columns: list[str]) -> list[dict]:
            descriptions = (
                None,
                "",
                'it\'s "quoted", ° and ${braced}',
                "a\\b",
                "two\nlines",
            )
            return [
                {
                    "feature": name,
                    "dtype": self.pick(("double", "double", "bigint")),
                    "about": self.pick(descriptions),
                }
                for name in self.random.sample(columns, len(columns))
            ]

        def make_row(name: str, version: int, flavor: str, columns: list[str]) -> dict:
            metadata = {
                "model_name": name,
                "model_version": str(version),
                "flavor": flavor,
            }
            return metadata | {
                "created_at": self.moment(),
                "signature": make_signature(columns),
            }

        for name, sizes in CONTEXT_SIZES.items():
            for version in sizes:
                yield make_row(name, version, "context", FEATURES) | {
                    "n_estimators": self.pick((None, 2, 4))
                }
        for name, version, columns, weights in (
            ("house_value_linear", 2, ["medinc", "aveoccup"], [1.0, 2.0]),
            (
                "house_value_linear",
                12,
                ["latitude", "medinc", "houseage"],
                [0.5, -2.0, 1e-7],
            ),
            ("broken_linear", 1, ["medinc"], None),
        ):
            yield make_row(name, version, "linear", columns) | {
                "intercept": -0.25,
                "weights": weights,
            }

    def model_contexts(self):
        sizes = {
            (name, version): size
            for name, size_by_version in CONTEXT_SIZES.items()
            for version, size in size_by_version.items()
        }
        ids = iter(self.random.sample(range(1000), 1000))
        for (name, version), size in (sizes | ORPHAN_CONTEXT_SIZES).items():
            constant_features = (
                FEATURES if name == "flat_model" else ["houseage"] * (version % 2 == 0)
            )
            version_key = {"model_name": name, "model_version": str(version)}
            example = None
            for _ in range(size):
                new_example = {
                    feature: 0.1 if feature in constant_features else self.number()
                    for feature in FEATURES
                }
                new_example |= {
                    "medhouseval": self.number(),
                    "dwelling": self.pick(("flat", "Flat", "étage")),
                }
                example = self.sometimes(0.1, (example or new_example,), new_example)
                members = self.random.sample(
                    (0, 1, 2, 5, 8, 13), self.random.randrange(4)
                )
                yield example | version_key | {
                    "example_id": next(ids),
                    "members": members,
                }

    def endpoints(self):
        columns = "endpoint_name model_name served_version pending_version ready_state workload_size scale_to_zero"
        return [dict(zip(columns.split(), row)) for row in ENDPOINTS]

    def serving_log(self):
        for request_id in range(400):
            n_records = (
                self.pick((1, 1, 1, 1, 2, 3, 5))
                if request_id > 5
                else self.pick((99, 100))
            )
            predictions = [
                self.sometimes(
                    0.2,
                    (None, "1.5", False, [1], {"forecast": "2"}, {"Forecast": 2}),
                    prediction,
                )
                for _ in range(n_records + self.sometimes(0.2, (-1, 1), 0))
                for prediction in [
                    self.pick(
                        (self.number(), 3, {"forecast": self.number(), "note": 1})
                    )
                ]
            ]
            row = {
                "request_id": request_id,
                "endpoint_name": self.sometimes(
                    0.4, ("outdated", "outdated", "Outdated "), self.pick(ENDPOINTS)[0]
                ),
                "model_version": self.pick((None, "1", "2", "3", "9", "10", "11")),
                "caller_id": self.pick((None, 1, 1, self.random.randrange(50))),
                "requested_at": self.moment(),
                "logged_at": self.moment(),
                "status_code": self.pick((None, 500, 200, 200, 200, 200)),
                "latency_ms": self.pick(
                    (None, 29_999, 30_000, self.random.randrange(900))
                ),
                "request_body": self.body(
                    "dataframe_records", [self.record() for _ in range(n_records)]
                ),
                "response_body": self.body("predictions", predictions),
            }
            yield from self.copies(row)

    def stored_forecasts(self):
        for forecast_id in range(900):
            row = {
                "forecast_id": forecast_id,
                "block_id": self.block_id(),
                "scored_at": self.moment(),
            }
            prediction = self.sometimes(0.1, (2.0, 0.0, -1.5, 1e-300), self.number(0.1))
            yield from self.copies(row | self.version() | {"prediction": prediction})

    def check_cases(self):
        for case_id in range(330):
            model_name = self.sometimes(
                0.3, [name for _, name, *_ in ENDPOINTS], "house_value"
            )
            block_id = self.pick((None, self.block_id()))
            row = {
                "case_id": (case_id - 20) ** 7,
                "model_name": model_name,
                "block_id": block_id,
            }
            bounds = {
                name: self.sometimes(0.2, (2.0,), self.number(0.2))
                for name in ("lo", "hi")
            }
            yield row | bounds | self.features()

    def run_entries(self):
        keys = (
            "rmse",
            "RMSE",
            "r2",
            "context_samples",
            "n_features",
            "model_source",
            "model_type",
            "architecture",
        )
        for entry_id in range(400):
            row = {
                "entry_id": entry_id,
                "run_id": self.sometimes(1 / 3, (1,), self.random.randrange(25)),
                "run_name": self.pick((None, "one", "other")),
                "kind": self.pick(
                    ("metric", "metric", "param", "param", "config", "Metric")
                ),
                "entry_key": self.pick(keys),
                "metric_value": self.number(0.3),
                "text_value": self.pick(
                    (None, "100", "007", " 4", "4\n", "-1", "1234567890", "４", "text")
                ),
                "logged_at": self.moment(),
            }
            yield from self.copies(row | self.pick((self.version(), {})))

    def tool_calls(self):
        for call_id in range(150):
            row = {
                "call_id": call_id,
                "session_id": call_id // 3,
                "called_at": self.moment(),
                "question": self.pick(
                    (None, "", "income 30k, age 5, 4 rooms, 2 people")
                ),
                "tool_name": self.sometimes(
                    0.2,
                    (None, "Forecast_House_Value", "weather"),
                    "forecast_house_value",
                ),
                "tool_args": self.sometimes(
                    0.2, EDGE_CASE_BODIES, json.dumps(self.record())
                ),
            }
            yield from self.copies(row)
